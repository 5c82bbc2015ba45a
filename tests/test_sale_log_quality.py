import pytest

from parkops.operators import sale_log_quality as q
from parkops.plans import retail_jobs as j
from tests.conftest import duck_for
from tests.oracle import assert_same

NAMES = ["duplicate_sales", "backdated_sales", "price_drift", "inventory_valuation", "sales_by_hour"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    assert_same(getattr(j, f"run_{name}")(spark, tables_dir), duck_for(tables_dir), getattr(q, f"{name.upper()}_SQL"))


def test_backdated_with_small_blocks(spark, data_root):
    from parkops.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd").transactionlog
    a = sorted(tuple(r) for r in q.backdated_sales(t).collect())
    b = sorted(tuple(r) for r in q.backdated_sales(t, block=97).collect())
    assert a == b and len(a) > 0
