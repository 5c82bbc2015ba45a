import os

import pytest

from parkops.operators import activity, stock
from parkops.plans import  stock_jobs
from tests.conftest import duck_for
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settled_items_match_independent_sql(spark, data_root, scratch_dir, folder):
    tables_dir = f"{data_root}/{folder}"
    items = stock_jobs.settle_stock_movements(spark, tables_dir, os.path.join(scratch_dir, "settle"))
    assert_same(items, duck_for(tables_dir), stock.SETTLED_ITEMS_SQL)
