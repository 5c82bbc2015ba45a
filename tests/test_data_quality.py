import pytest

from parkops.operators import data_quality as q
from parkops.plans import quality_jobs as j
from tests.conftest import duck_for
from tests.oracle import assert_same

NAMES = ["alert_bursts", "repair_anomalies", "stale_ticket_flags", "email_conflicts"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    assert_same(getattr(j, f"run_{name}")(spark, tables_dir), duck_for(tables_dir), getattr(q, f"{name.upper()}_SQL"))
