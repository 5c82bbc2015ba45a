import pytest

from parkops.operators import retail
from parkops.plans import retail_jobs
from tests.conftest import duck_for
from tests.oracle import assert_same

CASES = [
    (retail_jobs.run_profit_report, retail.PROFIT_REPORT_SQL),
    (retail_jobs.run_daily_profit, retail.DAILY_PROFIT_SQL),
    (retail_jobs.run_profit_ranking, retail.PROFIT_RANKING_SQL),
    (retail_jobs.run_items_bought, retail.ITEMS_BOUGHT_SQL),
    (retail_jobs.run_inventory_status, retail.INVENTORY_STATUS_SQL),
    (retail_jobs.run_inventory_losses, retail.INVENTORY_LOSSES_SQL),
    (retail_jobs.run_transaction_history, retail.TRANSACTION_HISTORY_SQL),
    (retail_jobs.run_item_catalog, retail.ITEM_CATALOG_SQL),
    (retail_jobs.run_transactions_by_type, retail.TRANSACTIONS_BY_TYPE_SQL),
    (retail_jobs.run_merchandise_search, retail.MERCHANDISE_SEARCH_SQL),
    (retail_jobs.run_merchandise_price_stats, retail.MERCHANDISE_PRICE_STATS_SQL),
    (retail_jobs.run_check_retail_constraints, retail.CHECK_RETAIL_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same(job(spark, tables_dir), duck_for(tables_dir), sql)
