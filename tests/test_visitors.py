import pytest

from parkops.operators import visitors as v
from parkops.plans import visitor_jobs as j
from tests.conftest import duck_for
from tests.oracle import assert_same

NAMES = ["expired_tickets", "visitor_tickets", "tickets_by_type", "ticket_sales_summary", "visitor_spend",
         "ticket_ledger", "visitors_by_gender", "visitors_by_age_group", "normalize_tickets",
         "migrate_ticket_types", "area_reviews", "recent_reviews", "area_ratings", "top_rated_areas",
         "popular_areas", "review_report", "review_previews", "search_visitors"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    job = getattr(j, f"run_{name}")
    assert_same(job(spark, tables_dir), duck_for(tables_dir), getattr(v, f"{name.upper()}_SQL"))


def test_normalize_is_idempotent_and_keeps_canonical(spark, data_root):
    t = j.run_normalize_tickets(spark, f"{data_root}/odd")
    twice = v.normalize_tickets(t.select("TicketNumber", "TicketType", "DiscountFor"))
    assert sorted(t.collect()) == sorted(twice.collect())


def test_migration_is_idempotent(spark, data_root):
    once = j.run_migrate_ticket_types(spark, f"{data_root}/odd")
    assert sorted(once.collect()) == sorted(v.migrate_ticket_types(once).collect())


def test_preview_rules(spark):
    # made-up review comments for the test
    rows = [(1, "Great\t\tride   loved\nit’s fun"), (2, None), (3, "x" * 121), (4, "y" * 120)]
    df = spark.createDataFrame(rows, "ReviewID long, Comment string")
    got = {r.ReviewID: r.Preview for r in v.review_previews(df).collect()}
    assert got[1] == "Great ride loved it's fun"
    assert got[2] == ""
    assert got[3] == "x" * 117 + "…"
    assert got[4] == "y" * 120
