"""Expose the park tables and the standing views to ad-hoc Spark SQL.

Besides one temporary view per table, four standing views are registered:
``activemaintenancealerts`` (unhandled alerts with the attraction's current
severity), ``retailprofit`` (sales-only profit per store, item, area and
day), ``ticketstatus`` (tickets with an ``IsExpired`` flag computed on read)
and ``arearatings`` (active-review mean and count per area).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parkops.operators import maintenance, retail, visitors
from parkops.operators.common import as_date
from parkops.sources.tables import PARK_TABLES, Tables


def register_views(spark: SparkSession, tables_dir: str, as_of, tables: tuple[str, ...] = PARK_TABLES) -> list[str]:
    """Register table and standing views; returns the view names."""
    t = Tables(spark, tables_dir)
    names = []
    for name in tables:
        t[name].createOrReplaceTempView(name)
        names.append(name)
    views = {
        "activemaintenancealerts": maintenance.active_alerts(t.maintenancealert, t.attraction),
        "retailprofit": retail.daily_profit(t.transactionlog, t.retailitem, t.retailplace),
        "ticketstatus": t.ticket.withColumn("IsExpired", F.col("ExpiryDate") < as_date(as_of)),
        "arearatings": visitors.area_ratings(t.area, t.review),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def sql(spark: SparkSession, query: str, **params):
    """Run parameterised SQL over the registered views (named ``:param`` markers)."""
    return spark.sql(query, args=params or None)
