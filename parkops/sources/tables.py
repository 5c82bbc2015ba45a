"""Declared schemas of the park tables and typed reads.

Every table is read with its declared schema instead of an inferred one, so a
file written by an older application version still yields the current columns:
optional columns that are missing come back as their default, and a missing
required column fails the read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(10, 2)
TICKET_MONEY = DecimalType(8, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, StructType] = {
    "area": _schema(("AreaID", LongType(), False), ("AreaName", StringType(), True)),
    "retailplace": _schema(
        ("RetailID", LongType(), False), ("RetailName", StringType(), False),
        ("AreaID", LongType(), False)),
    "retailitem": _schema(
        ("ItemID", LongType(), False), ("ItemName", StringType(), False),
        ("BuyPrice", MONEY, False), ("SellPrice", MONEY, False),
        ("DiscountPrice", MONEY, True), ("Quantity", IntegerType(), False),
        ("LowStockThreshold", IntegerType(), False), ("IsActive", BooleanType(), False),
        ("RetailID", LongType(), False)),
    "attraction": _schema(
        ("AttractionID", LongType(), False), ("AttractionName", StringType(), False),
        ("AttractionType", StringType(), False), ("AreaID", LongType(), True),
        ("Status", StringType(), True), ("QueueCount", IntegerType(), True),
        ("SeverityLevel", StringType(), True)),
    "transactionlog": _schema(
        ("TransactionID", LongType(), False), ("ItemID", LongType(), False),
        ("VisitorID", LongType(), False), ("Date", DateType(), False),
        ("Time", StringType(), False), ("Type", StringType(), False),
        ("Price", MONEY, False), ("Quantity", IntegerType(), False),
        ("TotalCost", MONEY, False)),
    "stock_movement": _schema(
        ("seq", LongType(), False), ("ts", TimestampNTZType(), False),
        ("ItemID", LongType(), False), ("Kind", StringType(), False),
        ("Quantity", IntegerType(), True), ("VisitorID", LongType(), True)),
    "maintenance": _schema(
        ("MaintenanceID", LongType(), False), ("AttractionID", LongType(), True),
        ("DateStart", DateType(), True), ("DateEnd", DateType(), True),
        ("Severity", StringType(), True), ("Status", StringType(), True),
        ("EmployeeID", LongType(), True)),
    "maintenanceassignment": _schema(
        ("MaintenanceAssignmentID", LongType(), False), ("EmployeeID", LongType(), False),
        ("AreaID", LongType(), True), ("TaskDescription", StringType(), False),
        ("Status", StringType(), False), ("DueDate", DateType(), True),
        ("CreatedAt", TimestampNTZType(), False), ("Severity", StringType(), True)),
    "maintenancealert": _schema(
        ("AlertID", LongType(), False), ("AttractionID", LongType(), False),
        ("AlertMessage", StringType(), True), ("CreatedAt", TimestampNTZType(), True),
        ("Handled", StringType(), True)),
    "visitor": _schema(
        ("VisitorID", LongType(), False), ("Name", StringType(), False),
        ("Phone", StringType(), True), ("Email", StringType(), False),
        ("Gender", StringType(), True), ("Age", IntegerType(), True),
        ("CreatedAt", TimestampNTZType(), True), ("IsActive", BooleanType(), False)),
    "ticket": _schema(
        ("TicketNumber", LongType(), False), ("TicketType", StringType(), False),
        ("DiscountFor", StringType(), False), ("Price", TICKET_MONEY, False),
        ("IssueDate", DateType(), False), ("ExpiryDate", DateType(), False),
        ("VisitorID", LongType(), False), ("IsActive", BooleanType(), False)),
    "review": _schema(
        ("ReviewID", LongType(), False), ("VisitorID", LongType(), False),
        ("AreaID", LongType(), False), ("Feedback", IntegerType(), False),
        ("Comment", StringType(), True), ("DateSubmitted", DateType(), False),
        ("IsActive", BooleanType(), False)),
}

# Columns added by later schema versions, with the value older rows take.
# DiscountFor arrived with the ticket-type migration; alerts, task severity and
# the rest are optional from the start.
OPTIONAL_DEFAULTS: dict[str, dict[str, object]] = {
    "ticket": {"DiscountFor": "None"},
    "maintenanceassignment": {"Severity": None},
}

PARK_TABLES = tuple(SCHEMAS)

# Tables of other offices, which the operational ingest does not load.
SCHEMAS |= {
    "employee": _schema(
        ("EmployeeID", LongType(), False), ("Name", StringType(), True), ("Position", StringType(), True),
        ("Salary", MONEY, True), ("HireDate", DateType(), True), ("ManagerID", LongType(), True), ("AreaID", LongType(), True),
        ("AdminPortalAccessRevoked", BooleanType(), True), ("AdminPortalAccessRevokedAt", TimestampNTZType(), True)),
    "incidentreport": _schema(
        ("ReportID", LongType(), False), ("EmployeeID", LongType(), True), ("ReportType", StringType(), True),
        ("Description", StringType(), True), ("AttractionID", LongType(), True), ("ItemID", LongType(), True),
        ("ReportDate", TimestampNTZType(), True)),
    "weather": _schema(
        ("WeatherID", LongType(), False), ("WeatherDate", DateType(), True), ("HighTemp", DecimalType(5, 2), True),
        ("LowTemp", DecimalType(5, 2), True), ("SeverityLevel", StringType(), True), ("AttractionOperationStatus", StringType(), True)),
    "ticket_change": _schema(
        ("seq", LongType(), False), ("ChangedAt", TimestampNTZType(), True), ("TicketNumber", LongType(), True),
        ("VisitorID", LongType(), True), ("TicketType", StringType(), True), ("DiscountFor", StringType(), True),
        ("Price", TICKET_MONEY, True), ("ExpiryDate", DateType(), True)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bring a frame to the declared column list, order and types.

    Columns absent from ``df`` take their default when they have one or are
    nullable (then null); a missing NOT NULL column without a default is an
    error.  Extra columns are dropped.
    """
    schema = SCHEMAS[name]
    defaults = OPTIONAL_DEFAULTS.get(name, {})
    present = set(df.columns)
    cols: list[Column] = []
    missing = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name).cast(field.dataType)
            if defaults.get(field.name) is not None:  # null in the rows of files written before the column
                value = F.coalesce(value, F.lit(defaults[field.name]).cast(field.dataType))
            cols.append(value.alias(field.name))
        elif field.name in defaults or field.nullable:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
        else:
            missing.append(field.name)
    if missing:
        raise ValueError(f"table {name}: required columns missing: {missing}")
    return df.select(cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one park table from ``base_dir/<name>.parquet`` with its schema; no file is opened before the query runs.

    Files of one folder may come from different versions: rows of older files
    take the defaults of columns that came later.  :func:`check_files` tells
    whether every file has the required columns; the ingest job calls it once.
    """
    return conform(spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name)), name)


def check_files(spark: SparkSession, base_dir: str, name: str) -> None:
    """Raise an error if a file of the table lacks a required column.

    Such a column reads as nulls, which row-group statistics find without
    reading values; only files with such nulls are then opened.
    """
    raw = spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, name))
    conform(raw, name)
    required = [f.name for f in SCHEMAS[name].fields if not f.nullable and f.name not in OPTIONAL_DEFAULTS.get(name, {})]
    nulls = [raw.where(F.isnull(column)).select(F.lit(column).alias("column"), "_metadata.file_path") for column in required]
    for row in reduce(DataFrame.union, nulls).distinct().toLocalIterator():
        if row.column not in spark.read.parquet(row.file_path).columns:
            raise ValueError(f"table {name}: {row.file_path} lacks the required column {row.column}")


class Tables:
    """Lazy, cached-by-name access to the park tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one park table from the operational database over JDBC, with its declared schema.

    With ``partition_column`` (an integral key such as the first column) and
    bounds, Spark issues ``num_partitions`` range queries in parallel instead
    of one single-connection scan.
    """
    props = dict(properties or {})
    if partition_column is not None:
        raw = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                              upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    else:
        raw = spark.read.jdbc(url, name, properties=props)
    return conform(raw, name)
