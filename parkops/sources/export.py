"""File sinks: CSV exports for spreadsheets and JSON lines for other systems.

Both write a folder of part files in parallel (no single-task write) and can
read it back, which is how callers verify an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV settings that round-trip any text: quotes doubled inside quoted fields,
# fields with a delimiter, quote or line break quoted, white space kept,
# null written as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(df: DataFrame, path: str, labels: dict[str, str] | None = None) -> None:
    """Write ``df`` as CSV under ``path`` with a labelled header row.

    ``labels`` renames columns for the header.  Decimals are written in plain
    notation, never scientific.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "decimal":
            c = c.cast("string")
        cols.append(c.alias((labels or {}).get(field.name, field.name)))
    df.select(cols).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back with every column as text; empty fields as ''."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
          .option("mode", "FAILFAST").csv(path))
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def export_json(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write ``df`` as JSON lines: every key present, nulls explicit, ISO dates.

    Timestamps become text in ``timestamp_format`` (seconds, fractions
    dropped) before writing, so the text does not depend on writer defaults.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, timestamp_format)
        elif field.dataType.typeName() == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(field.name))
    (df.select(cols).write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("encoding", "UTF-8").json(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# Column labels of the admin portal's CSV exports, per preset.
CSV_PRESETS: dict[str, dict[str, str]] = {
    "visitors": {"VisitorID": "Visitor ID", "Name": "Name", "Email": "Email", "Phone": "Phone",
                 "Gender": "Gender", "Age": "Age", "IsActive": "Active", "CreatedAt": "Created"},
    "tickets": {"TicketNumber": "Ticket #", "TicketType": "Type", "DiscountFor": "Discount For", "Price": "Price",
                "IssueDate": "Issued", "ExpiryDate": "Expires", "VisitorID": "Visitor ID", "IsActive": "Active"},
    "reviews": {"ReviewID": "Review ID", "VisitorName": "Visitor", "AreaName": "Area", "Rating": "Rating",
                "Comment": "Comment", "DateSubmitted": "Submitted"},
    "incidents": {"ReportID": "Report ID", "EmployeeName": "Reported By", "ReportType": "Type",
                  "ReportDate": "Date", "Description": "Description"},
    "tasks": {"MaintenanceAssignmentID": "Task ID", "AreaName": "Area", "TaskDescription": "Description",
              "Status": "Status", "Severity": "Severity", "DueDate": "Due"},
    "history": {"MaintenanceID": "Record ID", "AttractionName": "Attraction", "AreaName": "Area",
                "DateStart": "Start", "DateEnd": "End", "Severity": "Severity", "Status": "Status"},
}


def export_preset(df: DataFrame, preset: str, path: str) -> None:
    """Export the preset's columns (those present in ``df``) with their labels."""
    labels = CSV_PRESETS[preset]
    export_csv(df.select([c for c in labels if c in df.columns]), path, labels)
