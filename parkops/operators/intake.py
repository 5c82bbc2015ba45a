"""Rules that stored and incoming records must keep, and ticket edits that follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkops.functions.text import ci, ci_in, strip_ws


def broken(**rules: Column) -> Column:
    """The names of the rules whose condition holds in a row; null holds nothing."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules.items()]))


def check_requests(tasks: DataFrame, incidents: DataFrame, employee: DataFrame) -> dict[str, DataFrame]:
    """Each table with ``broken``, the intake rules that a row breaks."""
    has = lambda condition: F.coalesce(condition, F.lit(False))
    return {
        "maintenanceassignment": tasks.withColumn("broken", broken(past_date=F.col("DueDate") < F.to_date("CreatedAt"))),
        "incidentreport": incidents.withColumn("broken", broken(
            employee=~has(F.col("EmployeeID") >= 1), type=~has(F.col("ReportType").isin("Broken Attraction", "Stolen Item")),
            description=~has(F.col("Description").rlike(r"\S")))),
        "employee": employee.withColumn("broken", broken(salary=~has(F.col("Salary") >= 0))),
    }


def apply_ticket_changes(ticket: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tickets after the last valid edit of each, and the rejected edits with a Reason.

    Only the holder can edit a ticket.  The active flag follows from the new
    expiry date and the day of the edit; tickets without a valid edit keep theirs.
    """
    spelled = F.lower(strip_ws("TicketType"))
    kind = (F.when(spelled.isin("basic", "general"), "Basic").when(spelled.isin("membership", "vip"), "Membership").when(spelled == "discount", "Discount"))
    given = F.coalesce(strip_ws("DiscountFor"), F.lit(""))
    whom = F.when(F.lower(given).isin("", "none"), "None").when(given.isin("Child", "Senior", "Veteran"), given)
    stored = ticket.select("TicketNumber", F.col("VisitorID").alias("_holder"), F.col("IssueDate").alias("_issued"), F.lit(True).alias("_known"))
    reason = F.coalesce(
        F.when(F.isnull("_known"), "no such ticket"), F.when(~F.col("VisitorID").eqNullSafe(F.col("_holder")), "not the holder"),
        F.when(F.isnull("_type"), "unknown type"), F.when(F.isnull("_for"), "unknown beneficiary"),
        F.when((F.col("_type") == "Discount") == (F.col("_for") == "None"), "type and beneficiary disagree"),
        F.when(F.isnull("Price") | (F.col("Price") < 0), "no valid price"),
        F.when(F.isnull("ExpiryDate") | (F.col("ExpiryDate") < F.col("_issued")), "no valid expiry date"))
    judged = changes.withColumns({"_type": kind, "_for": whom}).join(stored, "TicketNumber", "left").withColumn("Reason", reason)
    edit = F.struct(F.col("_type").alias("TicketType"), F.col("_for").alias("DiscountFor"), "Price", "ExpiryDate",
                    (F.col("ExpiryDate") >= F.to_date("ChangedAt")).alias("IsActive"))
    last = judged.where("Reason IS NULL").groupBy("TicketNumber").agg(F.max_by(edit, "seq").alias("_edit"))
    edited = ("TicketType", "DiscountFor", "Price", "ExpiryDate", "IsActive")
    after = ticket.join(last, "TicketNumber", "left").select(
        [F.when(F.isnull("_edit"), F.col(c)).otherwise(F.col(f"_edit.{c}")).alias(c) if c in edited else F.col(c) for c in ticket.columns])
    return after, judged.where("Reason IS NOT NULL").select(*changes.columns, "Reason")


def park_constraint_breaches(visitor: DataFrame, ticket: DataFrame, review: DataFrame, area: DataFrame, movements: DataFrame, item: DataFrame) -> DataFrame:
    """Rows of visitors, tickets, reviews and restocks that break a key, check or reference: TableName, RowKey, Rule."""
    def rows(df: DataFrame, table: str, rules: Column) -> DataFrame:
        return df.select(F.lit(table).alias("TableName"), F.col(df.columns[0]).alias("RowKey"), F.explode(rules).alias("Rule"))

    def missing(df: DataFrame, table: str, key: str, known: DataFrame, rule: str) -> DataFrame:
        return rows(df.where(F.col(key).isNotNull()).join(known.select(key), key, "left_anti").select(df.columns[0]), table, F.array(F.lit(rule)))

    shared = visitor.groupBy(ci("Email").alias("_mail")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 AND _mail IS NOT NULL")
    restocks = movements.where(ci("Kind") == "restock").select("seq", "ItemID", "Quantity").distinct()
    parts = [
        rows(visitor, "visitor", broken(
            name=F.isnull("Name") | (F.length("Name") > 100), email=F.isnull("Email") | (F.length("Email") > 150), phone=F.length("Phone") > 20,
            gender=~ci_in("Gender", ("Male", "Female", "Other", "Prefer not to say")), age=~F.col("Age").between(0, 120))),
        rows(visitor.join(shared, ci("Email") == F.col("_mail"), "left_semi"), "visitor", F.array(F.lit("duplicate_email"))),
        rows(ticket, "ticket", broken(
            type=~ci_in("TicketType", ("Basic", "Membership", "Discount")), discount_for=~ci_in("DiscountFor", ("None", "Child", "Senior", "Veteran")),
            price=F.col("Price") < 0, dates=F.col("ExpiryDate") < F.col("IssueDate"))),
        missing(ticket, "ticket", "VisitorID", visitor, "visitor"),
        rows(review, "review", broken(rating=~F.col("Feedback").between(1, 10))),
        missing(review, "review", "VisitorID", visitor, "visitor"),
        missing(review, "review", "AreaID", area, "area"),
        rows(restocks, "stock_movement", broken(quantity=~(F.col("Quantity") > 0))),
        missing(restocks, "stock_movement", "ItemID", item, "item"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


REQUESTS_SQL = r"""
SELECT 'maintenanceassignment' AS TableName, MaintenanceAssignmentID AS RecordID, 'past_date' AS Rule FROM maintenanceassignment WHERE DueDate < CAST(CreatedAt AS DATE)
UNION ALL SELECT 'incidentreport', ReportID, 'employee' FROM incidentreport WHERE COALESCE(EmployeeID, 0) < 1
UNION ALL SELECT 'incidentreport', ReportID, 'type' FROM incidentreport WHERE COALESCE(ReportType, '') NOT IN ('Broken Attraction', 'Stolen Item')
UNION ALL SELECT 'incidentreport', ReportID, 'description' FROM incidentreport WHERE NOT regexp_matches(COALESCE(Description, ''), '\S')
UNION ALL SELECT 'employee', EmployeeID, 'salary' FROM employee WHERE COALESCE(Salary, -1) < 0
"""

TICKET_CHANGES_SQL = r"""
WITH c AS (SELECT c.*, t.IssueDate, lower(regexp_replace(c.TicketType, '^\s+|\s+$', '', 'g')) AS k, COALESCE(regexp_replace(c.DiscountFor, '^\s+|\s+$', '', 'g'), '') AS d
           FROM ticket_change c JOIN ticket t ON t.TicketNumber = c.TicketNumber AND t.VisitorID = c.VisitorID),
n AS (SELECT *, CASE k WHEN 'general' THEN 'Basic' WHEN 'basic' THEN 'Basic' WHEN 'vip' THEN 'Membership' WHEN 'membership' THEN 'Membership' WHEN 'discount' THEN 'Discount' END AS kind,
             CASE WHEN lower(d) IN ('', 'none') THEN 'None' WHEN d IN ('Child', 'Senior', 'Veteran') THEN d END AS whom FROM c),
v AS (SELECT * FROM n WHERE (kind = 'Discount' AND whom <> 'None' OR kind <> 'Discount' AND whom = 'None') AND Price >= 0 AND ExpiryDate >= IssueDate
      QUALIFY row_number() OVER (PARTITION BY TicketNumber ORDER BY seq DESC) = 1)
SELECT t.TicketNumber, COALESCE(v.kind, t.TicketType) AS TicketType, COALESCE(v.whom, t.DiscountFor) AS DiscountFor, COALESCE(v.Price, t.Price) AS Price, t.IssueDate,
       COALESCE(v.ExpiryDate, t.ExpiryDate) AS ExpiryDate, t.VisitorID, COALESCE(v.ExpiryDate >= CAST(v.ChangedAt AS DATE), t.IsActive) AS IsActive
FROM ticket t LEFT JOIN v ON v.TicketNumber = t.TicketNumber
"""

PARK_CONSTRAINTS_SQL = """
WITH s AS (SELECT DISTINCT seq, ItemID, Quantity FROM stock_movement WHERE lower(rtrim(Kind)) = 'restock')
SELECT 'visitor' AS TableName, VisitorID AS RowKey, 'name' AS Rule FROM visitor WHERE Name IS NULL OR length(Name) > 100
UNION ALL SELECT 'visitor', VisitorID, 'email' FROM visitor WHERE Email IS NULL OR length(Email) > 150
UNION ALL SELECT 'visitor', VisitorID, 'phone' FROM visitor WHERE length(Phone) > 20
UNION ALL SELECT 'visitor', VisitorID, 'gender' FROM visitor WHERE lower(rtrim(Gender)) NOT IN ('male', 'female', 'other', 'prefer not to say')
UNION ALL SELECT 'visitor', VisitorID, 'age' FROM visitor WHERE Age NOT BETWEEN 0 AND 120
UNION ALL SELECT 'visitor', VisitorID, 'duplicate_email' FROM (SELECT VisitorID, Email, COUNT(*) OVER (PARTITION BY lower(rtrim(Email))) AS n FROM visitor) WHERE n > 1 AND Email IS NOT NULL
UNION ALL SELECT 'ticket', TicketNumber, 'type' FROM ticket WHERE lower(rtrim(TicketType)) NOT IN ('basic', 'membership', 'discount')
UNION ALL SELECT 'ticket', TicketNumber, 'discount_for' FROM ticket WHERE lower(rtrim(DiscountFor)) NOT IN ('none', 'child', 'senior', 'veteran')
UNION ALL SELECT 'ticket', TicketNumber, 'price' FROM ticket WHERE Price < 0
UNION ALL SELECT 'ticket', TicketNumber, 'dates' FROM ticket WHERE ExpiryDate < IssueDate
UNION ALL SELECT 'ticket', TicketNumber, 'visitor' FROM ticket t WHERE VisitorID IS NOT NULL AND NOT EXISTS (FROM visitor v WHERE v.VisitorID = t.VisitorID)
UNION ALL SELECT 'review', ReviewID, 'rating' FROM review WHERE Feedback NOT BETWEEN 1 AND 10
UNION ALL SELECT 'review', ReviewID, 'visitor' FROM review r WHERE VisitorID IS NOT NULL AND NOT EXISTS (FROM visitor v WHERE v.VisitorID = r.VisitorID)
UNION ALL SELECT 'review', ReviewID, 'area' FROM review r WHERE AreaID IS NOT NULL AND NOT EXISTS (FROM area a WHERE a.AreaID = r.AreaID)
UNION ALL SELECT 'stock_movement', seq, 'quantity' FROM s WHERE Quantity <= 0
UNION ALL SELECT 'stock_movement', seq, 'item' FROM s WHERE ItemID IS NOT NULL AND NOT EXISTS (FROM retailitem i WHERE i.ItemID = s.ItemID)
"""
