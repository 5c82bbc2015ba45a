"""Visitor activity: history, feedback, children and intake validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.functions.text import ci
from parkops.operators.visitors import canonical_discount_for, canonical_ticket_type

# Words a visitor e-mail may not contain (they are reserved for staff accounts).
RESERVED_EMAIL_TERMS = ("admin", "manager", "employee")
FEEDBACK_DEFAULT_TYPE = "General"


def activity_history(ticket: DataFrame, review: DataFrame, transactionlog: DataFrame,
                     visitor_id=None) -> DataFrame:
    """Each visitor's activity: ticket purchases, reviews and shop purchases.

    One row per underlying record (VisitorID, ActivityType, Description,
    ActivityDate, SourceID); callers sort newest first.  Staff entries in the
    sale log (visitor 1) are not a visitor's activity and are left out.
    """
    tickets = ticket.select("VisitorID", F.lit("TicketPurchase").alias("ActivityType"),
                            F.concat(F.lit("Purchased "), F.col("TicketType"), F.lit(" ticket")).alias("Description"),
                            F.col("IssueDate").alias("ActivityDate"), F.col("TicketNumber").alias("SourceID"))
    reviews = review.select("VisitorID", F.lit("Feedback").alias("ActivityType"),
                            F.concat(F.lit("Reviewed area "), F.col("AreaID").cast("string"), F.lit(" ("),
                                     F.col("Feedback").cast("string"), F.lit("/10)")).alias("Description"),
                            F.col("DateSubmitted").alias("ActivityDate"), F.col("ReviewID").alias("SourceID"))
    buys = (transactionlog.filter((F.col("VisitorID") != 1) & ci("Type").isin("normal", "discount"))
            .select("VisitorID", F.lit("Purchase").alias("ActivityType"),
                    F.concat(F.lit("Bought "), F.col("Quantity").cast("string"), F.lit(" x item "),
                             F.col("ItemID").cast("string")).alias("Description"),
                    F.col("Date").alias("ActivityDate"), F.col("TransactionID").alias("SourceID")))
    out = tickets.unionByName(reviews).unionByName(buys)
    return out if visitor_id is None else out.filter(F.col("VisitorID") == visitor_id)


def visitor_feedback(submissions: DataFrame, attraction: DataFrame, visitor_id=None) -> DataFrame:
    """Feedback submissions with the attraction name (left join)."""
    s = submissions if visitor_id is None else submissions.filter(F.col("VisitorID") == visitor_id)
    return s.join(attraction.select("AttractionID", "AttractionName"), "AttractionID", "left")


def submit_feedback(submissions: DataFrame, attraction: DataFrame, area: DataFrame,
                    next_review_after: int) -> dict[str, DataFrame]:
    """Turn feedback submissions into area reviews.

    The review's area is the attraction's, else the park's lowest area ID
    (one scalar aggregate).  Comments of typed feedback gain a ``[Type] ``
    prefix.  A rating outside 1-10 or a blank message is rejected.
    """
    from parkops.operators.keys import assign_ids
    ftype = F.coalesce(F.col("FeedbackType"), F.lit(FEEDBACK_DEFAULT_TYPE))
    msg = F.trim(F.coalesce(F.col("Message"), F.lit("")))
    rating = F.col("Rating")
    reason = (F.when(rating.isNull() | (rating < 1) | (rating > 10) | (rating != F.floor(rating)), F.lit("rating"))
              .when(msg == "", F.lit("message_required")))
    checked = submissions.withColumn("_reason", reason).withColumn("_type", ftype).withColumn("_msg", msg)
    lowest = area.agg(F.min("AreaID").alias("_lowest"))
    ok = (checked.filter(F.col("_reason").isNull())
          .join(attraction.select("AttractionID", F.col("AreaID").alias("_attr_area")), "AttractionID", "left")
          .crossJoin(F.broadcast(lowest)))
    prefix = F.when(F.col("_type") != FEEDBACK_DEFAULT_TYPE, F.concat(F.lit("["), F.col("_type"), F.lit("] "))) \
        .otherwise(F.lit(""))
    reviews = assign_ids(ok, ["seq"], "ReviewID", next_review_after, block_col="seq").select(
        "ReviewID", "VisitorID", F.coalesce("_attr_area", "_lowest").alias("AreaID"),
        F.col("Rating").cast("int").alias("Feedback"), F.concat(prefix, F.col("_msg")).alias("Comment"),
        F.col("SubmittedAt").cast("date").alias("DateSubmitted"), F.lit(True).alias("IsActive"))
    history = ok.select("VisitorID", F.lit("Feedback").alias("ActivityType"),
                        F.concat(F.lit("Submitted "), F.col("_type"), F.lit(" feedback ("),
                                 F.col("Rating").cast("int").cast("string"), F.lit("/10)")).alias("Description"),
                        F.col("SubmittedAt").cast("date").alias("ActivityDate"))
    rejected = checked.filter(F.col("_reason").isNotNull()).select("seq", "VisitorID", F.col("_reason").alias("Reason"))
    return {"reviews": reviews, "history": history, "rejected": rejected}


def visitor_children(child: DataFrame, guardian_id=None) -> DataFrame:
    """Children registered under each guardian; listings show the highest ChildID first."""
    return child if guardian_id is None else child.filter(F.col("GuardianVisitorID") == guardian_id)


def validate_intake(visitor: DataFrame, ticket: DataFrame, review: DataFrame, retailitem: DataFrame) -> DataFrame:
    """Check records of each kind against the application's intake rules.

    One row (Kind, RecordKey, Reason) per failed rule:

    * visitor: name and e-mail required; the e-mail must not contain a
      reserved staff word;
    * ticket: the type must be a known type; the beneficiary must be None,
      Child, Senior or Veteran, set exactly when the type is Discount;
    * review: the rating must be an integer from 1 to 10;
    * retail item: the shelf form requires buy <= discount <= sell.
    """
    def rules(df, kind, key, checks):
        reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
        return df.select(F.lit(kind).alias("Kind"), F.col(key).alias("RecordKey"), F.explode(reasons).alias("Reason"))

    email = F.lower(F.trim("Email"))
    reserved = F.lit(False)
    for term in RESERVED_EMAIL_TERMS:
        reserved = reserved | F.contains(email, F.lit(term))
    v = rules(visitor, "visitor", "VisitorID", [
        ("missing_field", F.col("Name").isNull() | (F.trim("Name") == "") | F.col("Email").isNull() | (email == "")),
        ("reserved_email", F.coalesce(reserved, F.lit(False)))])
    ttype = canonical_ticket_type("TicketType")
    dfor = canonical_discount_for("DiscountFor")
    t = rules(ticket, "ticket", "TicketNumber", [
        ("ticket_type", ttype.isNull()),
        ("missing_field", F.col("Price").isNull() | F.col("ExpiryDate").isNull()),
        ("discount_for", dfor.isNull()),
        ("discount_for_mismatch", ttype.isNotNull() & dfor.isNotNull()
         & (((ttype != "Discount") & (dfor != "None")) | ((ttype == "Discount") & (dfor == "None"))))])
    r = rules(review, "review", "ReviewID", [
        ("rating", F.col("Feedback").isNull() | (F.col("Feedback") < 1) | (F.col("Feedback") > 10))])
    i = rules(retailitem, "retailitem", "ItemID", [
        ("price_order", F.col("DiscountPrice").isNotNull()
         & ((F.col("BuyPrice") > F.col("DiscountPrice")) | (F.col("DiscountPrice") > F.col("SellPrice"))))])
    return v.unionByName(t).unionByName(r).unionByName(i)


VALIDATE_INTAKE_SQL = """
WITH t AS (SELECT TicketNumber, Price, ExpiryDate,
             regexp_replace(TicketType, '^\\s+|\\s+$', '', 'g') AS ty, regexp_replace(DiscountFor, '^\\s+|\\s+$', '', 'g') AS df
           FROM ticket),
tn AS (SELECT *, CASE WHEN ty = 'General' THEN 'Basic' WHEN ty = 'VIP' THEN 'Membership'
                      WHEN lower(ty) = 'basic' THEN 'Basic' WHEN lower(ty) = 'membership' THEN 'Membership'
                      WHEN lower(ty) = 'discount' THEN 'Discount' END AS nt,
                 CASE WHEN df IS NULL OR df = '' OR lower(df) = 'none' THEN 'None'
                      WHEN df IN ('Child','Senior','Veteran') THEN df END AS nd FROM t)
SELECT 'visitor' AS Kind, VisitorID AS RecordKey, 'missing_field' AS Reason FROM visitor
  WHERE Name IS NULL OR trim(Name) = '' OR Email IS NULL OR trim(Email) = ''
UNION ALL SELECT 'visitor', VisitorID, 'reserved_email' FROM visitor
  WHERE contains(lower(trim(Email)), 'admin') OR contains(lower(trim(Email)), 'manager') OR contains(lower(trim(Email)), 'employee')
UNION ALL SELECT 'ticket', TicketNumber, 'ticket_type' FROM tn WHERE nt IS NULL
UNION ALL SELECT 'ticket', TicketNumber, 'missing_field' FROM tn WHERE Price IS NULL OR ExpiryDate IS NULL
UNION ALL SELECT 'ticket', TicketNumber, 'discount_for' FROM tn WHERE nd IS NULL
UNION ALL SELECT 'ticket', TicketNumber, 'discount_for_mismatch' FROM tn
  WHERE nt IS NOT NULL AND nd IS NOT NULL AND ((nt <> 'Discount' AND nd <> 'None') OR (nt = 'Discount' AND nd = 'None'))
UNION ALL SELECT 'review', ReviewID, 'rating' FROM review WHERE Feedback IS NULL OR Feedback < 1 OR Feedback > 10
UNION ALL SELECT 'retailitem', ItemID, 'price_order' FROM retailitem
  WHERE DiscountPrice IS NOT NULL AND (BuyPrice > DiscountPrice OR DiscountPrice > SellPrice)
"""


def audit_trail(staff_changes: DataFrame, visitor_changes: DataFrame) -> DataFrame:
    """HR audit rows and visitor history rows for changes to staff, visitors and their records.

    ``staff_changes``: At, Action ('added', 'deleted' or 'note'), EmployeeID,
    Name, Note.  ``visitor_changes``: At, VisitorID, Kind ('profile',
    'booking', 'planning', 'feedback', 'ticket'), Detail.  Output rows:
    Trail ('hr' or 'visitor'), SubjectID, Action, Details, At.
    """
    act = F.lower(F.trim("Action"))
    hr_text = (F.when(act == "added", F.format_string("Added employee %s (#%d)", F.col("Name"), F.col("EmployeeID")))
               .when(act == "deleted", F.format_string("Deleted employee %s (#%d)", F.col("Name"), F.col("EmployeeID")))
               .otherwise(F.coalesce(F.col("Note"), F.lit(""))))
    hr = staff_changes.select(F.lit("hr").alias("Trail"), F.col("EmployeeID").alias("SubjectID"),
                              F.concat(F.lit("employee_"), act).alias("Action"), hr_text.alias("Details"), "At")
    kind = F.lower(F.trim("Kind"))
    labels = {"profile": "ProfileUpdate", "booking": "Reservation", "planning": "Itinerary",
              "feedback": "Feedback", "ticket": "TicketPurchase"}
    action = F.lit("Activity")
    for k, v in labels.items():
        action = F.when(kind == k, F.lit(v)).otherwise(action)
    visits = visitor_changes.select(F.lit("visitor").alias("Trail"), F.col("VisitorID").alias("SubjectID"),
                                    action.alias("Action"), F.col("Detail").alias("Details"), "At")
    return hr.unionByName(visits)


ACTIVITY_HISTORY_SQL = """
SELECT VisitorID, 'TicketPurchase' AS ActivityType, 'Purchased ' || TicketType || ' ticket' AS Description,
       IssueDate AS ActivityDate, TicketNumber AS SourceID FROM ticket
UNION ALL
SELECT VisitorID, 'Feedback', 'Reviewed area ' || CAST(AreaID AS VARCHAR) || ' (' || CAST(Feedback AS VARCHAR) || '/10)',
       DateSubmitted, ReviewID FROM review
UNION ALL
SELECT VisitorID, 'Purchase', 'Bought ' || CAST(Quantity AS VARCHAR) || ' x item ' || CAST(ItemID AS VARCHAR), Date, TransactionID
FROM transactionlog WHERE VisitorID <> 1 AND lower(rtrim(Type)) IN ('normal', 'discount')
"""
