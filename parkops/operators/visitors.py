"""Visitors, tickets and area reviews.

Ticket ``IsActive`` is written when the ticket is sold and goes stale, so
listings that care about validity compare ``ExpiryDate`` with an explicit
``as_of`` day instead.  Means of integer ratings and prices are computed as
exact decimals before rounding half-up, so a mean that lands on a half cent
rounds the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.functions.text import ci, strip_ws
from parkops.operators.common import as_date, clamp_limit, head

# Ticket types in their declared order, which listings sort by.
TICKET_TYPES = ("Basic", "Membership", "Discount")
DISCOUNT_BENEFICIARIES = ("Child", "Senior", "Veteran")
# Old ticket type names and their current replacements.
LEGACY_TICKET_TYPES = {"General": "Basic", "VIP": "Membership"}
# Age bands of the visitor dashboard, in display order.
AGE_GROUPS = ("Unknown", "<18", "18-29", "30-44", "45-64", "65+")

TICKET_COLUMNS = ["TicketNumber", "VisitorID", "TicketType", "DiscountFor", "Price", "IssueDate",
                  "ExpiryDate", "IsActive"]


def exact_mean(total: F.Column, count: F.Column, places: int, dtype: str) -> F.Column:
    """``total / count`` as a decimal rounded half-up to ``places``; null when count is 0."""
    return F.round(F.try_divide(total.cast("decimal(30,6)"), count.cast("decimal(20,0)")), places).cast(dtype)


def expired_tickets(ticket: DataFrame, as_of, visitor=None) -> DataFrame:
    """Tickets whose expiry date is before ``as_of``, whatever their active flag says."""
    t = ticket.filter(F.col("ExpiryDate") < as_date(as_of))
    if visitor is not None:
        t = t.filter(F.col("VisitorID") == visitor)
    return t.select("TicketNumber", "VisitorID", "TicketType", "Price", "IssueDate", "ExpiryDate", "IsActive")


EXPIRED_TICKETS_SQL = """
SELECT TicketNumber, VisitorID, TicketType, Price, IssueDate, ExpiryDate, IsActive FROM ticket
WHERE ExpiryDate < DATE '2026-06-30'
"""


def visitor_tickets(ticket: DataFrame, visitor=None, ticket_type=None, include_inactive: bool = False) -> DataFrame:
    """The ticket wallet: tickets by the stored active flag, optionally per visitor and type."""
    t = ticket if include_inactive else ticket.filter(F.col("IsActive"))
    if visitor is not None:
        t = t.filter(F.col("VisitorID") == visitor)
    if ticket_type is not None:
        t = t.filter(ci("TicketType") == ticket_type.lower())
    return t.select(TICKET_COLUMNS)


VISITOR_TICKETS_SQL = """
SELECT TicketNumber, VisitorID, TicketType, DiscountFor, Price, IssueDate, ExpiryDate, IsActive FROM ticket WHERE IsActive
"""


def tickets_by_type(ticket: DataFrame, start, end) -> DataFrame:
    """Tickets issued per stored type in an inclusive date range, active or not."""
    return (ticket.filter((F.col("IssueDate") >= as_date(start)) & (F.col("IssueDate") <= as_date(end)))
            .groupBy("TicketType").agg(F.count(F.lit(1)).alias("Tickets")))


TICKETS_BY_TYPE_SQL = """
SELECT TicketType, CAST(COUNT(*) AS BIGINT) AS Tickets FROM ticket
WHERE IssueDate BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY TicketType
"""


def type_order(c) -> F.Column:
    """1, 2, 3 for Basic, Membership, Discount (declared order); null for other values."""
    pos = F.array_position(F.array(*[F.lit(t.lower()) for t in TICKET_TYPES]), ci(c))
    return F.when(pos > 0, pos).cast("int")


def ticket_sales_summary(ticket: DataFrame, visitor=None) -> DataFrame:
    """Count, revenue and mean price of active tickets per visitor and type."""
    t = ticket.filter(F.col("IsActive"))
    if visitor is not None:
        t = t.filter(F.col("VisitorID") == visitor)
    agg = t.groupBy("VisitorID", "TicketType").agg(F.count(F.lit(1)).alias("TicketCount"),
                                                   F.sum("Price").cast("decimal(18,2)").alias("TotalRevenue"))
    return agg.select("VisitorID", "TicketType", type_order("TicketType").alias("TypeOrder"), "TicketCount",
                      "TotalRevenue",
                      exact_mean(F.col("TotalRevenue"), F.col("TicketCount"), 6, "decimal(14,6)").alias("AvgPrice"))


TICKET_SALES_SUMMARY_SQL = """
SELECT VisitorID, TicketType,
       CAST(CASE lower(rtrim(TicketType)) WHEN 'basic' THEN 1 WHEN 'membership' THEN 2 WHEN 'discount' THEN 3 END AS INTEGER) AS TypeOrder,
       CAST(COUNT(*) AS BIGINT) AS TicketCount, CAST(SUM(Price) AS DECIMAL(18,2)) AS TotalRevenue,
       CAST(CAST((2 * CAST(SUM(Price) * 100 AS HUGEINT) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(14,6)) AS AvgPrice
FROM ticket WHERE IsActive GROUP BY VisitorID, TicketType
"""


def visitor_spend(visitor: DataFrame, ticket: DataFrame, visitor_id=None) -> DataFrame:
    """Each visitor's active-ticket count, spend and mean beside park-wide totals.

    The park-wide figures are one aggregate row joined to every visitor.
    """
    active = ticket.filter(F.col("IsActive"))
    per = active.groupBy("VisitorID").agg(F.count(F.lit(1)).alias("_n"), F.sum("Price").alias("_spent"))
    park = per.agg(F.count(F.lit(1)).alias("TotalVisitorsWithTickets"),
                   F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("TotalActiveTickets"),
                   F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(18,2)").alias("GlobalTotalSpent"))
    v = visitor.select("VisitorID")
    if visitor_id is not None:
        v = v.filter(F.col("VisitorID") == visitor_id)
    out = v.join(per, "VisitorID", "left").crossJoin(park)
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    spent = F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(18,2)")
    avg = F.coalesce(exact_mean(spent, n, 2, "decimal(10,2)"), F.lit(0).cast("decimal(10,2)"))
    return out.select("VisitorID", n.alias("TicketCount"), spent.alias("TotalSpent"), avg.alias("AvgTicketPrice"),
                      "TotalVisitorsWithTickets", "TotalActiveTickets", "GlobalTotalSpent")


VISITOR_SPEND_SQL = """
WITH per AS (SELECT VisitorID, COUNT(*) AS n, SUM(Price) AS s FROM ticket WHERE IsActive GROUP BY VisitorID),
park AS (SELECT CAST(COUNT(*) AS BIGINT) AS TotalVisitorsWithTickets, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS TotalActiveTickets,
                CAST(COALESCE(SUM(s), 0) AS DECIMAL(18,2)) AS GlobalTotalSpent FROM per)
SELECT v.VisitorID, CAST(COALESCE(per.n, 0) AS BIGINT) AS TicketCount, CAST(COALESCE(per.s, 0) AS DECIMAL(18,2)) AS TotalSpent,
       CAST(CASE WHEN per.n IS NULL THEN 0 ELSE CAST((2 * CAST(per.s * 100 AS HUGEINT) + per.n) // (2 * per.n) AS DECIMAL(24,0)) * 0.01 END AS DECIMAL(10,2)) AS AvgTicketPrice,
       park.TotalVisitorsWithTickets, park.TotalActiveTickets, park.GlobalTotalSpent
FROM visitor v LEFT JOIN per ON per.VisitorID = v.VisitorID CROSS JOIN park
"""


def ticket_ledger(ticket: DataFrame, visitor: DataFrame, limit: int | None = 250) -> DataFrame:
    """The newest tickets by number with their holder's name and email (top-k)."""
    joined = ticket.join(visitor.select("VisitorID", F.col("Name").alias("VisitorName"),
                                        F.col("Email").alias("VisitorEmail")), "VisitorID")
    out = joined.select("TicketNumber", "TicketType", "DiscountFor", "Price", "IssueDate", "ExpiryDate",
                        "VisitorID", "IsActive", "VisitorName", "VisitorEmail")
    return head(out, [F.col("TicketNumber").desc()], clamp_limit(limit, 250, 500))


TICKET_LEDGER_SQL = """
SELECT t.TicketNumber, t.TicketType, t.DiscountFor, t.Price, t.IssueDate, t.ExpiryDate, t.VisitorID, t.IsActive,
       v.Name AS VisitorName, v.Email AS VisitorEmail
FROM ticket t JOIN visitor v ON v.VisitorID = t.VisitorID ORDER BY t.TicketNumber DESC LIMIT 250
"""


def visitors_by_gender(visitor: DataFrame) -> DataFrame:
    """Active visitors per stored gender value; null is one group."""
    return visitor.filter(F.col("IsActive")).groupBy("Gender").agg(F.count(F.lit(1)).alias("VisitorCount"))


VISITORS_BY_GENDER_SQL = """
SELECT Gender, CAST(COUNT(*) AS BIGINT) AS VisitorCount FROM visitor WHERE IsActive GROUP BY Gender
"""


def visitors_by_age_group(visitor: DataFrame) -> DataFrame:
    """Active visitors per age band, in display order; empty bands have no row."""
    age = F.col("Age")
    band = (F.when(age.isNull(), 0).when(age < 18, 1).when(age <= 29, 2).when(age <= 44, 3)
            .when(age <= 64, 4).otherwise(5))
    labels = F.array(*[F.lit(g) for g in AGE_GROUPS])
    return (visitor.filter(F.col("IsActive")).groupBy(band.cast("int").alias("GroupOrder"))
            .agg(F.count(F.lit(1)).alias("VisitorCount"))
            .select(F.element_at(labels, F.col("GroupOrder") + 1).alias("AgeGroup"), "GroupOrder", "VisitorCount"))


VISITORS_BY_AGE_GROUP_SQL = """
WITH b AS (SELECT CASE WHEN Age IS NULL THEN 0 WHEN Age < 18 THEN 1 WHEN Age <= 29 THEN 2 WHEN Age <= 44 THEN 3
                       WHEN Age <= 64 THEN 4 ELSE 5 END AS g FROM visitor WHERE IsActive)
SELECT ['Unknown','<18','18-29','30-44','45-64','65+'][g + 1] AS AgeGroup, CAST(g AS INTEGER) AS GroupOrder,
       CAST(COUNT(*) AS BIGINT) AS VisitorCount FROM b GROUP BY g
"""


def canonical_ticket_type(c) -> F.Column:
    """Trimmed ticket type: old names map to new, known names in any case to canonical, else null."""
    t = strip_ws(c)
    expr = F.lit(None).cast("string")
    for name in reversed(TICKET_TYPES):
        expr = F.when(F.lower(t) == name.lower(), F.lit(name)).otherwise(expr)
    for old, new in LEGACY_TICKET_TYPES.items():
        expr = F.when(t == old, F.lit(new)).otherwise(expr)
    return expr


def canonical_discount_for(c) -> F.Column:
    """Trimmed beneficiary: blank, null or 'none' as 'None'; Child, Senior, Veteran kept; else null."""
    t = strip_ws(c)
    return (F.when(t.isNull() | (t == "") | (F.lower(t) == "none"), F.lit("None"))
            .when(t.isin(*DISCOUNT_BENEFICIARIES), t)
            .otherwise(F.lit(None).cast("string")))


def normalize_tickets(ticket: DataFrame) -> DataFrame:
    """Canonical ticket type and discount beneficiary from raw text."""
    return ticket.select("TicketNumber", canonical_ticket_type("TicketType").alias("TicketType"),
                         canonical_discount_for("DiscountFor").alias("DiscountFor"))


NORMALIZE_TICKETS_SQL = """
WITH t AS (SELECT TicketNumber, regexp_replace(TicketType, '^\\s+|\\s+$', '', 'g') AS ty,
                  regexp_replace(DiscountFor, '^\\s+|\\s+$', '', 'g') AS df FROM ticket)
SELECT TicketNumber,
       CASE WHEN ty = 'General' THEN 'Basic' WHEN ty = 'VIP' THEN 'Membership'
            WHEN lower(ty) = 'basic' THEN 'Basic' WHEN lower(ty) = 'membership' THEN 'Membership'
            WHEN lower(ty) = 'discount' THEN 'Discount' END AS TicketType,
       CASE WHEN df IS NULL OR df = '' OR lower(df) = 'none' THEN 'None'
            WHEN df IN ('Child','Senior','Veteran') THEN df END AS DiscountFor
FROM t
"""


def migrate_ticket_types(ticket: DataFrame) -> DataFrame:
    """Bring tickets to the current type scheme.

    General becomes Basic and VIP becomes Membership; a missing DiscountFor
    reads as 'None' and is reset to 'None' on every non-discount ticket.
    Running it twice equals running it once.
    """
    if "DiscountFor" not in ticket.columns:
        ticket = ticket.withColumn("DiscountFor", F.lit("None"))
    k = ci("TicketType")
    new_type = F.col("TicketType")
    for old, new in LEGACY_TICKET_TYPES.items():
        new_type = F.when(k == old.lower(), F.lit(new)).otherwise(new_type)
    migrated = ticket.withColumn("TicketType", new_type)
    discount_for = F.when(ci("TicketType") == "discount", F.coalesce("DiscountFor", F.lit("None"))) \
        .otherwise(F.lit("None"))
    return migrated.withColumn("DiscountFor", discount_for).select(
        "TicketNumber", "TicketType", "DiscountFor", "Price", "IssueDate", "ExpiryDate", "VisitorID", "IsActive")


MIGRATE_TICKET_TYPES_SQL = """
WITH m AS (SELECT *, CASE lower(rtrim(TicketType)) WHEN 'general' THEN 'Basic' WHEN 'vip' THEN 'Membership' ELSE TicketType END AS nt FROM ticket)
SELECT TicketNumber, nt AS TicketType,
       CASE WHEN lower(rtrim(nt)) = 'discount' THEN COALESCE(DiscountFor, 'None') ELSE 'None' END AS DiscountFor,
       Price, IssueDate, ExpiryDate, VisitorID, IsActive
FROM m
"""


def area_reviews(review: DataFrame, area: DataFrame, visitor=None, area_id=None, min_rating=None,
                 max_rating=None, include_inactive: bool = False) -> DataFrame:
    """Reviews with their area name (areas must exist), active ones by default."""
    r = review if include_inactive else review.filter(F.col("IsActive"))
    if visitor is not None:
        r = r.filter(F.col("VisitorID") == visitor)
    if area_id is not None:
        r = r.filter(F.col("AreaID") == area_id)
    if min_rating is not None:
        r = r.filter(F.col("Feedback") >= min_rating)
    if max_rating is not None:
        r = r.filter(F.col("Feedback") <= max_rating)
    return (r.join(area.select("AreaID", "AreaName"), "AreaID")
            .select("ReviewID", "VisitorID", "AreaID", "AreaName", "Feedback", "Comment", "DateSubmitted"))


AREA_REVIEWS_SQL = """
SELECT r.ReviewID, r.VisitorID, r.AreaID, a.AreaName, r.Feedback, r.Comment, r.DateSubmitted
FROM review r JOIN area a ON a.AreaID = r.AreaID WHERE r.IsActive
"""


def recent_reviews(review: DataFrame, visitor: DataFrame, area: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Reviews since ``as_of - days`` (no upper bound, active or not) with visitor and area."""
    since = F.date_sub(as_date(as_of), days)
    return (review.filter(F.col("DateSubmitted") >= since)
            .join(visitor.select("VisitorID", "Name"), "VisitorID")
            .join(area.select("AreaID", "AreaName"), "AreaID")
            .select("ReviewID", "Name", "AreaName", "Feedback", "DateSubmitted"))


RECENT_REVIEWS_SQL = """
SELECT r.ReviewID, v.Name, a.AreaName, r.Feedback, r.DateSubmitted
FROM review r JOIN visitor v ON v.VisitorID = r.VisitorID JOIN area a ON a.AreaID = r.AreaID
WHERE r.DateSubmitted >= DATE '2026-05-31'
"""


def _active_review_stats(review: DataFrame) -> DataFrame:
    return (review.filter(F.col("IsActive")).groupBy("AreaID")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("Feedback").alias("_sum")))


def area_ratings(area: DataFrame, review: DataFrame, reviewed_only: bool = False) -> DataFrame:
    """Mean rating and count of active reviews per area; unreviewed areas kept unless ``reviewed_only``."""
    out = area.select("AreaID", "AreaName").join(_active_review_stats(review), "AreaID", "left")
    out = out.select("AreaID", "AreaName", (F.col("_sum") / F.col("_n")).cast("double").alias("AvgRating"),
                     F.coalesce("_n", F.lit(0)).cast("bigint").alias("ReviewCount"))
    return out.filter(F.col("ReviewCount") > 0) if reviewed_only else out


AREA_RATINGS_SQL = """
SELECT a.AreaID, a.AreaName, AVG(r.Feedback)::DOUBLE AS AvgRating, CAST(COUNT(r.ReviewID) AS BIGINT) AS ReviewCount
FROM area a LEFT JOIN (SELECT * FROM review WHERE IsActive) r ON r.AreaID = a.AreaID GROUP BY a.AreaID, a.AreaName
"""


def top_rated_areas(area: DataFrame, review: DataFrame, min_avg: float = 8) -> DataFrame:
    """Areas whose mean rating over all their reviews (inactive too) reaches ``min_avg``."""
    stats = review.groupBy("AreaID").agg(F.avg("Feedback").cast("double").alias("AvgRating"))
    return (stats.filter(F.col("AvgRating") >= F.lit(min_avg))
            .join(area.select("AreaID", "AreaName"), "AreaID")
            .select("AreaID", "AreaName", "AvgRating"))


TOP_RATED_AREAS_SQL = """
SELECT a.AreaID, a.AreaName, AVG(r.Feedback)::DOUBLE AS AvgRating
FROM review r JOIN area a ON a.AreaID = r.AreaID GROUP BY a.AreaID, a.AreaName HAVING AVG(r.Feedback) >= 8
"""


def popular_areas(area: DataFrame, review: DataFrame) -> DataFrame:
    """All areas ranked by active review count, then rounded mean rating, then ID.

    The ranking window runs over one row per area, never over reviews.
    """
    stats = area.select("AreaID", "AreaName").join(_active_review_stats(review), "AreaID", "left")
    stats = stats.select("AreaID", "AreaName", F.coalesce("_n", F.lit(0)).cast("bigint").alias("ReviewCount"),
                         exact_mean(F.col("_sum"), F.col("_n"), 2, "decimal(6,2)").alias("AvgRating"))
    order = Window.orderBy(F.col("ReviewCount").desc(), F.col("AvgRating").desc_nulls_last(), F.col("AreaID"))
    return stats.withColumn("Position", F.row_number().over(order).cast("int"))


POPULAR_AREAS_SQL = """
WITH s AS (
  SELECT a.AreaID, a.AreaName, CAST(COUNT(r.ReviewID) AS BIGINT) AS ReviewCount,
         CAST(CAST((200 * SUM(r.Feedback) + COUNT(r.ReviewID)) // NULLIF(2 * COUNT(r.ReviewID), 0) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(6,2)) AS AvgRating
  FROM area a LEFT JOIN (SELECT * FROM review WHERE IsActive) r ON r.AreaID = a.AreaID GROUP BY a.AreaID, a.AreaName)
SELECT *, CAST(row_number() OVER (ORDER BY ReviewCount DESC, AvgRating DESC NULLS LAST, AreaID) AS INTEGER) AS Position FROM s
"""


def review_report(review: DataFrame, area: DataFrame, visitor: DataFrame, limit: int | None = 200) -> DataFrame:
    """The latest active reviews (by ID) with area (inner) and visitor name (left)."""
    r = review.filter(F.col("IsActive")).join(area.select("AreaID", "AreaName"), "AreaID")
    r = head(r, [F.col("ReviewID").desc()], clamp_limit(limit, 200, 10000))
    return (r.join(visitor.select("VisitorID", F.col("Name").alias("VisitorName")), "VisitorID", "left")
            .select("ReviewID", "VisitorID", "VisitorName", "AreaID", "AreaName",
                    F.col("Feedback").alias("Rating"), "Comment", "DateSubmitted"))


REVIEW_REPORT_SQL = """
WITH c AS (SELECT r.*, a.AreaName FROM review r JOIN area a ON a.AreaID = r.AreaID WHERE r.IsActive ORDER BY r.ReviewID DESC LIMIT 200)
SELECT c.ReviewID, c.VisitorID, v.Name AS VisitorName, c.AreaID, c.AreaName, c.Feedback AS Rating, c.Comment, c.DateSubmitted
FROM c LEFT JOIN visitor v ON v.VisitorID = c.VisitorID
"""

# White space of any kind: ASCII spaces and controls, no-break and other Unicode spaces.
WHITESPACE_RUN = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                  r"\x{202F}\x{205F}\x{3000}\x{FEFF}]+")
# Curly and prime-like apostrophes that previews show as a plain apostrophe.
APOSTROPHES = "‘’‚‛′‵ʼ"
ELLIPSIS = "…"


def text_preview(c, max_len: int | None = 120, collapse: bool = True, straighten: bool = True) -> F.Column:
    """One-line preview: white-space runs collapsed, apostrophes straightened, long text cut with '…'."""
    t = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    if collapse:
        t = F.regexp_replace(t, WHITESPACE_RUN, " ")
    if straighten:
        t = F.translate(t, APOSTROPHES, "'" * len(APOSTROPHES))
    if max_len is not None:
        t = F.when(F.length(t) > max_len, F.concat(F.substring(t, 1, max_len - 3), F.lit(ELLIPSIS))).otherwise(t)
    return t


def review_previews(review: DataFrame, max_len: int = 120) -> DataFrame:
    """Short one-line previews of review comments."""
    return review.select("ReviewID", text_preview("Comment", max_len).alias("Preview"))


REVIEW_PREVIEWS_SQL = """
WITH p AS (SELECT ReviewID, translate(regexp_replace(COALESCE(Comment, ''),
              '[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+', ' ', 'g'),
              '‘’‚‛′‵ʼ', repeat(chr(39), 7)) AS t FROM review)
SELECT ReviewID, CASE WHEN length(t) > 120 THEN substr(t, 1, 117) || '…' ELSE t END AS Preview FROM p
"""


def search_visitors(visitor: DataFrame, q: str | None, limit: int | None = 200) -> DataFrame:
    """Visitors whose name, email or phone contains the term (LIKE, case-insensitive); highest IDs first."""
    v = visitor
    if q is not None and q.strip():
        pattern = f"%{q.strip().lower()}%"
        v = v.filter(F.lower(F.rtrim("Name")).like(pattern) | F.lower(F.rtrim("Email")).like(pattern)
                     | F.coalesce(F.lower(F.rtrim("Phone")).like(pattern), F.lit(False)))
    v = v.select("VisitorID", "Name", "Email", "Phone", "Gender", "Age", "IsActive", "CreatedAt")
    return head(v, [F.col("VisitorID").desc()], clamp_limit(limit, 200, 500))


SEARCH_VISITORS_SQL = """
SELECT VisitorID, Name, Email, Phone, Gender, Age, IsActive, CreatedAt FROM visitor
WHERE lower(rtrim(Name)) LIKE '%ren%' OR lower(rtrim(Email)) LIKE '%ren%' OR lower(rtrim(Phone)) LIKE '%ren%'
ORDER BY VisitorID DESC LIMIT 200
"""
