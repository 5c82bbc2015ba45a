"""Batch change operators: the application's single-row writes, applied to sets.

Each operator takes the current table(s) and a DataFrame of changes ordered
by a ``seq`` column, and returns the new table(s) plus a ``rejected`` frame
with a reason where the application would have refused the write.  Nothing
is updated in place: callers publish the returned tables (see
:mod:`parkops.sources.publish`).

The latest change per key wins through ``max_by(struct, seq)``, a partial
aggregate, so a key changed many times never gathers in one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.functions.text import ci, ci_eq, name_key
from parkops.operators.common import as_date
from parkops.operators.keys import assign_ids, max_key
from parkops.operators.maintenance import maintenance_alerts

TASK_DEFAULT_STATUS = "Pending"
ATTRACTION_STATUSES = ("Open", "Closed", "Restricted", "NeedsMaintenance", "UnderMaintenance",
                       "ClosedDueToWeather")
ITEM_PATCHABLE = ("ItemName", "BuyPrice", "SellPrice", "DiscountPrice", "LowStockThreshold", "IsActive")


def _rejected(df: DataFrame, key: str, reason: F.Column) -> DataFrame:
    return df.select(F.col("seq"), F.col(key).alias("Key"), reason.alias("Reason"))


def append_tasks(tasks: DataFrame, new_tasks: DataFrame, as_of) -> dict[str, DataFrame]:
    """Append maintenance tasks with defaults and keys continuing from the current maximum.

    ``new_tasks`` has ``seq``, ``EmployeeID``, ``TaskDescription`` and
    optionally ``AreaID``, ``Status``, ``Severity``, ``DueDate``.  Status
    defaults to Pending and ``CreatedAt`` is the start of ``as_of``.  A task
    without employee or description, or due before ``as_of``, is rejected.
    """
    cols = set(new_tasks.columns)

    def opt(name, dtype):
        return F.col(name).cast(dtype) if name in cols else F.lit(None).cast(dtype)

    rows = new_tasks.select(
        "seq", F.col("EmployeeID").cast("bigint").alias("EmployeeID"), opt("AreaID", "bigint").alias("AreaID"),
        F.col("TaskDescription").cast("string").alias("TaskDescription"),
        F.coalesce(opt("Status", "string"), F.lit(TASK_DEFAULT_STATUS)).alias("Status"),
        opt("DueDate", "date").alias("DueDate"), opt("Severity", "string").alias("Severity"))
    reason = (F.when(F.col("EmployeeID").isNull() | F.col("TaskDescription").isNull()
                     | (F.trim("TaskDescription") == ""), F.lit("missing_field"))
              .when(F.col("DueDate") < as_date(as_of), F.lit("due_in_past")))
    checked = rows.withColumn("_reason", reason)
    ok = checked.filter(F.col("_reason").isNull()).drop("_reason")
    keyed = assign_ids(ok, ["seq"], "MaintenanceAssignmentID", max_key(tasks, "MaintenanceAssignmentID"),
                       block_col="seq")
    appended = keyed.withColumn("CreatedAt", F.to_timestamp_ntz(as_date(as_of))).select(tasks.columns)
    return {"table": tasks.unionByName(appended), "appended": appended,
            "rejected": _rejected(checked.filter(F.col("_reason").isNotNull()), "EmployeeID", F.col("_reason"))}


def latest_per_key(changes: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The last change (highest ``seq``) per key, as one struct ``_last`` of ``value_cols``."""
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "seq").alias("_last"))


def patch_items(items: DataFrame, patches: DataFrame) -> dict[str, DataFrame]:
    """Apply keyed column patches to retail items.

    ``patches`` rows are (seq, ItemID, Column, Value) with the value as text.
    Per item and column the highest ``seq`` wins and may set null.  Patches
    for unknown items or columns, or whose value does not convert, are
    rejected.
    """
    types = dict(items.dtypes)
    known_cols = F.array(*[F.lit(c) for c in ITEM_PATCHABLE])
    keys = items.select("ItemID", F.lit(True).alias("_known"))
    checked = patches.join(keys, "ItemID", "left")
    converted = F.lit(None)
    for c in ITEM_PATCHABLE:
        converted = F.when(F.col("Column") == c, F.struct(*[
            (F.col("Value").try_cast(types[k]) if k == c else F.lit(None).cast(types[k])).alias(k)
            for k in ITEM_PATCHABLE])).otherwise(converted)
    checked = checked.withColumn("_conv", converted)
    bad_value = F.col("Value").isNotNull() & F.col("_conv").isNotNull() & F.coalesce(*[
        F.when(F.col("Column") == c, F.col("_conv")[c].isNull()) for c in ITEM_PATCHABLE])
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_item"))
              .when(~F.array_contains(known_cols, F.col("Column")), F.lit("unknown_column"))
              .when(bad_value, F.lit("bad_value")))
    checked = checked.withColumn("_reason", reason)
    good = checked.filter(F.col("_reason").isNull())
    last = good.groupBy("ItemID", "Column").agg(F.max_by("_conv", "seq").alias("_v"))
    wide = last.groupBy("ItemID").agg(*[
        F.max_by(F.struct(F.lit(True).alias("set"), F.col("_v")[c].alias("value")),
                 F.when(F.col("Column") == c, F.lit(1))).alias(f"_p_{c}") for c in ITEM_PATCHABLE])
    out = items.join(wide, "ItemID", "left")
    for c in ITEM_PATCHABLE:
        p = F.col(f"_p_{c}")
        out = out.withColumn(c, F.when(p.isNotNull() & p["set"], p["value"]).otherwise(F.col(c)))
    return {"table": out.select(items.columns),
            "rejected": _rejected(checked.filter(F.col("_reason").isNotNull()), "ItemID", F.col("_reason"))}


def upsert(table: DataFrame, rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Insert rows with new keys; for existing keys overwrite only ``columns``.

    Within ``rows`` the highest ``seq`` per key wins.  A full outer join on
    the key merges both sides in one shuffle.
    """
    latest = latest_per_key(rows, [key], [c for c in table.columns if c != key]).select(key, "_last")
    exists = F.col("_in_table")
    merged = table.withColumn("_in_table", F.lit(True)).join(latest, key, "full_outer")
    out = []
    for c in table.columns:
        if c == key:
            out.append(F.col(key))
        elif c in columns:
            out.append(F.when(F.col("_last").isNotNull(), F.col("_last")[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(exists.isNull(), F.col("_last")[c]).otherwise(F.col(c)).alias(c))
    return merged.select(out)


def insert_missing_by_name(table: DataFrame, names: DataFrame, key: str, name_col: str) -> dict[str, DataFrame]:
    """Idempotent catalogue load: add names not already present, with continuing keys.

    Names compare as the database does, ignoring case and trailing spaces;
    a null name matches a null name.  Each missing name is added once.
    """
    incoming = (names.select("seq", F.col(name_col).alias(name_col))
                .withColumn("_k", ci(name_col)).groupBy("_k")
                .agg(F.min("seq").alias("seq"), F.min_by(name_col, "seq").alias(name_col)))
    present = table.select(ci(name_col).alias("_k")).distinct()
    missing = incoming.join(present, incoming["_k"].eqNullSafe(present["_k"]), "left_anti")
    added = assign_ids(missing, ["seq"], key, max_key(table, key), block_col="seq")
    added = added.select(*[F.col(c) if c in (key, name_col) else F.lit(None).cast(t).alias(c)
                           for c, t in table.dtypes])
    return {"table": table.unionByName(added), "added": added}


def delete_visitors(visitor: DataFrame, ticket: DataFrame, review: DataFrame, transactionlog: DataFrame,
                    requests: DataFrame) -> dict[str, DataFrame]:
    """Delete visitors under the foreign-key rules of the source schema.

    Tickets and reviews of a deleted visitor cascade; a visitor referenced by
    any sale-log row cannot be deleted (that foreign key is RESTRICT).  Each
    request (seq, VisitorID) yields one outcome row.
    """
    wanted = requests.groupBy("VisitorID").agg(F.min("seq").alias("seq"))
    has_sales = transactionlog.select("VisitorID").distinct().withColumn("_sales", F.lit(True))
    known = visitor.select("VisitorID", F.lit(True).alias("_known"))
    outcome = (wanted.join(known, "VisitorID", "left").join(has_sales, "VisitorID", "left")
               .withColumn("Reason", F.when(F.col("_known").isNull(), F.lit("unknown_visitor"))
                           .when(F.col("_sales").isNotNull(), F.lit("has_sales")))
               .withColumn("Deleted", F.col("Reason").isNull()))
    gone = outcome.filter("Deleted").select("VisitorID")
    tickets_removed = ticket.join(gone, "VisitorID", "left_semi").groupBy("VisitorID").agg(
        F.count(F.lit(1)).alias("TicketsRemoved"))
    reviews_removed = review.join(gone, "VisitorID", "left_semi").groupBy("VisitorID").agg(
        F.count(F.lit(1)).alias("ReviewsRemoved"))
    report = (outcome.join(tickets_removed, "VisitorID", "left").join(reviews_removed, "VisitorID", "left")
              .select("seq", "VisitorID", "Deleted", "Reason",
                      F.coalesce("TicketsRemoved", F.lit(0)).alias("TicketsRemoved"),
                      F.coalesce("ReviewsRemoved", F.lit(0)).alias("ReviewsRemoved")))
    return {"visitor": visitor.join(gone, "VisitorID", "left_anti"),
            "ticket": ticket.join(gone, "VisitorID", "left_anti"),
            "review": review.join(gone, "VisitorID", "left_anti"),
            "outcome": report}


def mark_alerts_handled(alerts: DataFrame, marks: DataFrame) -> dict[str, DataFrame]:
    """Set Handled to 'Yes' for marked alerts that are still open ('No')."""
    marked = marks.select("AlertID").distinct().withColumn("_mark", F.lit(True))
    joined = alerts.join(marked, "AlertID", "left")
    applies = F.col("_mark").isNotNull() & F.coalesce(ci_eq("Handled", "No"), F.lit(False))
    out = joined.withColumn("_changed", applies).withColumn(
        "Handled", F.when(applies, F.lit("Yes")).otherwise(F.col("Handled")))
    return {"table": out.select(alerts.columns),
            "changed": out.filter("_changed").select("AlertID", "AttractionID")}


def set_visitor_active(visitor: DataFrame, flags: DataFrame) -> DataFrame:
    """Apply activate/deactivate flags (seq, VisitorID, IsActive); the latest per visitor wins."""
    last = flags.groupBy("VisitorID").agg(F.max_by("IsActive", "seq").alias("_flag"))
    return (visitor.join(last, "VisitorID", "left")
            .withColumn("IsActive", F.coalesce(F.col("_flag"), F.col("IsActive"))).select(visitor.columns))


def set_attraction_status(attraction: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply status changes (seq, AttractionID, Status) and raise maintenance alerts.

    Only the six known statuses are accepted.  Every accepted change to
    NeedsMaintenance raises an alert by the attraction's severity, including
    repeated ones; the table keeps each attraction's latest status.
    """
    canon = F.lit(None).cast("string")
    for s in reversed(ATTRACTION_STATUSES):
        canon = F.when(ci("Status") == s.lower(), F.lit(s)).otherwise(canon)
    keyed = changes.withColumn("_status", canon)
    known = attraction.select("AttractionID", "AttractionName", "SeverityLevel")
    checked = keyed.join(known, "AttractionID", "left")
    reason = (F.when(F.col("AttractionName").isNull(), F.lit("unknown_attraction"))
              .when(F.col("_status").isNull(), F.lit("unknown_status")))
    checked = checked.withColumn("_reason", reason)
    good = checked.filter(F.col("_reason").isNull())
    alerts = maintenance_alerts(good.select("seq", "AttractionID", "AttractionName", "SeverityLevel",
                                            F.col("_status").alias("Status")))
    last = good.groupBy("AttractionID").agg(F.max_by("_status", "seq").alias("_last"))
    table = (attraction.join(last, "AttractionID", "left")
             .withColumn("Status", F.coalesce("_last", "Status")).select(attraction.columns))
    return {"table": table, "alerts": alerts,
            "rejected": _rejected(checked.filter(F.col("_reason").isNotNull()), "AttractionID", F.col("_reason"))}


def complete_tasks(tasks: DataFrame, maintenance: DataFrame, updates: DataFrame, as_of) -> dict[str, DataFrame]:
    """Apply task updates; each move into Completed writes a repair-history row.

    ``updates`` rows are (seq, MaintenanceAssignmentID, Status, and
    optionally Severity, DueDate, EmployeeID).  The status before an update
    is the previous update's (by seq) or the stored one.  A history row has
    start ``as_of``, end the task's due date (else ``as_of``), severity the
    update's (else Low), no attraction, status Completed, and a key
    continuing the history table.
    """
    cols = set(updates.columns)
    stored = tasks.select("MaintenanceAssignmentID", F.col("Status").alias("_stored"),
                          F.col("DueDate").alias("_due"), F.col("EmployeeID").alias("_emp"))
    per_task = Window.partitionBy("MaintenanceAssignmentID").orderBy("seq")
    u = updates.join(stored, "MaintenanceAssignmentID")
    earlier = per_task.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last("Status", ignorenulls=True).over(earlier), F.col("_stored"))
    u = u.withColumn("_before", before)
    moved = u.filter(ci_eq("Status", "Completed") & ~F.coalesce(ci_eq("_before", "Completed"), F.lit(False)))
    severity = F.coalesce(F.col("Severity"), F.lit("Low")) if "Severity" in cols else F.lit("Low")
    due = F.coalesce(F.col("DueDate").cast("date"), F.col("_due")) if "DueDate" in cols else F.col("_due")
    emp = F.coalesce(F.col("EmployeeID").cast("bigint"), F.col("_emp")) if "EmployeeID" in cols else F.col("_emp")
    rows = moved.select("seq", emp.alias("EmployeeID"), F.lit(None).cast("bigint").alias("AttractionID"),
                        as_date(as_of).alias("DateStart"), F.coalesce(due, as_date(as_of)).alias("DateEnd"),
                        severity.alias("Severity"), F.lit("Completed").alias("Status"))
    history = assign_ids(rows, ["seq"], "MaintenanceID", max_key(maintenance, "MaintenanceID"), block_col="seq")
    history = history.select(maintenance.columns)
    last = (updates.where("Status IS NOT NULL").groupBy("MaintenanceAssignmentID")
            .agg(F.max_by("Status", "seq").alias("_last")))
    new_tasks = (tasks.join(last, "MaintenanceAssignmentID", "left")
                 .withColumn("Status", F.coalesce("_last", "Status")).select(tasks.columns))
    return {"tasks": new_tasks, "history_added": history, "maintenance": maintenance.unionByName(history)}


def append_rows(table: DataFrame, rows: DataFrame, key: str, defaults: dict | None = None) -> dict[str, DataFrame]:
    """Append ``rows`` (ordered by ``seq``) with defaults and keys continuing from the maximum.

    Columns missing from ``rows`` take ``defaults`` (else null); a key given
    in ``rows`` is kept, a null key is assigned after all given ones.  A given
    key that the table has already, or that an earlier row took, is rejected.
    """
    defaults = defaults or {}
    types = dict(table.dtypes)
    filled = rows
    for c, t in types.items():
        if c not in rows.columns:
            filled = filled.withColumn(c, F.lit(defaults.get(c)).cast(t))
        elif c in defaults:
            filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(defaults[c]).cast(t)))
    given = filled.filter(F.col(key).isNotNull())
    taken = table.select(key).distinct().withColumn("_taken", F.lit(True))
    first = given.groupBy(key).agg(F.min("seq").alias("_first"))
    checked = given.join(taken, key, "left").join(first, key)
    fresh = F.col("_taken").isNull() & (F.col("seq") == F.col("_first"))
    start = max(max_key(table, key), max_key(given, key))
    missing = assign_ids(filled.filter(F.col(key).isNull()).drop(key), ["seq"], key, start, block_col="seq")
    return {"table": table.unionByName(checked.filter(fresh).select(table.columns)).unionByName(missing.select(table.columns)),
            "rejected": _rejected(checked.filter(~fresh), key, F.lit("key_exists"))}


def update_rows(table: DataFrame, patches: DataFrame, key: str, columns: list[str],
                owner_col: str | None = None) -> DataFrame:
    """Keyed column patches (seq, key, Column, Value[, Owner]); the latest per key and column wins.

    Only ``columns`` may change, values are cast to the column type and may
    be null; a value that doesn't convert is ignored.  With ``owner_col`` a patch applies only to rows whose
    ``owner_col`` equals the patch's ``Owner`` (a visitor editing their own
    booking, for example).
    """
    types = dict(table.dtypes)
    p = patches.filter(F.col("Column").isin(*columns))
    for c in columns:
        p = p.filter((F.col("Column") != c) | F.col("Value").isNull() | F.col("Value").try_cast(types[c]).isNotNull())
    if owner_col is not None:
        owners = table.select(F.col(key).alias("_k"), F.col(owner_col).alias("_owner"))
        p = p.join(owners, p[key] == owners["_k"]).filter(F.col("Owner") == F.col("_owner")).drop("_k", "_owner")
    last = p.groupBy(key, "Column").agg(F.max_by("Value", "seq").alias("_v"))
    wide = last.groupBy(key).agg(*[
        F.max_by(F.struct(F.lit(True).alias("set"), F.col("_v").alias("v")),
                 F.when(F.col("Column") == c, F.lit(1))).alias(f"_p_{c}") for c in columns])
    out = table.join(wide, key, "left")
    for c in columns:
        pc = F.col(f"_p_{c}")
        out = out.withColumn(c, F.when(pc.isNotNull(), pc["v"].try_cast(types[c])).otherwise(F.col(c)))
    return out.select(table.columns)


def delete_rows(table: DataFrame, keys: DataFrame, key: str,
                children: list[tuple[str, DataFrame, str, str]] | None = None) -> dict[str, DataFrame]:
    """Delete rows by key under foreign-key rules.

    ``children`` lists (name, child table, foreign-key column, rule) with
    rule 'cascade' (child rows go too), 'set_null' (the reference is
    cleared) or 'restrict' (a referenced row is not deleted).  Returns the
    new parent table, each child table and an ``outcome`` frame.
    """
    wanted = keys.select(key).distinct()
    blocked = None
    for name, child, fk, rule in children or []:
        if rule == "restrict":
            refs = child.select(F.col(fk).alias(key)).distinct().join(wanted, key, "left_semi")
            blocked = refs if blocked is None else blocked.unionByName(refs)
    gone = wanted.join(table.select(key), key, "left_semi")
    if blocked is not None:
        gone = gone.join(blocked.distinct(), key, "left_anti")
    out = {"table": table.join(gone, key, "left_anti")}
    for name, child, fk, rule in children or []:
        if rule == "cascade":
            out[name] = child.join(gone.withColumnRenamed(key, fk), fk, "left_anti")
        elif rule == "set_null":
            marked = gone.select(F.col(key).alias("_gone"), F.lit(True).alias("_hit"))
            out[name] = (child.join(marked, child[fk] == marked["_gone"], "left")
                         .withColumn(fk, F.when(F.col("_hit"), F.lit(None).cast(dict(child.dtypes)[fk]))
                                     .otherwise(F.col(fk))).select(child.columns))
        else:
            out[name] = child
    out["outcome"] = wanted.join(gone.withColumn("Deleted", F.lit(True)), key, "left") \
        .withColumn("Deleted", F.coalesce("Deleted", F.lit(False)))
    return out


def set_access(employee: DataFrame, changes: DataFrame, as_of_ts) -> DataFrame:
    """Apply access revocations (seq, EmployeeID, Revoked); the latest per employee wins.

    Revoking sets ``AccessRevoked`` and stamps ``AccessRevokedAt`` with
    ``as_of_ts``; restoring clears both.
    """
    last = changes.groupBy("EmployeeID").agg(F.max_by("Revoked", "seq").alias("_revoked"))
    out = employee.join(last, "EmployeeID", "left")
    revoked = F.coalesce(F.col("_revoked"), F.col("AccessRevoked"))
    stamp = (F.when(F.col("_revoked").isNull(), F.col("AccessRevokedAt"))
             .when(F.col("_revoked"), F.lit(as_of_ts).cast("timestamp_ntz"))
             .otherwise(F.lit(None).cast("timestamp_ntz")))
    return out.withColumn("AccessRevoked", revoked).withColumn("AccessRevokedAt", stamp).select(employee.columns)
