"""Change detection between incoming or rebuilt visits and stored visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tarry.operators.messages import is_ok
from tarry.schemas import VISIT_NATURAL_KEY, VISIT_VALUE_COLUMNS
from tarry.sources.folders import materialize

_VALUE_COLUMNS = ["exited_at", "dwell_seconds"]
_VERSION_COLUMNS = ["received_at", "message_id"]


def classify_messages(messages: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``message_id`` and ``status`` for validated messages, replacing ``ok`` with a deduplication status.

    The status is ``already_stored`` if a stored visit has the same five values, ``repeat`` if a message with a
    smaller id does, and ``new`` otherwise. Comparisons are null-safe.
    """
    # Struct comparison is null-safe, and adding 0.0 normalizes negative zero.
    visit_struct = struct(
        *VISIT_VALUE_COLUMNS[:-1], (col("dwell_seconds") + 0.0).alias("dwell_seconds")
    ).alias("visit")
    accepted = messages.where(is_ok()).select("message_id", visit_struct)
    first_messages = materialize(
        accepted.groupBy("visit").agg(F.min("message_id").alias("first_id"))
    )
    stored = (
        visits.select(visit_struct)
        .join(first_messages, "visit", "left_semi")
        .distinct()
    )
    visit_lookup = materialize(
        first_messages.join(stored.withColumn("is_stored", lit(True)), "visit", "left")
    )
    status = (
        when(col("is_stored"), "already_stored")
        .when(col("message_id") > col("first_id"), "repeat")
        .otherwise("new")
    )
    rejected = messages.where(~is_ok()).select("message_id", "status")
    return (
        accepted.join(visit_lookup, "visit")
        .select("message_id", status.alias("status"))
        .union(rejected)
    )


def get_latest_stored_visits(visits: DataFrame) -> DataFrame:
    """Return the exit and dwell of the row with the highest ``visit_id`` per zone, MAC and entry time."""
    return visits.groupBy(VISIT_NATURAL_KEY).agg(
        *(max_by(name, "visit_id").alias(name) for name in _VALUE_COLUMNS)
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the most recently received message per zone, MAC and entry time. Ties go to the highest id."""
    latest = F.max(struct(*_VERSION_COLUMNS, *_VALUE_COLUMNS)).alias("latest")
    return (
        messages.groupBy(VISIT_NATURAL_KEY)
        .agg(latest)
        .select(*VISIT_NATURAL_KEY, "latest.*")
    )


def get_pending_upserts(latest_messages: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``latest_messages`` that are missing from ``target`` or newer than its version, with an ``action``.

    The action is ``inserted`` if the visit is not in the target, ``updated`` if its exit or dwell differs, and
    ``unchanged`` otherwise.
    """
    existing = target.select(
        *VISIT_NATURAL_KEY,
        struct(*_VALUE_COLUMNS).alias("held_values"),
        struct(*_VERSION_COLUMNS).alias("held_version")
    )
    is_new = col("held_values").isNull()
    action = (
        when(is_new, "inserted")
        .when(struct(*_VALUE_COLUMNS) != col("held_values"), "updated")
        .otherwise("unchanged")
    )
    joined = latest_messages.join(existing, VISIT_NATURAL_KEY, "left")
    upserts = joined.where(is_new | (struct(*_VERSION_COLUMNS) > col("held_version")))
    return upserts.select(*latest_messages.columns, action.alias("action"))


def diff_visits(old_visits: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Diff two snapshots of visits, returning an ``insert``, ``delete`` or ``update`` per changed natural key.

    Each row has ``old_exited_at``, ``new_exited_at`` and the new ``dwell_seconds``.
    """
    before = old_visits.select(
        *VISIT_NATURAL_KEY, col("exited_at").alias("old_exited_at")
    )
    after = new_visits.select(
        *VISIT_NATURAL_KEY, col("exited_at").alias("new_exited_at"), "dwell_seconds"
    )
    action = (
        when(col("old_exited_at").isNull(), "insert")
        .when(col("new_exited_at").isNull(), "delete")
        .when(col("old_exited_at") != col("new_exited_at"), "update")
    )
    return (
        before.join(after, VISIT_NATURAL_KEY, "full")
        .withColumn("action", action)
        .dropna(subset="action")
    )
