"""The visit store: the fact table ``visits`` with its dimensions ``zones`` and ``animals``."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, row_number, substr

from tarry import schemas
from tarry.functions.times import date_of
from tarry.operators.ids import assign_ids
from tarry.operators.lookups import anti_join_history, anti_join
from tarry.operators.retention import DAILY_TOTALS, daily_totals, is_expired
from tarry.schemas import (
    BIGINT,
    DATE,
    STRING,
    VISIT_NATURAL_KEY,
    VISIT_VALUE_COLUMNS,
    schema,
)
from tarry.sources.table import Table

STORE_TABLES = ("animals", "zones", "visits")

# ``origin`` identifies the source of a visit, which distinguishes a retried delivery from a new one.
STORED_VISITS = schema(schemas.VISITS, origin=STRING, entry_date=DATE)

LOADED_MESSAGES = schema(origin=STRING, message_id=BIGINT)

ID_ORDER = ["entered_at", "zone_id", "mac"]

_MESSAGE_ORIGIN_PREFIX = "message "
_NO_ID_PREFIX = "of "


def _message_id() -> Column:
    return (
        substr("origin", lit(len(_MESSAGE_ORIGIN_PREFIX) + 1))
        .try_cast("bigint")
        .alias("message_id")
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class VisitStore:
    """The fact and dimension tables under one root directory. Visits are partitioned by entry date.

    Visits built for an unknown zone are quarantined in ``unknown_zone_visits``. Two more tables are retained
    after maintenance deletes expired visits: ``loaded_messages`` and the daily ``expired_totals``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.visits = Table(spark, f"{path}/visits", STORED_VISITS, "entry_date")
        self.unknown_zone_visits = Table(
            spark, f"{path}/unknown_zone_visits", schemas.UNNUMBERED_VISITS
        )
        self._loaded = Table(spark, f"{path}/loaded_messages", LOADED_MESSAGES)
        self._expired = Table(
            spark, f"{path}/expired_totals", schema(DAILY_TOTALS, run=STRING)
        )
        self.tables = {
            "animals": Table(spark, f"{path}/animals", schemas.ANIMALS),
            "zones": Table(spark, f"{path}/zones", schemas.ZONES),
            "visits": self.visits,
        }

    def load(self, table_name: str, df: DataFrame) -> None:
        """Seed an empty table from ``df``, preserving ids. No-op if the table has ever held rows."""
        table = self.tables[table_name]
        if table.parts() or table.replaced_dates():
            return
        if table_name == "visits":
            df = df.withColumns(
                {
                    "origin": lit(None).cast("string"),
                    "entry_date": date_of("entered_at"),
                }
            )
        table.append(df)

    def append_visits(
        self,
        visits: DataFrame,
        tiebreak_cols: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Append ``visits`` with consecutive ids starting after the maximum stored id.

        Ids are ordered by entry time, zone, MAC address and then ``tiebreak_cols``. ``visits`` must have an
        ``origin`` column and is evaluated more than once.
        """
        if self.visits.has(label):
            return
        # Ids increase monotonically, so the latest append holds the maximum and no full scan is needed.
        max_id = self.visits.read_last_append().agg(F.max("visit_id")).first()[0]
        projected = visits.select(*VISIT_VALUE_COLUMNS, "origin", *tiebreak_cols)
        with_ids = assign_ids(
            projected, "visit_id", [*ID_ORDER, *tiebreak_cols], after=max_id or 0
        )
        self.visits.append(
            with_ids.withColumn("entry_date", date_of("entered_at")), label
        )

    def not_yet_stored(self, visits: DataFrame) -> DataFrame:
        """Return the visits not already stored with the same ``origin``, scanning only their date partitions."""
        dates = self.visits.dates_of(
            visits.withColumn("entry_date", date_of("entered_at"))
        )
        existing = self.visits.read(dates).where(col("origin").isNotNull())
        return anti_join_history(visits, existing, ["origin", *VISIT_NATURAL_KEY])

    def withdraw(self, visits: DataFrame, origin: str, label: str) -> None:
        """Delete the given ``visits`` stored with this ``origin``, and any matches in ``unknown_zone_visits``."""
        deletes = visits.withColumns(
            {"origin": lit(origin), "entry_date": date_of("entered_at")}
        )
        self.visits.merge(
            self.visits.read([]),
            ["origin", *VISIT_VALUE_COLUMNS],
            label,
            remove=deletes,
        )
        quarantined = self.unknown_zone_visits.read()
        if not quarantined.join(visits, VISIT_VALUE_COLUMNS, "left_semi").isEmpty():
            self.unknown_zone_visits.rewrite(
                anti_join(quarantined, visits, VISIT_VALUE_COLUMNS), label
            )

    def not_yet_loaded(self, messages: DataFrame, delivery_id: str = "") -> DataFrame:
        """Return the messages that have not been loaded yet, with an ``origin`` column added.

        The deduplication key is the message id, falling back to ``delivery_id`` for messages without one.
        """
        self._record_loaded()
        dedup_key = coalesce(
            col("message_id").cast("string"), lit(_NO_ID_PREFIX + delivery_id)
        )
        with_origin = messages.withColumn(
            "origin", concat(lit(_MESSAGE_ORIGIN_PREFIX), dedup_key)
        )
        if not self._loaded.parts():
            return with_origin
        message_id = col("message_id")
        in_range = message_id.isNull() | message_id.between(
            *messages.agg(F.min(message_id), F.max(message_id)).first()
        )
        return anti_join_history(
            with_origin, self._loaded.read().where(in_range), ["origin"]
        )

    def append_messages(self, messages: DataFrame) -> None:
        """Append the visits from parsed messages returned by :meth:`not_yet_loaded`."""
        self.append_visits(messages, ["message_id"], f"messages#{self.visits.version}")
        self._record_loaded()

    def withdraw_messages(self, messages: DataFrame, label: str) -> None:
        """For each parsed message, delete one matching visit that was loaded from a message without an id.

        A retraction that arrives before its message stays pending in ``withdrawals`` for a later call. The ids
        to delete are persisted there first, so that a retry deletes no additional visits.
        """
        withdrawals = Table(self.spark, f"{self.path}/withdrawals", STORED_VISITS)
        visit_id = col("visit_id")
        if not withdrawals.has(label):
            pending = (
                withdrawals.read()
                .where(visit_id.isNull())
                .select(VISIT_VALUE_COLUMNS)
                .union(messages.select(VISIT_VALUE_COLUMNS))
            )
            deletes = pending.withColumn("entry_date", date_of("entered_at"))
            if not (dates := self.visits.dates_of(deletes)):
                return
            candidates = self.visits.read(dates).where(
                col("origin").startswith(_MESSAGE_ORIGIN_PREFIX + _NO_ID_PREFIX)
            )
            duplicate_window = Window.partitionBy(VISIT_VALUE_COLUMNS)
            join_keys = deletes.columns
            matched = candidates.join(deletes, join_keys, "left_semi")
            matched = matched.withColumn(
                "copy", row_number().over(duplicate_window.orderBy(visit_id))
            )
            deletes = deletes.withColumn(
                "copy", row_number().over(duplicate_window.orderBy("entry_date"))
            )
            withdrawals.rewrite(
                deletes.join(matched, [*join_keys, "copy"], "left"), label
            )
        self.visits.merge(
            self.visits.read([]),
            ["visit_id"],
            label,
            remove=withdrawals.read().where(visit_id.isNotNull()),
        )

    def _record_loaded(self) -> None:
        """Record the latest appended messages as loaded. If a crash skips this step, the next load completes it."""
        for label in self.visits.labels():
            if label.startswith("messages#") and not self._loaded.has(label):
                self._loaded.append(
                    self.visits.read_change(label)
                    .select("origin", _message_id())
                    .distinct(),
                    label,
                )

    def message_visits(self) -> DataFrame:
        """Return the visits loaded from messages, each with its ``message_id`` if it had one."""
        from_messages = self.visits.read().where(
            col("origin").startswith(_MESSAGE_ORIGIN_PREFIX)
        )
        return from_messages.select(_message_id(), *schemas.VISITS.names)

    def expire(self, cutoff: datetime) -> None:
        """Replace visits that ended before ``cutoff`` with daily totals, rewriting only the affected partitions.

        The totals are written first but become visible only when the same run commits the deletion of its
        visits, so a failure between the two writes has no effect.
        """
        candidate_dates = {
            day for day in self.visits.dates() if day is None or day <= cutoff.date()
        }
        if dates := self.visits.dates_of(
            self.visits.read(candidate_dates).where(is_expired(cutoff))
        ):
            run_id = f"expiry-{uuid.uuid4().hex}"
            visits = self.visits.read(dates)
            self._expired.append(
                daily_totals(visits.where(is_expired(cutoff))).withColumn(
                    "run", lit(run_id)
                )
            )
            self.visits.replace(visits.where(~is_expired(cutoff)), dates, run_id)

    def expired_totals(self) -> DataFrame:
        """Return the daily totals of expired visits, with one row per zone, date and contributing run."""
        return (
            self._expired.read()
            .where(col("run").isin(self.visits.labels()))
            .drop("run")
        )

    def compact(self) -> None:
        """Compact the small files produced by streaming writes."""
        for table in (self.visits, self._loaded):
            table.compact()

    def create_tables(self, database: str) -> None:
        """Register any missing store tables in the session catalog so that SQL can query them by name.

        The tables are external. Each call syncs their partition metadata without modifying any data.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(self.path)}"
        )
        for table_name, table in self.tables.items():
            qualified_name = f"{_quote_identifier(database)}.{table_name}"
            partition_cols = "commit, entry_date" if table.date_column else "commit"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toDDL()}, commit INT) USING parquet "
                f"PARTITIONED BY ({partition_cols}) LOCATION {_quote_literal(table.path)}"
            )
            metadata = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {qualified_name}"
            ).collect()
            if ("Location", table.path) not in (row[:2] for row in metadata):
                raise ValueError(
                    f"{qualified_name} exists already and is not the table at {table.path}"
                )
            self._sync_partitions(qualified_name, table)

    def _sync_partitions(self, qualified_name: str, table: Table) -> None:
        def format_partition_spec(commit_number: int, day: date | None) -> str:
            if not table.date_column:
                return f"PARTITION (commit = {commit_number})"
            return f"PARTITION (commit = {commit_number}, entry_date = {_quote_literal(str(day)) if day else 'NULL'})"

        partition_rows = self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        registered = {table.part_at(row[0]) for row in partition_rows}
        current = set(table.parts())
        if missing := [format_partition_spec(*part) for part in current - registered]:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(missing)}"
            )
        if stale := [format_partition_spec(*part) for part in registered - current]:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} DROP IF EXISTS {', '.join(stale)}"
            )
