"""Incremental sessionization, with session state persisted between finalization steps."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tarry.functions.times import SECOND, to_micros
from tarry.operators import sessions
from tarry.operators.lookups import anti_join
from tarry.rules import PresenceRules
from tarry.schemas import (
    BIGINT,
    STRING,
    TIME,
    VISIT_NATURAL_KEY,
    ZONE_DEVICE_KEYS,
    schema,
)
from tarry.sources.folders import materialize
from tarry.streaming.closing import WindowFinalizer, FinalizationStep

SESSIONS_SCHEMA = schema(
    zone_id=BIGINT,
    mac=STRING,
    entered_at=TIME,
    last_seen_at=TIME,
    sighting_count=BIGINT,
)

_OPEN = "open"
_CLOSED = "closed"
_WITHDRAWN = "withdrawn"


class VisitTracker:
    """Builds visits from finalized partial aggregates. Each step reads its own time range and the open sessions.

    ``present`` converts partial aggregates into sightings that indicate presence, each with a ``sighting_count``.
    ``read_published_visits`` returns the currently published visits, and is called only to reprocess late lines.
    """

    def __init__(
        self,
        finalizer: WindowFinalizer,
        rules: PresenceRules,
        present: Callable[[DataFrame], DataFrame],
        read_published_visits: Callable[[], DataFrame],
    ) -> None:
        self._closing = finalizer
        self._rules = rules
        self._present = present
        self._standing = read_published_visits
        self._latest = finalizer.job.table(
            f"state/{finalizer.job.name}/sessions",
            schema(SESSIONS_SCHEMA, state=STRING),
        )

    def take(self, step: FinalizationStep) -> tuple[DataFrame, DataFrame]:
        """Apply ``step`` and return the visits it closes and the earlier visits it withdraws due to late lines."""
        if not self._latest.has(step.label):
            self._latest.rewrite(self._outcome(step), step.label)
        snapshot = self._latest.read().withColumn("exited_at", col("last_seen_at"))
        closed, withdrawn = (
            snapshot.where(col("state") == state) for state in (_CLOSED, _WITHDRAWN)
        )
        return sessions.close_visits(closed, self._rules), sessions.close_visits(
            withdrawn, self._rules
        )

    def _outcome(self, step: FinalizationStep) -> DataFrame:
        open_sessions = (
            self._latest.read()
            .where(col("state") == _OPEN)
            .select(SESSIONS_SCHEMA.names)
        )
        partials = self._closing.shares.between(step.after + 1, step.through)
        return (
            self._mend(step, open_sessions, partials)
            if step.mends
            else self._chain(step, open_sessions, partials)
        )

    def _chain(
        self, step: FinalizationStep, open_sessions: DataFrame, partials: DataFrame
    ) -> DataFrame:
        timeout = self._rules.timeout_seconds
        sightings = self._present(partials).select(
            *ZONE_DEVICE_KEYS, "seen_at", "seen_at", "sighting_count"
        )
        merged = sessions.merge_sessions(open_sessions.union(sightings), timeout)
        is_open = to_micros("last_seen_at") + timeout * SECOND > step.through + 1
        state = when(is_open, _OPEN).when(sessions.is_visit(), _CLOSED)
        return merged.select(*SESSIONS_SCHEMA.names, state.alias("state")).dropna(
            subset="state"
        )

    def _mend(
        self, step: FinalizationStep, open_sessions: DataFrame, partials: DataFrame
    ) -> DataFrame:
        """Sessionize the step, and reprocess each device with late lines from one timeout before its earliest one.

        A session already in progress at that point has an unchanged sighting within that timeout, so its start
        remains valid and does not need to be reread, however old it is.
        """
        since = col("since")
        entered = col("entered_at")
        last_seen = col("last_seen_at")
        replay_start = F.min("seen_at") - timedelta(seconds=self._rules.timeout_seconds)
        late_devices = materialize(
            self._closing.late.read()
            .groupBy(ZONE_DEVICE_KEYS)
            .agg(replay_start.alias("since"))
        )
        earliest = late_devices.agg(to_micros(F.min(since))).first()[0]
        replayed = self._closing.shares.between(earliest, step.after).join(
            late_devices, ZONE_DEVICE_KEYS
        )
        partials = partials.unionByName(
            replayed.where(col("seen_at") >= since).drop("since")
        )

        published = (
            self._standing()
            .select(*VISIT_NATURAL_KEY, "exited_at", lit(2).cast("bigint"))
            .toDF(*SESSIONS_SCHEMA.names)
        )
        affected = materialize(
            published.join(late_devices, ZONE_DEVICE_KEYS).where(last_seen >= since)
        )
        retained = (
            open_sessions.join(late_devices, ZONE_DEVICE_KEYS, "left")
            .union(affected)
            .where(since.isNull() | (entered < since))
        )
        sighting_count = when(last_seen >= since, 1).otherwise(col("sighting_count"))
        open_sessions = retained.select(
            *VISIT_NATURAL_KEY, least(last_seen, since), sighting_count
        ).toDF(*SESSIONS_SCHEMA.names)

        rebuilt = materialize(self._chain(step, open_sessions, partials))
        affected = affected.drop("since").withColumn("state", lit(_CLOSED))
        join_keys = [*VISIT_NATURAL_KEY, "last_seen_at", "state"]
        withdrawn = anti_join(affected, rebuilt, join_keys).withColumn(
            "state", lit(_WITHDRAWN)
        )
        return anti_join(rebuilt, affected, join_keys).union(withdrawn)
