"""Jobs that keep a visits table in sync with the probe archive: nightly incremental loads and late-data repair."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarry.functions.times import date_of, timestamp_literal
from tarry.operators import sessions, signals
from tarry.operators.changes import diff_visits
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import (
    BIGINT,
    DATE,
    STRING,
    TIME,
    UNNUMBERED_VISITS,
    VISIT_NATURAL_KEY,
    ZONE_DEVICE_KEYS,
    schema,
)
from tarry.sources.folders import materialize, output_path
from tarry.sources.inputs import scan_table
from tarry.sources.table import Table

LIVE_VISITS = schema(UNNUMBERED_VISITS, entry_date=DATE)
DAILY_VISITS = schema(UNNUMBERED_VISITS, run_date=DATE)
OPEN_SESSIONS = schema(
    zone_id=BIGINT,
    mac=STRING,
    entered_at=TIME,
    last_seen_at=TIME,
    sighting_count=BIGINT,
    run_date=DATE,
)

_ONE_DAY = timedelta(days=1)


def repair_visits_for_late_probes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowed_delay_seconds: int = signals.ALLOWED_DELAY_SECONDS,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the live visits with late-arriving probes and return the changes.

    ``live_visits`` is seeded with the visits built from on-time probes. Only devices with a late probe
    are recomputed and only changed date partitions are rewritten, so a second repair is a no-op.
    """
    table = Table(
        spark,
        f"{output_path(spark, output_dir)}/live_visits",
        LIVE_VISITS,
        "entry_date",
    )
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    is_late = signals.is_late_arrival(allowed_delay_seconds)
    on_time_visits = sessions.probes_to_visits(probes.where(~is_late), rules)
    table.append(
        on_time_visits.withColumn("entry_date", date_of("entered_at")), label="live"
    )

    late_keys = materialize(probes.where(is_late).select(ZONE_DEVICE_KEYS).distinct())
    stored_visits = table.read().join(late_keys, ZONE_DEVICE_KEYS, "left_semi")
    # Filter after the window aggregation to keep a hot key's probes (a stuck transmitter) out of a shuffle join.
    # Spark pushes the semi join down to the scan when the key set is small enough to broadcast.
    sightings = signals.window_signal_stats(probes, rules.window_seconds).join(
        late_keys, ZONE_DEVICE_KEYS, "left_semi"
    )
    rebuilt_sessions = sessions.sessionize(
        signals.filter_presence(sightings, rules), rules.timeout_seconds
    )
    changes = diff_visits(stored_visits, sessions.close_visits(rebuilt_sessions, rules))
    changes = materialize(changes.withColumn("entry_date", date_of("entered_at")))

    is_delete = col("action") == "delete"
    upserts = changes.where(~is_delete).withColumnRenamed("new_exited_at", "exited_at")
    table.merge(upserts, VISIT_NATURAL_KEY, remove=changes.where(is_delete))
    return changes.select(
        *VISIT_NATURAL_KEY, "action", "old_exited_at", "new_exited_at"
    )


class NightlyVisits:
    """Builds visits incrementally by day, carrying sessions still open at midnight over to the next run."""

    def __init__(
        self, spark: SparkSession, output: str, rules: PresenceRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.visits = Table(spark, f"{output}/daily_visits", DAILY_VISITS, "run_date")
        self.open_sessions = Table(
            spark, f"{output}/open_sessions", OPEN_SESSIONS, "run_date"
        )

    def run_day(self, probes: DataFrame, day: date) -> None:
        """Process the probes for ``day``. Days must run in order; a rerun overwrites only this day's partitions."""
        if skipped := {
            pending_day for pending_day in self._days_owed() if pending_day < day
        }:
            raise ValueError(
                f"Run {min(skipped)} before {day}, or the sessions carried into it are lost"
            )
        midnight = datetime.combine(day + _ONE_DAY, time())
        if "probe_date" in probes.columns:
            # Spark can prune partitions and row groups on a date, but not on a TIMESTAMP_NTZ.
            probes = probes.where(col("probe_date") == date_of(timestamp_literal(day)))
        day_probes = probes.where(
            (col("ts") >= timestamp_literal(day))
            & (col("ts") < timestamp_literal(midnight))
        )
        day_sessions = sessions.probes_to_sessions(day_probes, self.rules)
        if self._carries_into(day):
            carryover_sessions = self.open_sessions.read([day - _ONE_DAY]).drop(
                "run_date"
            )
            combined_sessions = day_sessions.select(carryover_sessions.columns).union(
                carryover_sessions
            )
            day_sessions = sessions.merge_sessions(
                combined_sessions, self.rules.timeout_seconds
            )
        day_sessions = materialize(day_sessions)

        closed_visits = sessions.close_visits(day_sessions, self.rules, as_of=midnight)
        open_sessions = day_sessions.where(
            ~sessions.is_closed(midnight, self.rules.timeout_seconds)
        )
        self.open_sessions.replace(
            open_sessions.withColumn("run_date", lit(day)), [day]
        )
        self.visits.replace(closed_visits.withColumn("run_date", lit(day)), [day])

    def run_all_days(self, probes: DataFrame) -> None:
        """Process every day that has probes, plus subsequent days while sessions remain open."""
        dated_probes = probes.select(
            *ZONE_DEVICE_KEYS, "rssi", "ts", date_of("ts").alias("probe_date")
        )
        probes = materialize(dated_probes.sortWithinPartitions("probe_date"), bulk=True)
        pending_days = {
            row[0] for row in probes.select("probe_date").distinct().collect()
        }
        while pending_days:
            day = min(pending_days)
            pending_days.remove(day)
            self.run_day(probes, day)
            if self._carries_into(day + _ONE_DAY):
                pending_days.add(day + _ONE_DAY)

    def _days_owed(self) -> set[date]:
        """Return the unprocessed days that have sessions carried over from the previous day."""
        return {
            day + _ONE_DAY for day in self.open_sessions.dates()
        } - self.visits.replaced_dates()

    def _carries_into(self, day: date) -> bool:
        return day - _ONE_DAY in self.open_sessions.dates()


def incremental_daily_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the nightly visit job for ``day``, or backfill the whole archive in date order if it is omitted.

    Each run emits the visits that have timed out by midnight. Returns the visits from all runs so far, each
    with its ``run_date``. The combined output matches a single batch run over the full archive.
    """
    nightly_job = NightlyVisits(spark, output_path(spark, output_dir), rules)
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    if day is None:
        nightly_job.run_all_days(probes)
    else:
        nightly_job.run_day(probes, day)
    return nightly_job.visits.read()
