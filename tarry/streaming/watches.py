"""Streams that detect events: long stays, silent sensors and zone handovers.

Each job reports an event in the first batch where it is detectable, and stays exact however late rows arrive.
State is stored in tables partitioned by hour, and a batch reads only the time ranges around its own rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    pmod,
    sequence,
)

from tarry.functions.columns import make_struct, explode_structs
from tarry.functions.times import HOUR, SECOND, elapsed_seconds, from_micros, to_micros
from tarry.operators import messages, sessions
from tarry.operators.signals import filter_presence
from tarry.operators.skew import distinct_rows
from tarry.operators.spans import merge_spans, join_within_gap
from tarry.operators.visits import filter_valid_visits
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIME,
    VISIT_NATURAL_KEY,
    ZONE_DEVICE_KEYS,
    schema,
)
from tarry.sources.folders import materialize
from tarry.sources.history import History
from tarry.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions

PRESENCE_TIMES = schema(zone_id=BIGINT, mac=STRING, seen_at=TIME)
LONG_STAYS = schema(
    zone_id=BIGINT, mac=STRING, entered_at=TIME, alert_at=TIME, last_seen_at=TIME
)
SENSOR_ACTIVITY = schema(zone_id=BIGINT, start=BIGINT, end=BIGINT)
SILENCES = schema(
    zone_id=BIGINT, silent_from=TIME, resumed_at=TIME, silent_seconds=DOUBLE
)
VISIT_ENDS = schema(message_id=BIGINT, mac=STRING, zone_id=BIGINT, side=STRING, at=TIME)
HANDOVERS = schema(
    from_message_id=BIGINT,
    to_message_id=BIGINT,
    mac=STRING,
    from_zone_id=BIGINT,
    to_zone_id=BIGINT,
    gap_seconds=BIGINT,
)

_COPIES_PER_LANE = 1_000


def _read_history_window(
    history: History, batch: DataFrame, keys: list[str], seconds: int
) -> DataFrame:
    """Read the ``history`` rows that match the batch on ``keys``, in the time ranges around its rows."""
    return history.near(batch, seconds).join(
        batch.select(keys).distinct(), keys, "left_semi"
    )


class LongStayMonitor:
    """Maintains one alert per session that has lasted at least ``stay_seconds``.

    A new sighting can extend a session, move its start earlier or merge two sessions. Each case needs only
    data close in time: short sessions are rebuilt from the surrounding stored sightings, and long sessions
    are already stored as alerts.
    """

    def __init__(self, job: StreamJob, stay_seconds: int, timeout_seconds: int) -> None:
        self.stay_seconds = stay_seconds
        self.timeout_seconds = timeout_seconds
        self.sightings = job.history("presence_times", PRESENCE_TIMES, "seen_at")
        # Partition by last sighting time so that old alerts are never read.
        self.alerts = job.history("long_stay_alerts", LONG_STAYS, "last_seen_at")

    def add(self, batch: DataFrame, label: str) -> None:
        """Process a batch of ``zone_id``, ``mac`` and ``seen_at`` rows, and upsert the resulting alerts."""
        lookback_seconds = self.stay_seconds + self.timeout_seconds
        sightings = batch.unionByName(
            _read_history_window(
                self.sightings, batch, ZONE_DEVICE_KEYS, lookback_seconds
            )
        )
        devices = batch.groupBy(ZONE_DEVICE_KEYS).agg(
            (to_micros(F.min("seen_at")) - lookback_seconds * SECOND).alias("since")
        )
        earliest = devices.agg(F.min("since")).first()[0]
        sightings = sightings.join(devices, ZONE_DEVICE_KEYS).where(
            to_micros("seen_at") >= col("since")
        )

        recent_alerts = self.alerts.read(
            {hour for hour in self.alerts.dates() if hour >= earliest // HOUR}
        )
        existing_alerts = (
            recent_alerts.where(col("micros") >= earliest)
            .join(devices, ZONE_DEVICE_KEYS)
            .where("micros >= since")
        )
        alerts = materialize(
            self.alerts.filed(self._alerts(sightings, existing_alerts))
        )
        self.alerts.merge(alerts, VISIT_NATURAL_KEY, label, remove=existing_alerts)
        self.sightings.add(batch, label)

    def _alerts(self, sightings: DataFrame, existing_alerts: DataFrame) -> DataFrame:
        partial_sessions = sessions.as_sessions(sightings).unionByName(
            existing_alerts, allowMissingColumns=True
        )
        merged = sessions.merge_sessions(partial_sessions, self.timeout_seconds)
        long_stays = merged.where(
            elapsed_seconds("entered_at", "last_seen_at") >= self.stay_seconds
        )
        with_due_time = long_stays.withColumn(
            "due", to_micros("entered_at") + self.stay_seconds * SECOND
        )

        # A session that reaches the due time has a sighting less than one timeout after it.
        times = sightings.select(*ZONE_DEVICE_KEYS, "seen_at").union(
            existing_alerts.select(*ZONE_DEVICE_KEYS, "alert_at")
        )
        times = times.withColumn("seen", to_micros("seen_at"))
        candidates = join_within_gap(
            with_due_time,
            times,
            ZONE_DEVICE_KEYS,
            "due",
            "seen",
            self.timeout_seconds * SECOND,
        )
        return candidates.groupBy(*VISIT_NATURAL_KEY, "last_seen_at").agg(
            F.min("seen_at").alias("alert_at")
        )


def stream_long_stay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    stay_seconds: int = 300,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Emit one alert as soon as a device has been in a zone for ``stay_seconds``, without waiting for it to leave."""
    job = StreamJob(
        spark, "long-stays", data_dir, "sighting_lines", output_dir, options
    )
    monitor = LongStayMonitor(job, stay_seconds, rules.timeout_seconds)
    presence_sightings = filter_presence(messages.read_sightings(job.rows), rules)
    times = presence_sightings.select(*ZONE_DEVICE_KEYS, "seen_at")
    job.run(
        times,
        monitor.add,
        lambda batch: distinct_rows(materialize(batch, spark, bulk=True)),
    )
    return monitor.alerts.read().select(*VISIT_NATURAL_KEY, "alert_at")


def _find_activity_gaps(activity: DataFrame, min_silence_micros: int) -> DataFrame:
    """Find the gaps between a zone's activity intervals, and from its last interval to the latest probe in any zone."""
    next_start = lead("start").over(Window.partitionBy("zone_id").orderBy("start"))
    gap_micros = coalesce("resumed", activity.agg(F.max("end")).scalar()) - col("end")
    gaps = activity.withColumn("resumed", next_start).withColumn("length", gap_micros)
    return gaps.where(col("length") >= min_silence_micros).select(
        "zone_id",
        from_micros("end").alias("silent_from"),
        from_micros("resumed").alias("resumed_at"),
        (col("length") / SECOND).alias("silent_seconds"),
    )


def stream_sensor_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    min_silence_seconds: int = 900,
) -> DataFrame:
    """Detect sensors that stop reporting, since a failed sensor otherwise looks like an empty zone.

    ``sensor_activity`` stores each zone's intervals of continuous activity, a few rows per day regardless of
    probe volume. ``sensor_silences`` is derived from it, so a late probe shortens or removes a silence.
    """
    job = StreamJob(spark, "sensor-silences", data_dir, "probes", output_dir, options)
    activity = job.table("sensor_activity", SENSOR_ACTIVITY)
    silences = job.table("sensor_silences", SILENCES)
    min_silence_micros = min_silence_seconds * SECOND

    def update_silences(batch: DataFrame, label: str) -> None:
        spans = activity.read().unionByName(batch.withColumn("end", col("start")))
        activity.rewrite(merge_spans(spans, ["zone_id"], min_silence_micros), label)
        silences.rewrite(
            _find_activity_gaps(activity.read(), min_silence_micros), label
        )

    probes = job.rows.where(col("zone_id").isNotNull())
    job.run(probes.select("zone_id", to_micros("ts").alias("start")), update_silences)
    return silences.read()


def _match_handovers(
    from_events: DataFrame, to_events: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Join exits in ``from_events`` to the device's entries in ``to_events`` that follow shortly in another zone.

    The range join runs on distinct (mac, zone, time) keys, and only matches are joined back to their messages.
    The cost of heavily duplicated keys is therefore bounded by the output size, and salting spreads the skew.
    """

    def select_side(events: DataFrame, side: str, prefix: str) -> DataFrame:
        selected = events.where(col("side") == side).select(
            "mac", "zone_id", to_micros("at"), "message_id"
        )
        return selected.toDF("mac", f"{prefix}_zone_id", side, f"{prefix}_message_id")

    exits = select_side(from_events, "exit", "from")
    entries = select_side(to_events, "entry", "to")
    exit_keys = ["mac", "from_zone_id", "exit"]
    entry_keys = ["mac", "to_zone_id", "entry"]
    salt_counts = exits.groupBy(exit_keys).agg(
        ceil(count("*") / _COPIES_PER_LANE).alias("lanes")
    )
    matched_keys = join_within_gap(
        salt_counts,
        entries.select(entry_keys).distinct(),
        ["mac"],
        "exit",
        "entry",
        max_gap_micros,
    )
    matched_keys = materialize(
        matched_keys.where(col("from_zone_id") != col("to_zone_id"))
    )
    salted_exits = exits.join(matched_keys, exit_keys).withColumn(
        "lane", pmod(F.hash("from_message_id"), "lanes") + 1
    )
    salted_entries = entries.join(matched_keys, entry_keys).withColumn(
        "lane", explode(sequence(lit(1), "lanes"))
    )
    gap_seconds = ((col("entry") - col("exit")) / SECOND).cast("bigint")
    return salted_exits.join(
        salted_entries, [*matched_keys.columns, "lane"]
    ).withColumn("gap_seconds", gap_seconds)


def stream_zone_handovers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Match incoming visit messages to detect devices that exit a zone and enter another within ``max_gap_seconds``.

    Each pair is appended to ``handovers`` once, by the batch in which the second of its two messages arrives.
    """
    job = StreamJob(
        spark, "zone-handovers", data_dir, "visit_messages", output_dir, options
    )
    event_history = job.history("visit_ends", VISIT_ENDS, "at")
    handovers = job.table("handovers", HANDOVERS)
    max_gap_micros = max_gap_seconds * SECOND

    def append_handovers(batch: DataFrame, label: str) -> None:
        stored_events = _read_history_window(
            event_history, batch, ["mac"], max_gap_seconds
        )
        pairs = _match_handovers(
            batch, batch.unionByName(stored_events), max_gap_micros
        ).union(_match_handovers(stored_events, batch, max_gap_micros))
        handovers.append(pairs, label)
        event_history.add(batch, label)

    visits = filter_valid_visits(messages.parse_visit_messages(job.rows))
    entry_exit_events = explode_structs(
        make_struct(side=lit("entry"), at="entered_at"),
        make_struct(side=lit("exit"), at="exited_at"),
    )
    job.run(
        visits.select("message_id", "mac", "zone_id", entry_exit_events),
        append_handovers,
    )
    return handovers.read()
