"""Live dashboard tables, updated on every micro-batch and corrected when late data arrives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
)

from tarry.functions.sums import sum_seconds, truncate_to_long
from tarry.functions.times import (
    MINUTE,
    SECOND,
    ceil_to,
    floor_to,
    from_micros,
    multiples_between,
    to_micros,
)
from tarry.operators import messages
from tarry.operators.integrity import check_visit_messages
from tarry.operators.signals import filter_presence
from tarry.operators.visits import filter_known_zones, join_zones, filter_zoned_visits
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIME,
    ZONE_DEVICE_KEYS,
    schema,
)
from tarry.sources.folders import materialize
from tarry.sources.inputs import scan_table
from tarry.sources.quarantine import MessageQuarantine
from tarry.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions
from tarry.streaming.tallies import DistinctDeviceCounter, upsert_totals

BUSIEST_ZONES = schema(
    window_end=TIME, place=INT, zone_id=BIGINT, zone_name=STRING, device_count=BIGINT
)
DAILY_SUMMARY = schema(
    zone_id=BIGINT,
    entry_date=DATE,
    visit_count=BIGINT,
    dwell_count=BIGINT,
    dwell_sum=DOUBLE,
)

_ZONE_DAY = ["zone_id", "entry_date"]


def _explode_ticks(ranges: DataFrame, step_micros: int, time_column: str) -> DataFrame:
    """Return one row per zone, device and tick from ``first`` to ``last``. Deduplicates first to limit fan-out."""
    ticks = ranges.distinct().withColumn(
        "tick", explode(multiples_between("first", "last", step_micros))
    )
    return ticks.select(
        *ZONE_DEVICE_KEYS, from_micros("tick").alias(time_column)
    ).distinct()


def stream_live_occupancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``device_counts``: the number of devices with an open session per zone at the end of each window."""
    job = StreamJob(
        spark, "live-occupancy", data_dir, "sighting_lines", output_dir, options
    )
    counter = DistinctDeviceCounter(job, "tick_at")
    step_micros = rules.window_seconds * SECOND
    seen_micros = to_micros("seen_at")
    sightings = filter_presence(messages.read_sightings(job.rows), rules)
    last_open_tick = floor_to(
        seen_micros + (rules.timeout_seconds * SECOND - 1), step_micros
    )
    open_ranges = sightings.select(
        *ZONE_DEVICE_KEYS,
        ceil_to(seen_micros, step_micros).alias("first"),
        last_open_tick.alias("last")
    )
    job.run(
        open_ranges,
        counter.add,
        lambda batch: _explode_ticks(batch, step_micros, "tick_at"),
    )
    return counter.totals()


def stream_busiest_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    top: int = 3,
    window_minutes: int = 15,
    slide_minutes: int = 5,
) -> DataFrame:
    """Maintain ``busiest_zones``: the top zones by device count per sliding window, regardless of signal strength."""
    job = StreamJob(
        spark, "busiest-zones", data_dir, "probe_lines", output_dir, options
    )
    counter = DistinctDeviceCounter(job, "window_end")
    rankings = job.history("busiest_zones", BUSIEST_ZONES, "window_end")
    step_micros = slide_minutes * MINUTE
    probe_micros = to_micros("ts")

    def update_rankings(devices: DataFrame, label: str) -> None:
        counter.add(devices, label)
        zone_counts = join_zones(
            counter.totals(near=devices), scan_table(spark, data_dir, "zones")
        )
        rank = row_number().over(
            Window.partitionBy("window_end").orderBy(desc("device_count"), "zone_id")
        )
        top_zones = rankings.filed(
            zone_counts.withColumn("place", rank).where(col("place") <= top)
        )
        rankings.merge(materialize(top_zones), ["window_end"], label)

    probes = messages.parse_probe_lines(job.rows).where(messages.is_ok())
    first_end = ceil_to(probe_micros + 1, step_micros)
    last_end = floor_to(probe_micros + window_minutes * MINUTE, step_micros)
    window_ranges = probes.select(
        *ZONE_DEVICE_KEYS, first_end.alias("first"), last_end.alias("last")
    )
    job.run(
        window_ranges,
        update_rankings,
        lambda batch: _explode_ticks(batch, step_micros, "window_end"),
    )
    return rankings.everything()


def _daily_totals(visits: DataFrame) -> DataFrame:
    return (
        filter_zoned_visits(visits)
        .groupBy(_ZONE_DAY)
        .agg(
            count("*").alias("visit_count"),
            count("dwell_seconds").alias("dwell_count"),
            coalesce(sum_seconds("dwell_seconds"), lit(0.0)).alias("dwell_sum"),
        )
    )


def stream_daily_zone_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally update ``daily_zone_summary`` from visit messages, so that reports need not scan history.

    The summary is seeded from the stored visits. Messages that fail validation go to ``refused_messages``.
    """
    job = StreamJob(
        spark, "daily-summary", data_dir, "visit_messages", output_dir, options
    )
    summary = job.table("daily_zone_summary", DAILY_SUMMARY, "entry_date")
    quarantine = MessageQuarantine(spark, job.output)
    zones = scan_table(spark, data_dir, "zones")
    summary.append(
        filter_known_zones(_daily_totals(scan_table(spark, data_dir, "visits")), zones),
        label="start",
    )

    def update_summary(batch: DataFrame, label: str) -> None:
        increments = _daily_totals(quarantine.take_refused(batch, label))
        upsert_totals(
            summary, increments, _ZONE_DAY, summary.dates_of(increments), label
        )

    job.run(check_visit_messages(job.rows, zones, need_identity=True), update_summary)
    return summary.read().withColumn(
        "avg_dwell_seconds", truncate_to_long(try_divide("dwell_sum", "dwell_count"))
    )
