"""Streams that ingest raw feeds into typed tables. They need no watermark, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when, window

from tarry import schemas
from tarry.functions.times import date_of
from tarry.operators import messages, signals
from tarry.operators.lookups import anti_join_history
from tarry.operators.skew import distinct_rows
from tarry.rules import DEFAULT_RULES
from tarry.schemas import BIGINT, DATE, INT, STRING, TIME, ZONE_DEVICE_KEYS
from tarry.sources.quarantine import REJECTED_LINES
from tarry.sources.table import Table
from tarry.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions

LINE_PROBES = schemas.schema(
    line_id=BIGINT, ts=TIME, zone_id=BIGINT, mac=STRING, rssi=INT, line_date=DATE
)
LINE_SIGHTINGS = schemas.schema(schemas.SIGHTINGS, line_id=BIGINT, line_date=DATE)
DATED_PROBES = schemas.schema(schemas.PROBES, probe_date=DATE)
SIGHTING_PARTS = schemas.schema(
    zone_id=BIGINT,
    mac=STRING,
    seen_at=TIME,
    rssi_sum=BIGINT,
    probe_count=BIGINT,
    late_count=BIGINT,
    seen_date=DATE,
)


def _ingest_lines(job: StreamJob, parsed: DataFrame, table: Table) -> DataFrame:
    rejected = job.table("rejected_lines", REJECTED_LINES)

    def write_batch(lines: DataFrame, label: str) -> None:
        rejected.append(
            lines.where(~messages.is_ok()).withColumnRenamed("status", "reason"), label
        )
        table.append(
            lines.where(messages.is_ok()).withColumn("line_date", date_of("ts")), label
        )

    job.run(parsed, write_batch)
    return table.read().drop("line_date")


def read_probe_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Parse the stream of probe lines into ``parsed_probes``, writing invalid lines to ``rejected_lines``."""
    job = StreamJob(spark, "land-probes", data_dir, "probe_lines", output_dir, options)
    parsed = messages.parse_probe_lines(job.rows)
    return _ingest_lines(
        job, parsed, job.table("parsed_probes", LINE_PROBES, "line_date")
    )


def read_sighting_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Parse and timestamp sighting lines into ``parsed_sightings``, writing invalid lines to ``rejected_lines``."""
    job = StreamJob(
        spark, "land-sightings", data_dir, "sighting_lines", output_dir, options
    )
    parsed = messages.add_sighting_timestamps(messages.parse_sighting_lines(job.rows))
    return _ingest_lines(
        job, parsed, job.table("parsed_sightings", LINE_SIGHTINGS, "line_date")
    )


def stream_dedupe_probes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Deduplicate an at-least-once probe feed into ``probe_archive``.

    Batches are checked against the archive itself, so duplicates are detected at any delay without growing
    streaming state. Duplicates share a timestamp, so only the time ranges that overlap the batch are read.
    """
    job = StreamJob(spark, "dedupe-probes", data_dir, "probes", output_dir, options)
    archive = job.history("probe_archive", schemas.PROBES, "ts")

    def append_new_probes(probes: DataFrame, label: str) -> None:
        archive.add(
            anti_join_history(probes, archive.near(probes), ["probe_id"]), label
        )

    job.run(job.rows, append_new_probes, distinct_rows)
    return archive.everything()


def stream_on_time_sightings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    allowed_delay_seconds: int = signals.ALLOWED_DELAY_SECONDS,
    window_seconds: int = DEFAULT_RULES.window_seconds,
) -> DataFrame:
    """Aggregate on-time probes into sightings, and write late ones to ``late_probes`` for reprocessing.

    Lateness depends on a probe's event and arrival times, not on its micro-batch. Each batch appends
    partial aggregates to ``sightings``, which are merged on read.
    """
    job = StreamJob(spark, "on-time-sightings", data_dir, "probes", output_dir, options)
    late_probes = job.table("late_probes", DATED_PROBES, "probe_date")
    sightings = job.table("sightings", SIGHTING_PARTS, "seen_date")
    is_late = col("is_late")

    def write_batch(probes: DataFrame, label: str) -> None:
        late_probes.append(
            probes.where(is_late).withColumn("probe_date", date_of("ts")), label
        )
        seen_at = window("ts", f"{window_seconds} seconds")["end"].alias("seen_at")
        partials = probes.groupBy(*ZONE_DEVICE_KEYS, seen_at).agg(
            F.sum(when(~is_late, col("rssi"))).alias("rssi_sum"),
            count_if(~is_late).alias("probe_count"),
            count_if(is_late).alias("late_count"),
        )
        sightings.append(partials.withColumn("seen_date", date_of("seen_at")), label)
        sightings.compact()

    probes = signals.filter_complete_probes(job.rows)
    job.run(
        probes.withColumn("is_late", signals.is_late_arrival(allowed_delay_seconds)),
        write_batch,
    )
    return (
        sightings.read()
        .groupBy(*ZONE_DEVICE_KEYS, "seen_at")
        .agg(
            try_divide(F.sum("rssi_sum"), F.sum("probe_count")).alias("mean_rssi"),
            F.sum("probe_count").alias("probe_count"),
            F.sum("late_count").alias("late_count"),
        )
    )
