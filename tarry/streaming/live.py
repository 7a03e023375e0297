"""Streaming pipeline from probe lines to stored visits, as three jobs (aggregate, sessionize, store) or as one.

Each job can consume the upstream job's output, including its corrections, so the chained jobs store the same
visits as the single job. Jobs that read lines write malformed ones to ``rejected_lines``.
See :mod:`tarry.streaming.closing` for when results are published.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, monotonically_increasing_id, when

from tarry import schemas
from tarry.functions.columns import make_struct, explode_structs
from tarry.functions.times import SECOND, floor_to, from_micros, to_micros
from tarry.operators import messages, signals
from tarry.operators.integrity import check_visit_messages, check_visit_zones
from tarry.operators.lookups import anti_join
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import STRING, TIME, VISIT_VALUE_COLUMNS, ZONE_DEVICE_KEYS
from tarry.sources.inputs import open_store, scan_table
from tarry.sources.quarantine import MessageQuarantine
from tarry.sources.store import VisitStore
from tarry.streaming.closing import SIGHTING_KEYS, WindowFinalizer, FinalizationStep
from tarry.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions
from tarry.streaming.tracking import VisitTracker

LIVE_ORIGIN = "live"

# Including ``ts`` and ``value`` lets the published sightings be read as a feed of sighting lines.
TIMED_SIGHTINGS = schemas.schema(schemas.SIGHTINGS, ts=TIME, value=STRING)
CORRECTIONS = schemas.schema(TIMED_SIGHTINGS, replaces=STRING)
TEXT = schemas.schema(value=STRING)


def _windowed_probes(job: StreamJob, window_seconds: int) -> DataFrame:
    window_end = (
        floor_to(to_micros("ts"), window_seconds * SECOND) + window_seconds * SECOND
    )
    return messages.parse_probe_lines(job.rows).withColumns(
        {"seen_at": from_micros(window_end), "sign": lit(1)}
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy(SIGHTING_KEYS).agg(
        F.sum("rssi_sum").alias("rssi_sum"), F.sum("line_count").alias("line_count")
    )


def _with_signal_metrics(
    totals: DataFrame, rssi_sum: Column, probes: Column
) -> DataFrame:
    return totals.withColumns({"mean_rssi": rssi_sum / probes, "probe_count": probes})


def _totals_to_sightings(totals: DataFrame) -> DataFrame:
    return _with_signal_metrics(totals, col("rssi_sum"), col("line_count"))


def _format_sighting_lines(totals: DataFrame) -> DataFrame:
    return _totals_to_sightings(totals).withColumns(
        {"ts": col("seen_at"), "value": messages.format_sighting_line()}
    )


def _corrections_to_changelog(corrections: DataFrame) -> DataFrame:
    """Expand each correction into a retraction of the old line (sign -1) and an insert of the new one (sign 1)."""
    changes = explode_structs(
        make_struct(value="replaces", sign=lit(-1)),
        make_struct(value="value", sign=lit(1)),
    )
    return messages.read_sightings(corrections.select("ts", changes))


def stream_probe_lines_to_sightings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    window_seconds: int = DEFAULT_RULES.window_seconds,
) -> DataFrame:
    """Aggregate the stream of probe lines by zone, device and window, and publish each sighting once.

    Sightings are written to ``published_lines`` as text, and with timestamps to ``sightings``, which the visit job
    can use as its source. The first few of each batch are printed to stderr. If late lines change a published
    sighting, its new totals are included in the result and written to ``corrected_sightings``, with the previous
    line in ``replaces``.
    """
    job = StreamJob(spark, "count-probes", data_dir, "probe_lines", output_dir, options)
    finalizer = WindowFinalizer(job, stamped_at_end=True)
    sightings_outbox = job.outbox("sightings", TIMED_SIGHTINGS)
    lines_outbox = job.outbox("published_lines", TEXT, "text")
    corrections_outbox = job.outbox("corrected_sightings", CORRECTIONS)

    def publish_sightings(step: FinalizationStep) -> None:
        finalized = _merge_partial_aggregates(
            finalizer.shares.between(step.after + 1, step.through)
        )
        if step.mends:
            late_totals = _merge_partial_aggregates(finalizer.late.read()).toDF(
                *SIGHTING_KEYS, "late_sum", "late_count"
            )
            affected = _merge_partial_aggregates(
                finalizer.shares.near(late_totals)
            ).join(late_totals, SIGHTING_KEYS)
            previous_count = col("line_count") - col("late_count")
            previous = _with_signal_metrics(
                affected.where(previous_count > 0),
                col("rssi_sum") - col("late_sum"),
                previous_count,
            )
            corrections_outbox.post(
                _format_sighting_lines(
                    previous.withColumn("replaces", messages.format_sighting_line())
                ),
                step.number,
            )
            finalized = finalized.union(
                affected.where(previous_count == 0).select(finalized.columns)
            )
        published = sightings_outbox.post(
            _format_sighting_lines(finalized), step.number
        )
        lines_outbox.post(published, step.number)
        for row in (
            published.orderBy("seen_at", *ZONE_DEVICE_KEYS)
            .select("value")
            .take(signals.PREVIEW_ROWS)
        ):
            print(f"batch {step.number}: {row.value}", file=sys.stderr)

    finalizer.run(_windowed_probes(job, window_seconds), publish_sightings)
    latest_corrections = (
        corrections_outbox.read()
        .groupBy(SIGHTING_KEYS)
        .agg(max_by("mean_rssi", "probe_count"), F.max("probe_count"))
    )
    return anti_join(
        sightings_outbox.read().select(schemas.SIGHTINGS.names),
        latest_corrections,
        SIGHTING_KEYS,
    ).union(latest_corrections)


def stream_sightings_to_visit_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize the stream of sighting lines, and publish each closed visit as a JSON message.

    If late lines change a published visit, its message is written to ``withdrawn_messages`` and a replacement
    is published. The same happens if the source is the aggregation job's ``sightings`` directory and that job
    corrects a sighting. Returns the visits as a consumer would parse them from ``published_messages``, excluding
    withdrawn ones.
    """
    job = StreamJob(
        spark, "track-visits", data_dir, "sighting_lines", output_dir, options
    )
    finalizer = WindowFinalizer(
        job, stamped_at_end=False, tail_seconds=rules.timeout_seconds
    )
    published_outbox, withdrawn_outbox = (
        job.outbox(name, TEXT, "text")
        for name in ("published_messages", "withdrawn_messages")
    )
    corrections = job.amendments("sightings", "corrected_sightings", CORRECTIONS)

    def read_published_visits() -> DataFrame:
        published = published_outbox.read()
        withdrawn = withdrawn_outbox.read()
        republished = published.join(withdrawn, "value", "left_semi").exceptAll(
            withdrawn
        )
        bodies = anti_join(published, withdrawn, ["value"]).union(republished)
        return messages.parse_visit_messages(bodies, "value").select(
            VISIT_VALUE_COLUMNS
        )

    def to_presence_sightings(partials: DataFrame) -> DataFrame:
        net_counts = (
            partials
            if corrections is None
            else _merge_partial_aggregates(partials).where(col("line_count") > 0)
        )
        return net_counts.withColumnRenamed("line_count", "sighting_count")

    def publish_visits(step: FinalizationStep) -> None:
        closed, withdrawn = (
            visits.select(messages.format_visit_message().alias("value"))
            for visits in tracker.take(step)
        )
        if step.mends:
            withdrawn_outbox.post(withdrawn, step.number)
        published_outbox.post(closed, step.number)

    tracker = VisitTracker(
        finalizer, rules, to_presence_sightings, read_published_visits
    )
    lines = messages.add_sighting_timestamps(
        messages.parse_sighting_lines(job.rows)
    ).withColumn("sign", lit(1))
    if corrections is not None:
        lines = lines.unionByName(
            _corrections_to_changelog(corrections), allowMissingColumns=True
        )
    finalizer.run(
        lines.where(~messages.is_ok() | signals.is_present(rules)).withColumn(
            "rssi", lit(0)
        ),
        publish_visits,
    )
    return read_published_visits()


def stream_visit_messages_to_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append visit messages to the store at ``output_dir`` as they arrive, skipping duplicates.

    A new store is seeded with the visits and zones in ``data_dir``. The source can also be the visit job's text
    output, which has no message ids; visits that job withdraws are then deleted from the store. Zones are
    reloaded for each batch, and rejected messages are written to ``refused_messages``. Returns the stored visits
    that were loaded from messages.
    """
    job = StreamJob(
        spark, "store-messages", data_dir, "visit_messages", output_dir, options
    )
    store = open_store(spark, data_dir, job.output)
    quarantine = MessageQuarantine(spark, job.output)
    store.load("zones", scan_table(spark, data_dir, "zones"))
    withdrawals = job.amendments(
        "published_messages", "withdrawn_messages", "visit_messages"
    )

    def validate_batch(batch: DataFrame) -> DataFrame:
        # Deduplicate redelivered messages. Those without an id get a surrogate id so that all of them are kept.
        surrogate_id = when(col("message_id").isNull(), monotonically_increasing_id())
        deduplicated = batch.withColumn("apart", surrogate_id).distinct().drop("apart")
        return messages.nullify_accepted_bodies(
            check_visit_messages(deduplicated, scan_table(spark, data_dir, "zones"))
        )

    def write_batch(validated: DataFrame, label: str) -> None:
        is_withdrawn = col("is_withdrawn")
        store.append_messages(
            store.not_yet_loaded(
                quarantine.take_refused(validated.where(~is_withdrawn), label), label
            )
        )
        if withdrawals is not None:
            store.withdraw_messages(
                validated.where(is_withdrawn & messages.is_ok()), label
            )
        store.compact()

    stream = job.rows.withColumn("is_withdrawn", lit(False))
    if withdrawals is not None:
        stream = stream.union(withdrawals.withColumn("is_withdrawn", lit(True)))
    job.run(stream, write_batch, validate_batch)
    return store.message_visits()


def stream_probe_lines_to_stored_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the whole pipeline as one query, from raw probe lines to closed visits in the store at ``output_dir``.

    Open windows and sessions persist across restarts, and stored visits changed by late lines are replaced.
    Zones are reloaded at each step, and visits with an unknown zone are quarantined.
    """
    job = StreamJob(spark, "store-visits", data_dir, "probe_lines", output_dir, options)
    finalizer = WindowFinalizer(
        job, stamped_at_end=True, tail_seconds=rules.timeout_seconds
    )
    store = VisitStore(spark, job.output)

    def read_published_visits() -> DataFrame:
        stored = store.visits.read().where(col("origin") == LIVE_ORIGIN)
        return stored.select(VISIT_VALUE_COLUMNS).union(
            store.unknown_zone_visits.read()
        )

    def to_presence_sightings(partials: DataFrame) -> DataFrame:
        return signals.filter_presence(
            _totals_to_sightings(_merge_partial_aggregates(partials)), rules
        ).withColumn("sighting_count", lit(1))

    def write_visits(step: FinalizationStep) -> None:
        closed, withdrawn = tracker.take(step)
        if step.mends:
            store.withdraw(withdrawn, LIVE_ORIGIN, f"withdrawn in {step.label}")
        accepted, orphans = check_visit_zones(
            closed, scan_table(spark, data_dir, "zones")
        )
        if not orphans.isEmpty():
            store.unknown_zone_visits.append(orphans, step.label)
        if not accepted.isEmpty():
            store.append_visits(
                accepted.withColumn("origin", lit(LIVE_ORIGIN)), label=step.label
            )
        store.compact()

    tracker = VisitTracker(
        finalizer, rules, to_presence_sightings, read_published_visits
    )
    finalizer.run(_windowed_probes(job, rules.window_seconds), write_visits)
    return store.visits.read().select(*VISIT_VALUE_COLUMNS, "entry_date")
