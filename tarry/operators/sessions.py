"""Sessionize sightings and derive visits.

A session is a sequence of sightings of one device in one zone, separated by gaps shorter than the
timeout. It has ``entered_at``, ``last_seen_at`` and ``sighting_count``. Its ``exited_at`` is null until it
has a second sighting, at which point it counts as a visit.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tarry.functions.times import (
    SECOND,
    elapsed_seconds,
    seconds_of_day,
    timestamp_literal,
)
from tarry.operators.signals import filter_presence, window_signal_stats
from tarry.operators.spans import Measures, as_spans, spans_to_timestamps, merge_spans
from tarry.rules import DEFAULT_RULES, DWELL_MODES, PresenceRules
from tarry.schemas import VISIT_VALUE_COLUMNS, ZONE_DEVICE_KEYS


def _with_exit_time(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "exited_at", when(col("sighting_count") > 1, col("last_seen_at"))
    )


def session_gap_micros(timeout_seconds: int) -> int:
    """Return the timeout in microseconds minus one: Spark merges rows exactly a gap apart, but a full timeout must split."""
    return timeout_seconds * SECOND - 1


def sessionize(
    sightings: DataFrame, timeout_seconds: int = DEFAULT_RULES.timeout_seconds
) -> DataFrame:
    """Group windowed sightings into sessions using Spark's session window.

    The upstream window aggregation distributes hot devices across the cluster and leaves one row per window:
    at most 8,640 a day for 10-second windows, even for a device that sends a third of all probes. This bounds
    the rows that a single task must sort for each key.

    Streaming input must have a watermark on ``event_time``. A session is emitted once the watermark passes its timeout.
    """
    gap = f"{session_gap_micros(timeout_seconds)} microseconds"
    session_window = F.session_window(
        "event_time" if sightings.isStreaming else "seen_at", gap
    )
    sessions = sightings.groupBy(*ZONE_DEVICE_KEYS, session_window).agg(
        F.min("seen_at").alias("entered_at"),
        F.max("seen_at").alias("last_seen_at"),
        count("*").alias("sighting_count"),
    )
    return _with_exit_time(sessions.drop("session_window"))


def as_sessions(sightings: DataFrame) -> DataFrame:
    """Convert each sighting to a single-sighting session, as input for :func:`merge_sessions`."""
    seen_at = col("seen_at")
    return sightings.withColumns(
        {
            "entered_at": seen_at,
            "last_seen_at": seen_at,
            "sighting_count": lit(1).cast("bigint"),
        }
    )


def merge_sessions(
    sessions: DataFrame,
    timeout_seconds: int | Column = DEFAULT_RULES.timeout_seconds,
    keys: Sequence[str] = ZONE_DEVICE_KEYS,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge sessions that overlap or are separated by less than the timeout."""
    gap = lit(timeout_seconds).cast("bigint") * SECOND
    spans = as_spans(sessions, "entered_at", "last_seen_at")
    merged = merge_spans(
        spans, keys, gap, {"sighting_count": F.sum, **(measures or {})}
    )
    return _with_exit_time(spans_to_timestamps(merged, "entered_at", "last_seen_at"))


def sessionize_lines(
    sightings: DataFrame, timeout_seconds: int = DEFAULT_RULES.timeout_seconds
) -> DataFrame:
    """Sessionize published sighting lines. A device can have any number of lines per second.

    Also adds ``first_mean_rssi`` and ``first_probe_count`` from the first line ordered by ``ts`` and
    ``line_id``. Column pruning removes their cost if the caller does not select them.
    """
    line_sessions = as_sessions(sightings).withColumn(
        "first", struct("ts", "line_id", "mean_rssi", "probe_count")
    )
    sessions = merge_sessions(line_sessions, timeout_seconds, measures={"first": F.min})
    first_line_cols = {
        f"first_{name}": col("first")[name] for name in ("mean_rssi", "probe_count")
    }
    return sessions.withColumns(first_line_cols).drop("first")


def is_visit() -> Column:
    """Check whether a session has more than one sighting and therefore counts as a visit."""
    return col("sighting_count") > 1


def drop_single_sightings(sessions: DataFrame) -> DataFrame:
    """Drop sessions with only one sighting."""
    return sessions.where(is_visit())


def dwell_seconds(mode: str = "elapsed") -> Column:
    """Return exit minus entry in seconds, excluding the timeout. See :class:`~tarry.rules.PresenceRules` for modes."""
    if mode not in DWELL_MODES:
        raise ValueError(f"mode must be one of {DWELL_MODES}, got {mode!r}")
    if mode == "elapsed":
        return elapsed_seconds()
    return (seconds_of_day("exited_at") - seconds_of_day("entered_at")).cast("double")


def is_closed(
    as_of: datetime, timeout_seconds: int = DEFAULT_RULES.timeout_seconds
) -> Column:
    """Check whether a session has been inactive for at least the timeout at ``as_of``."""
    return col("last_seen_at") <= timestamp_literal(
        as_of - timedelta(seconds=timeout_seconds)
    )


def close_visits(
    sessions: DataFrame,
    rules: PresenceRules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the visits among sessions closed at ``as_of``, or among all sessions if it is omitted."""
    if as_of is not None:
        sessions = sessions.where(is_closed(as_of, rules.timeout_seconds))
    visits = drop_single_sightings(sessions)
    return visits.withColumn("dwell_seconds", dwell_seconds(rules.dwell_mode)).select(
        VISIT_VALUE_COLUMNS
    )


def probes_to_sessions(
    probes: DataFrame, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate probes by window, apply the presence filter and sessionize. Supports batch and streaming input."""
    sightings = window_signal_stats(probes, rules.window_seconds)
    return sessionize(filter_presence(sightings, rules), rules.timeout_seconds)


def probes_to_visits(
    probes: DataFrame, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Return all visits in a batch of probes."""
    return close_visits(probes_to_sessions(probes, rules), rules)


def active_devices(
    sightings: DataFrame,
    as_of: datetime,
    timeout_seconds: int = DEFAULT_RULES.timeout_seconds,
) -> DataFrame:
    """Sessionize sighting lines and return the sessions open at ``as_of``, with their remaining ``ttl_seconds``."""
    as_of_second = as_of.replace(microsecond=0)
    # Filter on the raw timestamp to allow predicate pushdown.
    sightings_as_of = sightings.where(
        col("ts") < timestamp_literal(as_of_second + timedelta(seconds=1))
    )
    sessions = sessionize_lines(sightings_as_of, timeout_seconds).where(
        ~is_closed(as_of_second, timeout_seconds)
    )
    ttl = timeout_seconds - elapsed_seconds(
        "last_seen_at", timestamp_literal(as_of_second)
    ).cast("bigint")
    return sessions.select(
        *ZONE_DEVICE_KEYS, "entered_at", "exited_at", ttl.alias("ttl_seconds")
    )
