"""Compute visit metrics for many presence thresholds with a single sort.

Each sighting gets a bitmask of the settings it passes. For a given setting, it starts a visit if there is a
passing sighting within the timeout after it but none before it, and it ends a visit in the opposite case.
Total dwell time is the sum of the end times minus the sum of the start times, so sessions are never built.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count_if, lit, try_divide, when

from tarry.functions.binary import extract_bits
from tarry.functions.columns import make_struct, explode_structs
from tarry.functions.times import SECOND, to_micros
from tarry.operators.sessions import session_gap_micros
from tarry.operators.signals import is_present
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import ZONE_DEVICE_KEYS

MAX_SETTINGS = 63


def sweep_thresholds(
    sightings: DataFrame,
    settings: Sequence[tuple[int, int]],
    timeout_seconds: int = DEFAULT_RULES.timeout_seconds,
) -> DataFrame:
    """Return one row of metrics per ``(min_rssi, min_count)``. Assumes one sighting per device, zone and timestamp."""
    if not 0 < len(settings) <= MAX_SETTINGS:
        raise ValueError(
            f"a sweep takes 1 to {MAX_SETTINGS} settings, got {len(settings)}"
        )
    predicates = (
        is_present(PresenceRules(min_rssi=rssi, min_count=count))
        for rssi, count in settings
    )
    presence_mask = sum(
        when(predicate, 1 << bit).otherwise(0).cast("bigint")
        for bit, predicate in enumerate(predicates)
    )
    valid_sightings = sightings.withColumns(
        {"passes": presence_mask, "at": to_micros("seen_at")}
    ).where(col("passes") != 0)

    def build_neighbor_mask(start_offset: int, end_offset: int) -> Column:
        range_window = (
            Window.partitionBy(ZONE_DEVICE_KEYS)
            .orderBy("at")
            .rangeBetween(start_offset, end_offset)
        )
        return col("passes").bitwiseAND(
            coalesce(bit_or("passes").over(range_window), lit(0))
        )

    gap = session_gap_micros(timeout_seconds)
    flagged = valid_sightings.withColumns(
        {
            "follows": build_neighbor_mask(-gap, -1),
            "precedes": build_neighbor_mask(1, gap),
        }
    )

    def aggregate_device_totals(bit: int) -> Column:
        # 1 where a visit ends, -1 where one starts.
        boundary_sign = extract_bits("follows", bit, 1) - extract_bits(
            "precedes", bit, 1
        )
        dwell = F.sum(boundary_sign * col("at") / SECOND)
        return make_struct(
            valid=F.sum(extract_bits("passes", bit, 1)),
            visits=count_if(boundary_sign == 1),
            dwell=dwell,
        )

    def summarize_setting(totals: Column, min_rssi: int, min_count: int) -> Column:
        return make_struct(
            min_rssi=lit(min_rssi),
            min_count=lit(min_count),
            valid_count=coalesce(F.sum(totals["valid"]), lit(0)),
            visit_count=coalesce(F.sum(totals["visits"]), lit(0)),
            device_count=count_if(totals["visits"] > 0),
            avg_dwell_seconds=try_divide(
                F.sum(totals["dwell"]), F.sum(totals["visits"])
            ),
        )

    setting_cols = [f"setting_{bit}" for bit in range(len(settings))]
    device_totals = flagged.groupBy("mac").agg(
        *(
            aggregate_device_totals(bit).alias(name)
            for bit, name in enumerate(setting_cols)
        )
    )
    return device_totals.select(
        explode_structs(
            *(
                summarize_setting(col(name), *setting)
                for name, setting in zip(setting_cols, settings)
            )
        )
    )
