"""Privacy jobs: on-request device erasure and visit retention."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    when,
)

from tarry.functions.sums import truncate_to_long
from tarry.operators.erasure import ADDRESS_COLUMNS, Mentions, get_listed_addresses
from tarry.operators.retention import mean_dwell, union_expired_totals
from tarry.sources.exports import export_once
from tarry.sources.folders import Folder, materialize, output_path, short_lived_steps
from tarry.sources.inputs import open_store, scan_table

# Default erasure targets and retention cutoffs.
DEFAULT_DEVICES = ("0e:5a:11:c0:d4:07",)
DEFAULT_KINDS = ("staff",)
DEFAULT_CUTOFFS = (datetime(2024, 3, 18), datetime(2024, 4, 1))


def erase_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    devices: Sequence[str] = DEFAULT_DEVICES,
    kinds: Sequence[str] = DEFAULT_KINDS,
) -> DataFrame:
    """Copy the visits and all raw feeds without the target devices' rows, and return erasure counts per table.

    The targets are ``devices`` plus any device labeled with one of ``kinds`` in ``device_labels``. The six copies
    can replace the source tables, which are left for their owner to delete. An existing copy is reused if it
    contains no target devices; to erase additional devices, rerun with the copies as input.
    """
    output = output_path(spark, output_dir)
    report_rows = []
    requested_macs = spark.range(1).select(
        explode(lit(list(devices)).cast("array<string>")).alias("mac")
    )
    if kinds:
        device_labels = scan_table(spark, data_dir, "device_labels")
        requested_macs = requested_macs.union(
            device_labels.where(col("kind").isin(*kinds)).select("mac")
        )
    with short_lived_steps():
        target_addresses = materialize(get_listed_addresses(requested_macs))
        for name, column in ADDRESS_COLUMNS.items():
            source, is_retry = scan_table(spark, data_dir, name), Folder(
                spark, output
            ).has(f"{name}.parquet")
            matches = Mentions.find(source, column, target_addresses)
            retained = export_once(
                matches.remove_from(source), f"{output}/{name}.parquet"
            )
            if is_retry and any(
                Mentions.find(retained, column, target_addresses).count()
            ):
                raise FileExistsError(
                    f"{output}/{name}.parquet already exists and holds some of these devices"
                )
            erased_rows, erased_devices = matches.count()
            report_rows.append((name, erased_rows, retained.count(), erased_devices))
    return spark.createDataFrame(
        report_rows,
        "table_name string, erased_rows long, kept_rows long, erased_devices long",
    )


def expire_old_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Replace expired visits in the store at ``output_dir`` with daily aggregates that have no device identifiers.

    Runs once per cutoff in ``cutoffs``. The store's average dwell reports are unchanged. Returns
    retained and expired counts and the average dwell time per zone.
    """
    store = open_store(spark, data_dir, output_path(spark, output_dir))
    for cutoff in cutoffs:
        store.expire(cutoff)
    is_aggregate = col("visit_date").isNotNull()
    return (
        union_expired_totals(store.visits.read(), store.expired_totals())
        .groupBy("zone_id")
        .agg(
            count_if(~is_aggregate).alias("kept_count"),
            count_distinct("mac").alias("kept_devices"),
            F.sum(when(is_aggregate, col("visit_count")).otherwise(0)).alias(
                "expired_count"
            ),
            size(collect_set("visit_date")).cast("bigint").alias("expired_days"),
            truncate_to_long(mean_dwell()).alias("avg_dwell_seconds"),
        )
    )
