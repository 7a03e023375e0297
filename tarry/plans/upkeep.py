"""Maintenance jobs that audit and repair the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarry import schemas
from tarry.functions.times import date_of
from tarry.operators import cleaning, integrity
from tarry.operators.ids import assign_ids
from tarry.operators.reports import zone_visit_counts
from tarry.sources.exports import export_once, export_compacted
from tarry.sources.folders import materialize, output_path
from tarry.sources.inputs import open_store, scan_table
from tarry.sources.store import ID_ORDER, STORED_VISITS
from tarry.sources.table import Table

DEDUPED_VISITS = schemas.schema(STORED_VISITS, copies=schemas.BIGINT)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every key, not-null and length constraint on the three stored tables."""
    tables = {name: scan_table(spark, data_dir, name) for name in integrity.CONSTRAINTS}
    return reduce(
        DataFrame.union, (integrity.check_constraints(tables, name) for name in tables)
    )


def orphan_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the visits whose zone does not exist. Writes ``accepted_visits`` and ``orphan_visits``."""
    output_root = output_path(spark, output_dir)
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    accepted, orphans = integrity.check_visit_zones(visits, zones)
    export_once(accepted, f"{output_root}/accepted_visits")
    return export_compacted(orphans, f"{output_root}/orphan_visits").select(
        "visit_id", "zone_id", "mac", "entered_at"
    )


def check_zone_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each zone's ``animal_id`` foreign key and count the visits that a broken reference affects."""
    zones = scan_table(spark, data_dir, "zones")
    animals = scan_table(spark, data_dir, "animals")
    zone_animals = integrity.flag_orphans(zones, animals, "animal_id").join(
        animals, "animal_id", "left"
    )
    status = (
        when(col("animal_id").isNull(), "no_animal")
        .when(col("is_orphan"), "orphan")
        .otherwise("ok")
    )
    with_counts = zone_animals.join(
        zone_visit_counts(scan_table(spark, data_dir, "visits")), "zone_id", "left"
    )
    report = with_counts.select(
        "zone_id", "animal_id", status.alias("status"), "breed", "visit_count"
    )
    return report.fillna(0, "visit_count")


def visit_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits that satisfy the constraints but would distort reports or be excluded from them."""
    return cleaning.find_visit_quality_issues(scan_table(spark, data_dir, "visits"))


def dedupe_stored_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table without the duplicates caused by retried posts.

    Each visit keeps its lowest ID, and ``copies`` records how often it occurred. The deduplicated table is
    written to a store at ``output_dir``, which may be the source store.
    """
    deduplicated = cleaning.deduplicate_visits(scan_table(spark, data_dir, "visits"))
    table = Table(
        spark, f"{output_path(spark, output_dir)}/visits", DEDUPED_VISITS, "entry_date"
    )
    table.rewrite(deduplicated.withColumn("entry_date", date_of("entered_at")))
    return table.read().select(*schemas.VISITS.names, "copies")


def recompute_stored_dwell(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute dwell times from entry and exit, mainly to fix negative values for visits spanning midnight.

    Updates the store at ``output_dir``, rewriting only the affected date partitions. Returns each correction
    with its ``cause``. The job is idempotent: a second run returns no rows.
    """
    table = open_store(spark, data_dir, output_path(spark, output_dir)).visits
    invalid_visits = (
        table.read()
        .withColumn("cause", cleaning.dwell_error_reason())
        .dropna(subset="cause")
    )
    old_dwell = col("dwell_seconds").alias("old_dwell_seconds")
    errors = materialize(
        invalid_visits.select("visit_id", "entry_date", old_dwell, "cause")
    )
    affected_dates = table.dates_of(errors)
    if affected_dates:
        table.replace(
            cleaning.recompute_dwell(table.read(affected_dates)), affected_dates
        )
    repaired = table.read(affected_dates).select(
        "visit_id", col("dwell_seconds").alias("new_dwell_seconds")
    )
    return errors.join(repaired, "visit_id").select(
        "visit_id", "old_dwell_seconds", "new_dwell_seconds", "cause"
    )


def stitch_split_visits(
    spark: SparkSession, data_dir: str, gap_seconds: int = 300
) -> DataFrame:
    """Merge visits that were split by device inactivity into continuous stays."""
    return cleaning.sessionize_visits(
        scan_table(spark, data_dir, "visits"), gap_seconds
    )


def renumber_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the stored IDs to consecutive IDs ordered by entry time, for migrating history to another store."""
    visits = scan_table(spark, data_dir, "visits").select("visit_id", *ID_ORDER)
    return assign_ids(visits, "new_visit_id", [*ID_ORDER, "visit_id"]).select(
        "visit_id", "new_visit_id"
    )
