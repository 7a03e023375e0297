"""Jobs that create the visit store and load visits into it.

``output_dir`` is the store location. A new store is initialized with a copy of the visits in ``data_dir``,
which are never modified. Every job is safe to rerun after a failure.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tarry import schemas
from tarry.functions.columns import all_of, make_struct, explode_structs
from tarry.functions.times import date_of
from tarry.operators import changes
from tarry.operators.integrity import check_visit_messages, check_visit_zones
from tarry.operators.lookups import anti_join_history
from tarry.operators.messages import nullify_accepted_bodies
from tarry.operators.sessions import probes_to_visits
from tarry.operators.signals import filter_complete_probes
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import (
    BIGINT,
    DATE,
    STRING,
    TIME,
    VISIT_NATURAL_KEY,
    VISIT_VALUE_COLUMNS,
)
from tarry.sources.folders import materialize, output_path
from tarry.sources.inputs import CATALOG_PREFIX, open_store, scan_table
from tarry.sources.quarantine import MessageQuarantine
from tarry.sources.store import STORE_TABLES, VisitStore
from tarry.sources.table import Table

BACKFILL_ORIGIN = "backfill"

# ``received_at`` and ``message_id`` identify the last message applied to a row; ``action`` records its effect.
CURRENT_VISITS = schemas.schema(
    schemas.UNNUMBERED_VISITS,
    action=STRING,
    received_at=TIME,
    message_id=BIGINT,
    entry_date=DATE,
)


def create_visit_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the ``animals``, ``zones`` and ``visits`` tables if missing, load them and profile their columns.

    Rows are loaded as is, even if they violate a constraint. The tables can then be read by name from
    ``database``, whose default name is derived from the store path. Returns one row per column.
    """
    store = VisitStore(spark, output_path(spark, output_dir))
    database = (
        database
        or f"visit_store_{hashlib.sha256(store.path.encode()).hexdigest()[:12]}"
    )
    store.create_tables(database)
    for name in STORE_TABLES:
        store.load(name, scan_table(spark, data_dir, name))
    store.create_tables(database)
    tables = {
        name: scan_table(spark, CATALOG_PREFIX + database, name)
        for name in STORE_TABLES
    }
    return reduce(
        DataFrame.union,
        (_describe_columns(name, rows) for name, rows in tables.items()),
    )


def _describe_columns(table_name: str, rows: DataFrame) -> DataFrame:
    column_stats = [
        make_struct(
            column_name=lit(column),
            column_no=lit(rows.columns.index(column) + 1),
            data_type=lit(rows.schema[column].dataType.simpleString()),
            row_count=count("*"),
            null_count=count_if(col(column).isNull()),
        )
        for column in schemas.TABLES[table_name].names
    ]
    return rows.select(
        lit(table_name).alias("table_name"), explode_structs(*column_stats)
    )


def load_visit_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate visit messages, assign visit IDs and append the visits. Returns the full fact table.

    Values are stored as sent, and a visit sent in two messages is stored twice. A loaded message is never parsed
    or appended again, even if its visit was later changed or deleted. Rejected messages go to ``refused_messages``.
    """
    store_path = output_path(spark, output_dir)
    store = open_store(spark, data_dir, store_path)
    new_messages = store.not_yet_loaded(scan_table(spark, data_dir, "visit_messages"))
    validated = nullify_accepted_bodies(
        check_visit_messages(new_messages, scan_table(spark, data_dir, "zones"))
    )
    store.append_messages(
        MessageQuarantine(spark, store_path).take_refused(
            materialize(validated, bulk=True)
        )
    )
    return store.visits.read().drop("origin")


def triage_visit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, classifying each message as malformed, rejected, duplicate or new."""
    messages = scan_table(spark, data_dir, "visit_messages")
    validated = check_visit_messages(messages, scan_table(spark, data_dir, "zones"))
    return changes.classify_messages(
        materialize(validated.drop("body")), scan_table(spark, data_dir, "visits")
    )


def backfill_visits_from_probes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild visits from the probe archive and append them with new IDs. Returns the backfilled visits.

    Visits with unknown zones go to ``unknown_zone_visits``. Visits appended by an earlier backfill are skipped.
    """
    store = open_store(spark, data_dir, output_path(spark, output_dir))
    rebuilt = materialize(
        probes_to_visits(
            filter_complete_probes(scan_table(spark, data_dir, "probes")), rules
        )
    )
    accepted, orphans = check_visit_zones(rebuilt, scan_table(spark, data_dir, "zones"))
    store.unknown_zone_visits.append(
        anti_join_history(orphans, store.unknown_zone_visits.read(), VISIT_NATURAL_KEY)
    )
    store.append_visits(
        store.not_yet_stored(accepted.withColumn("origin", lit(BACKFILL_ORIGIN)))
    )
    return (
        store.visits.read()
        .where(col("origin") == BACKFILL_ORIGIN)
        .select("visit_id", *VISIT_VALUE_COLUMNS)
    )


def upsert_visit_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert visit messages into ``current_visits``, keyed by zone, MAC and entry time.

    The latest message received sets a visit's exit and dwell time, so a re-sent or extended visit replaces the
    earlier version and stale messages are ignored. Only the affected date partitions are rewritten.
    Invalid rows go to ``refused_messages`` and ``visits_without_identity``.
    """
    store_path = output_path(spark, output_dir)
    target = Table(spark, f"{store_path}/current_visits", CURRENT_VISITS, "entry_date")
    _initialize_current_visits(
        target, scan_table(spark, data_dir, "visits"), store_path
    )

    messages = scan_table(spark, data_dir, "visit_messages")
    validated = materialize(
        check_visit_messages(
            messages, scan_table(spark, data_dir, "zones"), need_identity=True
        )
    )
    accepted = MessageQuarantine(spark, store_path).take_refused(validated)
    latest = changes.get_latest_messages(accepted).withColumn(
        "entry_date", date_of("entered_at")
    )
    upserts = changes.get_pending_upserts(latest, target.read(target.dates_of(latest)))
    target.merge(materialize(upserts), VISIT_NATURAL_KEY)
    return target.read().select(*VISIT_VALUE_COLUMNS, "action")


def _initialize_current_visits(
    target: Table, visits: DataFrame, store_path: str
) -> None:
    has_natural_key = all_of(col(column).isNotNull() for column in VISIT_NATURAL_KEY)
    quarantine_table = Table(
        target.spark, f"{store_path}/visits_without_identity", schemas.VISITS
    )
    quarantine_table.append(visits.where(~has_natural_key), label="start")
    initial_visits = changes.get_latest_stored_visits(
        visits.where(has_natural_key)
    ).withColumns(
        {
            "action": lit("unchanged"),
            "received_at": lit(None),
            "message_id": lit(None),
            "entry_date": date_of("entered_at"),
        }
    )
    target.append(initial_visits, label="start")
