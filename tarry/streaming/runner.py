"""Source, checkpoint, trigger and micro-batch handling shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarry.sources.exports import Outbox
from tarry.sources.feeds import MAX_BYTES_PER_BATCH, Feed
from tarry.sources.folders import materialize, output_path, short_lived_steps
from tarry.sources.history import History
from tarry.sources.table import Table

MODES = ("finish", "catch_up", "follow")

# Takes a micro-batch and its label, an idempotency key that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamOptions:
    """Source and trigger settings for a streaming job.

    Attributes:
        mode: ``finish`` processes the available data and closes every window and session. ``catch_up`` stops
            with them still open. ``follow`` runs until it is stopped. The mode can change freely between runs.
        source: A landing directory, or any streaming DataFrame with the table's columns. Defaults to the
            job's table in ``data_dir``.
        source_format: The format of the landing files.
        max_bytes_per_batch: A larger backlog is split into micro-batches of this size.
        max_files_per_batch: Limits micro-batches by file count instead of size.
        trigger_seconds: The trigger interval in ``follow`` mode.
        lateness_seconds: How long jobs that publish each result once wait for late data before publishing.
            ``None`` waits for a marker or a ``finish`` run. Lines that arrive later are never dropped.
    """

    mode: str = "finish"
    source: str | DataFrame | None = None
    source_format: str = "parquet"
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    max_files_per_batch: int | None = None
    trigger_seconds: int = 10
    lateness_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")


DEFAULT_OPTIONS = StreamOptions()


class StreamJob:
    """A streaming query and its output directory. ``rows`` is the input stream."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        table: str,
        output_dir: str | None,
        options: StreamOptions,
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = options
        self.output = output_path(spark, output_dir)
        self.checkpoint = f"{self.output}/checkpoints/{name}"
        if isinstance(options.source, DataFrame):
            self.rows = options.source
        else:
            self.rows = self._follow(
                str(options.source or f"{data_dir}/{table}.parquet"), table
            )

    def _follow(self, path: str, table: str | StructType) -> DataFrame:
        limits = self.options.max_files_per_batch, self.options.max_bytes_per_batch
        return Feed(
            self.spark, path, table, self.options.source_format, *limits
        ).stream()

    def amendments(
        self, published_dir: str, corrections_dir: str, table: str | StructType
    ) -> DataFrame | None:
        """Stream the upstream job's ``corrections_dir`` if the source is its ``published_dir``, else return None."""
        if isinstance(self.options.source, DataFrame | None):
            return None
        parent, sep, name = str(self.options.source).rstrip("/").rpartition("/")
        return (
            self._follow(f"{parent}{sep}{corrections_dir}", table)
            if name == published_dir
            else None
        )

    def table(
        self, name: str, schema: StructType, date_column: str | None = None
    ) -> Table:
        """Return a table in the job's output directory."""
        return Table(self.spark, f"{self.output}/{name}", schema, date_column)

    def history(self, name: str, schema: StructType, time_column: str) -> History:
        """Return a history table in the job's output directory, for lookups by ``time_column``."""
        return History(self.spark, f"{self.output}/{name}", schema, time_column)

    def outbox(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> Outbox:
        """Return an outbox in the job's output directory, for publishing results."""
        return Outbox(self.spark, f"{self.output}/{name}", schema, file_format)

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        preprocess: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Pass each non-empty micro-batch to ``handler``, blocking until the query ends according to its mode.

        Each batch is materialized after ``preprocess``, so ``handler`` can reuse it without recomputation.
        Replays are idempotent as long as ``handler`` uses the given label for every write.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_steps():
                materialized = materialize(
                    preprocess(batch) if preprocess else batch, self.spark, bulk=True
                )
                if not materialized.isEmpty():
                    handler(materialized, f"{self.name}#{batch_id}")

        writer = stream.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).foreachBatch(handle_batch)
        if self.options.mode == "follow":
            writer = writer.trigger(
                processingTime=f"{self.options.trigger_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
