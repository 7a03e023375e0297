"""Window finalization for streaming jobs that publish each result once without dropping late lines.

Spark's watermark cannot do both: it drops late data, stops advancing at the end of the input and starts at the
Unix epoch. Instead, each micro-batch is reduced to partial aggregates and appended to a table. A separate publish
step finalizes event time up to a cutoff: the end of the input in ``finish`` mode, a completeness marker (``mark``),
or the latest event time minus the allowed lateness. Lines that arrive for finalized windows are still stored, and
correct the results at the next marker or at the end of a run.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    struct,
    when,
)

from tarry import schemas
from tarry.functions.times import DAY, SECOND, to_micros
from tarry.operators.messages import is_ok
from tarry.schemas import BIGINT, STRING, TIME, ZONE_DEVICE_KEYS
from tarry.sources.folders import Folder, find_last_sequence_number, short_lived_steps
from tarry.sources.quarantine import REJECTED_LINES
from tarry.streaming.runner import StreamJob

SIGHTING_KEYS = [*ZONE_DEVICE_KEYS, "seen_at"]
# One micro-batch's contribution to a sighting.
PARTIAL_AGGREGATES = schemas.schema(
    zone_id=BIGINT, mac=STRING, seen_at=TIME, rssi_sum=BIGINT, line_count=BIGINT
)

# Sentinel in epoch microseconds. It precedes year 1, and therefore any valid timestamp.
_MIN_TIME_MICROS = -1_000_000 * DAY

_log = logging.getLogger(__name__)


def mark_complete(spark: SparkSession, output_dir: str, through: datetime) -> None:
    """Signal to the job at ``output_dir`` that all lines with an event time before ``through`` have arrived.

    The job then publishes the results that ended by that time without waiting for newer lines, e.g. at closing time.
    """
    micros = (through - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    output_folder = Folder(spark, output_dir)
    marker_name = f"marks/through-{micros}.json"
    if not output_folder.has(marker_name):
        output_folder.write_text(marker_name, json.dumps({"mark": micros}))


@dataclass(frozen=True)
class FinalizationStep:
    """A step that finalizes the sightings in ``(after, through]``, in epoch microseconds.

    If ``mends`` is set, it also applies corrections for late data.
    """

    number: int = 0
    after: int = _MIN_TIME_MICROS
    through: int = _MIN_TIME_MICROS
    mends: bool = False

    @property
    def label(self) -> str:
        """The commit label for this step's table writes."""
        return f"step#{self.number}"


def _preaggregate_batch(lines: DataFrame) -> DataFrame:
    """Compute a batch's partial aggregates in one pass, preserving each rejected line and the latest marker."""
    rejected = when(
        ~is_ok(), struct(*schemas.LINES.names, col("status").alias("reason"))
    )
    rejected_id = when(~is_ok(), monotonically_increasing_id())
    keyed = lines.select(
        *SIGHTING_KEYS,
        "rssi",
        "sign",
        "ts",
        "mark",
        rejected.alias("rejected"),
        rejected_id.alias("apart"),
    )
    totals = keyed.groupBy(*SIGHTING_KEYS, "rejected", "apart").agg(
        F.sum(col("sign") * col("rssi")).alias("rssi_sum"),
        F.sum("sign").alias("line_count"),
        F.max("ts").alias("ts"),
        F.max("mark").alias("mark"),
    )
    return totals.where(
        ~(col("line_count").eqNullSafe(0) & col("rssi_sum").eqNullSafe(0))
    )


class WindowFinalizer:
    """Stores a job's partial aggregates and tracks how far event time has been finalized.

    Each step is written to a write-ahead log before it runs and otherwise depends only on the tables, so a step
    interrupted by a crash is replayed with the same result.

    Attributes:
        shares: All partial aggregates ingested so far.
        late: Partial aggregates that arrived for finalized windows and have not yet been applied to the results.
    """

    def __init__(
        self, job: StreamJob, stamped_at_end: bool, tail_seconds: int = 0
    ) -> None:
        """Open the job's state tables and restore the last logged step.

        ``stamped_at_end`` indicates whether a window is timestamped by its end. A result is final
        ``tail_seconds`` after its last sighting.
        """
        self.job = job
        self.shares = job.history(
            f"state/{job.name}/shares", PARTIAL_AGGREGATES, "seen_at"
        )
        self.late = job.table(f"state/{job.name}/late_shares", PARTIAL_AGGREGATES)
        self._rejected = job.table("rejected_lines", REJECTED_LINES)
        self._stamped_at_end = stamped_at_end
        self._tail = tail_seconds * SECOND
        self._steps = Folder(job.spark, f"{job.output}/state/{job.name}/steps")
        last_number = find_last_sequence_number(
            lambda number: self._steps.has(f"{number}.json")
        )
        self._step = (
            FinalizationStep(**json.loads(self._steps.read_text(f"{last_number}.json")))
            if last_number
            else FinalizationStep()
        )

    def run(
        self, lines: DataFrame, publish: Callable[[FinalizationStep], None]
    ) -> None:
        """Ingest parsed ``lines`` with ``seen_at`` and ``rssi`` columns, and call ``publish`` for each step.

        A line's ``sign`` is 1, or -1 if it retracts an identical line. The two may arrive in either order.
        """
        job = self.job
        if job.options.mode == "follow" and job.options.lateness_seconds is None:
            _log.warning(
                "Without lateness_seconds, %s publishes only when its input is marked complete",
                job.name,
            )
        self._take(publish)

        markers_dir = Folder(job.spark, f"{job.output}/marks")
        markers_dir.create()
        lines_and_markers = lines.unionByName(
            job.spark.readStream.schema("mark bigint").json(markers_dir.path),
            allowMissingColumns=True,
        )
        job.run(
            lines_and_markers,
            lambda batch, label: self._add(batch, label, publish),
            _preaggregate_batch,
        )

        max_event_time = self.shares.newest() if job.options.mode == "finish" else None
        self._close(
            _MIN_TIME_MICROS if max_event_time is None else max_event_time + self._tail,
            True,
            publish,
        )

    def _add(
        self, batch: DataFrame, label: str, publish: Callable[[FinalizationStep], None]
    ) -> None:
        is_aggregate = col("mac").isNotNull()
        is_late = is_aggregate & (to_micros("seen_at") <= self._step.through)
        max_event_time = to_micros(F.max(when(is_aggregate, col("ts"))))
        rejected_count, late_count, max_event_time, marker_time = batch.agg(
            count("rejected"), count_if(is_late), max_event_time, F.max("mark")
        ).first()
        # Commit the partial aggregates last: their windows may then be finalized, and a replay must not count them as late.
        if not self.shares.has(label):
            if rejected_count:
                self._rejected.append(
                    batch.dropna(subset="rejected").select("rejected.*"), label
                )
            if late_count:
                self.late.append(batch.where(is_late), label)
            if max_event_time is not None:
                self.shares.add(batch.where(is_aggregate), label)

        watermark = _MIN_TIME_MICROS if marker_time is None else marker_time
        if max_event_time is not None and self.job.options.lateness_seconds is not None:
            watermark = max(
                watermark, max_event_time - self.job.options.lateness_seconds * SECOND
            )
        through = (
            watermark if self._stamped_at_end else watermark // SECOND * SECOND - 1
        )
        self._close(through, marker_time is not None, publish)

    def _close(
        self,
        through: int,
        allow_corrections: bool,
        publish: Callable[[FinalizationStep], None],
    ) -> None:
        last_step = self._step
        apply_corrections = allow_corrections and not self.late.read().isEmpty()
        if through > last_step.through or apply_corrections:
            self._step = FinalizationStep(
                last_step.number + 1,
                last_step.through,
                max(through, last_step.through),
                apply_corrections,
            )
            self._steps.write_text(
                f"{self._step.number}.json", json.dumps(asdict(self._step))
            )
            self._take(publish)

    def _take(self, publish: Callable[[FinalizationStep], None]) -> None:
        step = self._step
        if not step.number or self._steps.has(f"{step.number}.done"):
            return
        if not self.late.has(step.label):
            with short_lived_steps():
                publish(step)
        if step.mends:
            self.late.rewrite(self.late.read([]), step.label)
        self._steps.write_text(f"{step.number}.done", "")
