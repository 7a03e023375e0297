"""Helpers for Hadoop-compatible file systems and for a run's shared working folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarry.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


class Folder:
    """Hadoop FileSystem wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(location).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder, or an empty list if it is missing."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._at("."))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a hidden temporary file and renaming it."""
        target = self._at(name)
        temp_path = self._hadoop_path(target.getParent(), f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")


class Draft(Folder):
    """Hidden staging folder next to ``path``. Readers see its content only after it is renamed to ``path``.

    Exiting the ``with`` block deletes any unpublished content.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.target = Folder(spark, path)
        super().__init__(
            spark, f"{self.target.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._at("."), True)

    @property
    def content(self) -> str:
        """The staging path to write to."""
        return f"{self.path}/content"

    def publish(self) -> None:
        """Rename the staged content to the target path, which must not exist."""
        if self.target.has(".") or not self._files.rename(
            self._at("content"), self.target._at(".")
        ):
            raise FileExistsError(f"{self.target.path} already exists")


def find_last_sequence_number(exists: Callable[[int], bool]) -> int:
    """Return the last number of a contiguous 1-based sequence, or 0 if it is empty, in O(log n) lookups."""
    low, high = 0, 1
    while exists(high):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if exists(mid) else (low, mid)
    return low


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session gets a temporary folder in its place. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarry-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/tarry-{app_id}/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Resolve a job's output path: ``output_dir`` if given, otherwise a new path in the shared folder."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, "output")
    )


class _ScratchFolder(Folder):
    """Unique folder for one intermediate result. The library deletes only these and its own staging folders."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_shared_path(spark, "step"))

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._at("."))
        self._files.delete(self._at("."), True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._at("."))


_active_scratch_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "open_steps", default=None
)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, bulk: bool = False
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, by default in their own session.

    This truncates the lineage in a way that survives executor loss. For a join input it also gives Spark
    the actual size, so the input is broadcast only if it is small. Otherwise, adaptive query execution
    can split skewed partitions on the other side, which it cannot do directly after an aggregation.

    The files are uncompressed, since millions of similar rows could otherwise look small enough to broadcast.
    ``bulk`` enables compression, for data with one row per input row. The files are deleted when the
    application ends or the enclosing :func:`short_lived_steps` block exits.
    """
    spark = spark or rows.sparkSession
    folder = _ScratchFolder(spark)
    rows.write.options(**({} if bulk else _UNCOMPRESSED_OPTIONS)).parquet(folder.path)
    folder.remove_on_exit()
    if (scratch_folders := _active_scratch_folders.get()) is not None:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit, so streaming jobs do not accumulate scratch files."""
    scratch_folders: list[_ScratchFolder] = []
    token = _active_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _active_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()
