"""Helpers for simulating streaming file arrivals and mid-job crashes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from tarry.sources.folders import Draft
from tarry.streaming import StreamOptions
from tests.tables import at, write_rows


class LandingDirectory:
    """A streaming source directory that receives input files one at a time."""

    def __init__(self, base_dir: Path, table: str, **options) -> None:
        self.folder = base_dir / "landing"
        self.table = table
        self.finishing = StreamOptions(source=str(self.folder), **options)
        self.options = replace(self.finishing, mode="catch_up")
        self.file_numbers, self.ids = count(), count(1)

    def land(self, rows):
        write_rows(self.folder / f"{next(self.file_numbers)}.parquet", self.table, rows)

    def land_lines(self, *lines):
        self.land([(next(self.ids), at(second), text) for second, text in lines])

    def land_bursts(self, device, *seconds):
        self.land_lines(
            *((second, f"1 {device} -60") for second in seconds for _ in range(3))
        )

    def land_sightings(self, *seconds):
        self.land_lines(*((second, "((u'1', u'aa'), -60.0, 3)") for second in seconds))


@contextmanager
def crashing_at(output_name: str, after_commit: bool) -> Iterator[None]:
    """Inject a crash just before or after the first commit to ``output_name`` and assert that the block raises.

    The data is fully written at that point. Cleanup is skipped to simulate a killed process.
    """
    original_publish = Draft.publish

    def publish_with_crash(staged_write):
        is_target = f"/{output_name}/" in f"{staged_write.target.path}/"
        if after_commit or not is_target:
            original_publish(staged_write)
        if is_target:
            raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="staged crash"
    ):
        monkeypatch.setattr(Draft, "publish", publish_with_crash)
        monkeypatch.setattr(Draft, "__exit__", lambda *_: None)
        yield
