"""Convert chat logs to training text by replaying each conversation's events and rendering the messages as ChatML.

Events have a message key (``conv_id``, ``turn``, ``message_id``) that identifies and orders messages, a ``seq`` that
orders events within a message, and ``kind``, ``role`` and ``text``. A turn is rendered as ``<|im_start|>role``, a
newline, its text, ``<|im_end|>`` and a newline.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from tarry.llm.texts import rebatch_by_bytes, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Event kinds, grouped by their effect on a message. All other kinds are ignored.
REPLACE_EVENT_KINDS = ("message", "edit", "regenerate")
APPEND_EVENT_KIND = "delta"
DELETE_EVENT_KIND = "delete"

_BATCH_CHARS = 4 << 20
_OPENER = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")
_MESSAGE_KEY = ["conv_id", "turn", "message_id"]
_MESSAGE_KEY_FIELDS = [(name, pa.int64()) for name in _MESSAGE_KEY]
_MESSAGE_SCHEMA = pa.schema(
    [*_MESSAGE_KEY_FIELDS, ("role", pa.string()), ("text", pa.string())]
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_SCHEMA = pa.schema(
    [*_MESSAGE_KEY_FIELDS, ("text", pa.string()), ("loss_spans", _SPANS_TYPE)]
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash into each ``<|``, including already escaped occurrences."""
    return _OPENER.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED_OPENER.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a rendered conversation."""
    for turn in formatted.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(TURN_END).partition("\n")
        yield unquote(role), unescape(text)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in rebatch_by_bytes(batches):
        yield from chunk.to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 256 + len(row.get("text", ""))
        if size >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _partition_and_sort_events(events: DataFrame, turns_per_section: int) -> DataFrame:
    """Partition events by conversation and sort by message key and ``seq``. Split long conversations by turn range."""
    numeric_cols = [col(name).cast("long") for name in (*_MESSAGE_KEY, "seq")]
    typed = events.select(
        *numeric_cols, "kind", text_or_empty("role").alias("role"), text_or_empty()
    )
    valid_events = typed.where(
        col("kind").isin(*REPLACE_EVENT_KINDS, APPEND_EVENT_KIND, DELETE_EVENT_KIND)
    )
    valid_events = valid_events.withColumn(
        "section", floor(col("turn") / turns_per_section)
    )
    return valid_events.repartition("conv_id", "section").sortWithinPartitions(
        *map(asc_nulls_last, typed.columns)
    )


def _replay_events(events: Iterable[dict]) -> Iterator[dict]:
    for _, message_events in groupby(
        events, lambda event: [event[name] for name in _MESSAGE_KEY]
    ):
        role, fragments, is_deleted = "", [], False
        for event, _duplicates in groupby(message_events):
            role = event["role"] or role
            if event["kind"] == APPEND_EVENT_KIND:
                fragments.append(event["text"])
            else:
                fragments = [event["text"]]
                is_deleted = event["kind"] == DELETE_EVENT_KIND
        if not is_deleted:
            yield {**event, "role": role, "text": "".join(fragments)}


@dataclass
class _TurnBuffer:
    """Buffer of rendered turns and loss spans for one output row."""

    first: dict
    turns: list[str]
    spans: list[dict]
    size: int = 0

    def add(self, message: dict, include_in_loss: bool) -> None:
        header = f"{TURN_START}{quote(message['role'])}\n"
        body = escape(message["text"])
        if include_in_loss:
            self.spans.append(
                {
                    "start": self.size + len(header),
                    "end": self.size + len(header) + len(body),
                }
            )
        self.turns.append(header + body + TURN_END)
        self.size += len(self.turns[-1])

    def row(self) -> dict:
        return {**self.first, "text": "".join(self.turns), "loss_spans": self.spans}


def _render_messages(
    messages: Iterable[dict], loss_role: str, max_chars: int
) -> Iterator[dict]:
    for _, section in groupby(
        messages, lambda message: (message["conv_id"], message["section"])
    ):
        buffer = None
        for message in section:
            buffer = buffer or _TurnBuffer(message, [], [])
            buffer.add(message, message["role"] == loss_role)
            if buffer.size >= max_chars:
                yield buffer.row()
                buffer = None
        if buffer:
            yield buffer.row()


def reconstruct_messages(events: DataFrame, turns_per_section: int = 1024) -> DataFrame:
    """Replay events and return each message's ``conv_id``, ``turn``, ``message_id`` and final ``role`` and ``text``.

    ``message`` creates a message, ``edit`` and ``regenerate`` replace its text, ``delta`` appends to it, and
    ``delete`` removes it until a later event replaces it. Each message takes the latest non-empty role.

    Identical events are treated as redeliveries and deduplicated. Ties on ``seq`` are broken by kind, role and text.
    A null role or text is treated as empty. Null keys and ``seq`` values form their own group and sort last. Other
    columns are ignored.
    """
    ordered = _partition_and_sort_events(events, turns_per_section)
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(
            _replay_events(_iter_rows(batches)), _MESSAGE_SCHEMA
        ),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    turns_per_section: int = 1024,
    max_chars: int = 4 << 20,
) -> DataFrame:
    """Render each conversation as ``text``, with ``loss_spans`` covering the content of ``loss_role`` messages.

    Events are replayed as in :func:`reconstruct_messages`. Spans are zero-based, end-exclusive code point offsets.
    Each conversation produces one row unless it crosses a multiple of ``turns_per_section`` turns or exceeds
    ``max_chars``, in which case it is split into multiple rows at turn boundaries. ``turn`` and ``message_id`` come
    from each row's first message and define the row order.
    """

    def replay_and_render(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _render_messages(_replay_events(_iter_rows(batches)), loss_role, max_chars),
            _FORMATTED_SCHEMA,
        )

    return _partition_and_sort_events(events, turns_per_section).mapInArrow(
        replay_and_render, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def _digest_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, chunks in groupby(rows, lambda row: row["conv_id"]):
        turns_sha = sha256()
        loss_sha = sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for chunk in chunks:
            totals["formatted_chars"] += len(chunk["text"])
            for role, text in parse_turns(chunk["text"]):
                turns_sha.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            for span in chunk["loss_spans"]:
                text = unescape(chunk["text"][span["start"] : span["end"]])
                loss_sha.update(text.encode())
                totals["loss_chars"] += len(text)
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_sha.hexdigest(),
            "loss_sha256": loss_sha.hexdigest(),
            **totals,
        }


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and digests for each conversation using only its rendered text and loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Hashing is sequential, so a conversation's rows are streamed one at a time through one task.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        *map(asc_nulls_last, _MESSAGE_KEY)
    )
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(
            _digest_conversations(_iter_rows(batches)), _DIGEST_SCHEMA
        ),
        from_arrow_schema(_DIGEST_SCHEMA),
    )
