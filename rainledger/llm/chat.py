"""Format conversations as training texts with a loss mask, and parse them back into turns.

Each turn has five segments: opening marker, role, separator, content and closing marker. Offsets
are computed from the segment lengths for the whole batch, then each segment type is bulk-copied
into one preallocated Arrow buffer. This avoids creating a Python string per turn or conversation.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainledger.llm import batches, frames
from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise

ESCAPE = "\\"
SEGMENTS_PER_TURN = 5
CONTENT_SEGMENT_INDEX = 3
FORMATTED_SCHEMA = (
    "n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and reserved control tokens, which are escaped in input to prevent injection.

    In roles and texts, backslashes are doubled and a backslash is inserted after the first
    character of each control token. That character must not appear later in any control token,
    otherwise a token could still form across two others.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(token) < 2 or ESCAPE in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        suffixes = "".join(token[1:] for token in self.controls)
        if any(token[0] in suffixes for token in self.controls):
            raise ValueError(
                "The first character of a control string must not occur inside one"
            )
        if sum(a.startswith(b) for a in self.controls for b in self.controls) > len(
            self.controls
        ):
            raise ValueError("No control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens: the turn markers followed by the reserved tokens."""
        return self.opening, self.separator, self.closing, *self.reserved


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    loss_on_closing: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``piece``, ``n_turns``, ``text`` and ``loss_spans``. Each row has
    at most ``turns_per_part`` turns, so very long conversations are distributed across tasks. A
    part covers a range of that many turn numbers, and is split into pieces only if duplicate or
    null turn numbers push it over the limit. Sort by ``part`` (nulls last) and ``piece`` to
    reconstruct a conversation. ``loss_spans`` holds the code point ranges, within the row's text,
    of content from ``loss_roles``, including the closing marker if ``loss_on_closing`` is set.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as repeated turns. Null ids form a single conversation.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turn = F.struct(
        "turn",
        batches.to_valid_utf8("role").alias("role"),
        batches.to_valid_utf8("text").alias("text"),
    )
    # A struct key makes equality null-safe for the id and part.
    key = F.struct("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part"))
    keyed_turns = turns.select(key.alias("key"), turn.alias("turn"))
    parts = _gather(keyed_turns, turns_per_part).select("key.*", "piece", "turns")
    loss_role_array = pa.array(sorted(loss_roles), pa.string())
    loss_end_segment = (
        SEGMENTS_PER_TURN if loss_on_closing else CONTENT_SEGMENT_INDEX + 1
    )

    def format_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            sizes = batches.byte_lengths(batch["turns"].flatten().field("text"))
            for rows in batches.iter_chunk_slices(
                np.diff(batches.lengths_to_offsets(sizes)[_turn_offsets(batch)])
            ):
                yield _format_batch(
                    batch[rows], template, loss_role_array, loss_end_segment
                )

    key_fields = parts.drop("turns").schema.fields
    return parts.mapInArrow(
        format_partition,
        StructType(key_fields + StructType.fromDDL(FORMATTED_SCHEMA).fields),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

    def split_literal(text: Column, delimiter: str) -> Column:
        return F.split(text, rf"\Q{delimiter}\E")

    def parse_turn(turn: Column) -> Column:
        fields = split_literal(
            F.substr(turn, F.lit(len(template.opening) + 1)), template.separator
        )
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.array_remove(split_literal(formatted, template.closing), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text of all loss spans without a separator and unescape it."""

    def extract_span(span: Column) -> Column:
        return F.substr(formatted, span["start"] + 1, span["end"] - span["start"])

    return unescape(F.array_join(F.transform(loss_spans, extract_span), ""))


def unescape(escaped: Column) -> Column:
    """Undo the escaping of a role or text."""
    return F.regexp_replace(escaped, r"(?s)\\(.)", "$1")


def _gather(keyed_turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect the sorted ``turns`` for each ``key`` into numbered pieces of up to ``max_turns``."""

    def collect_single_piece(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("key").agg(
            F.sort_array(F.collect_list("turn")).alias("turns")
        )
        return grouped.withColumn("piece", F.lit(0).cast("long"))

    skewed_keys = materialise(
        keyed_turns.groupBy("key").count().filter(F.col("count") > max_turns)
    )
    if skewed_keys.isEmpty():
        return collect_single_piece(keyed_turns)
    unskewed_turns = lookup_join(keyed_turns, skewed_keys, "key", "left_anti")
    return collect_single_piece(unskewed_turns).unionByName(
        _split_skewed_keys(keyed_turns, skewed_keys, max_turns)
    )


def _split_skewed_keys(
    keyed_turns: DataFrame, skewed_keys: DataFrame, max_turns: int
) -> DataFrame:
    """Rank each skewed key's turns across tasks and split them into pieces of up to ``max_turns``.

    Duplicate turns are shuffled as one row with a count and expanded after assignment to pieces.
    """
    key_offsets = frames.with_running_total(skewed_keys, F.col("key"), F.col("count"))
    key_offsets = materialise(
        key_offsets.select("key", F.col("offset").alias("origin"))
    )
    turn_counts = (
        lookup_join(keyed_turns, key_offsets, "key")
        .groupBy("key", "origin", "turn")
        .count()
    )
    ranked = frames.with_running_total(
        turn_counts, F.struct("key", "turn"), F.col("count")
    )

    start = F.col("offset") - F.col("origin")
    end = start + F.col("count")
    piece_start = F.col("piece") * max_turns
    piece_ids = F.sequence(F.floor(start / max_turns), F.floor((end - 1) / max_turns))
    repeat_count = (
        F.least(end, piece_start + max_turns) - F.greatest(start, piece_start)
    ).cast("int")
    runs = F.sort_array(F.collect_list(F.struct("turn", repeat_count.alias("copies"))))
    turns = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["turn"], run["copies"]))
    )
    exploded = ranked.withColumn("piece", F.explode(piece_ids))
    return exploded.groupBy("key", "piece").agg(turns.alias("turns"))


def _escape(texts: pa.Array, template: ChatTemplate) -> pa.Array:
    texts = pc.replace_substring(texts.cast(pa.large_string()), ESCAPE, 2 * ESCAPE)
    for token in template.controls:
        texts = pc.replace_substring(texts, token, token[0] + ESCAPE + token[1:])
    return texts


def _turn_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return batches.lengths_to_offsets(pc.list_value_length(batch["turns"]).to_numpy())


def _format_batch(
    batch: pa.RecordBatch,
    template: ChatTemplate,
    loss_roles: pa.Array,
    loss_end_segment: int,
) -> pa.RecordBatch:
    turns = batch["turns"].flatten()
    turn_offsets = _turn_offsets(batch)
    opening, separator, closing = (
        pa.repeat(pa.scalar(token, pa.large_string()), len(turns))
        for token in template.controls[:3]
    )
    role, content = (_escape(turns.field(name), template) for name in ("role", "text"))
    segments = [opening, role, separator, content, closing]

    # Both arrays have shape (turns, segments), so flattening them gives the output order.
    byte_lengths = np.column_stack(
        [batches.byte_lengths(segment) for segment in segments]
    )
    char_lengths = np.column_stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments]
    )
    byte_offsets = batches.lengths_to_offsets(byte_lengths.ravel())
    char_offsets = batches.lengths_to_offsets(char_lengths.ravel())

    buffer = pa.allocate_buffer(byte_offsets[-1])
    output_bytes = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output_bytes[
            batches.concat_ranges(
                byte_offsets[i:-1:SEGMENTS_PER_TURN], byte_lengths[:, i]
            )
        ] = _concatenated_bytes(segment)
    row_byte_offsets = pa.py_buffer(byte_offsets[turn_offsets * SEGMENTS_PER_TURN])
    text = pa.LargeStringArray.from_buffers(len(batch), row_byte_offsets, buffer)

    loss_turn_indices = np.flatnonzero(pc.is_in(turns.field("role"), loss_roles))
    row_indices = np.searchsorted(turn_offsets, loss_turn_indices, side="right") - 1
    row_starts = char_offsets[turn_offsets[row_indices] * SEGMENTS_PER_TURN]
    spans = batches.struct_array(
        start=char_offsets[
            loss_turn_indices * SEGMENTS_PER_TURN + CONTENT_SEGMENT_INDEX
        ]
        - row_starts,
        end=char_offsets[loss_turn_indices * SEGMENTS_PER_TURN + loss_end_segment]
        - row_starts,
    )
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "piece": batch["piece"],
            "n_turns": np.diff(turn_offsets),
            "text": text.cast(turns.field("text").type),
            "loss_spans": batches.list_array(row_indices, len(batch), spans),
        }
    )


def _concatenated_bytes(texts: pa.LargeStringArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[[texts.offset, texts.offset + len(texts)]]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[1]]
