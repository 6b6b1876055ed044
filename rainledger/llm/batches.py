"""Texts as NumPy arrays, for the steps that run in Python workers.

Spark's batches are cut again into chunks of half a megabyte of text, so a worker's memory depends
on the longest single text and not on the size of a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rainledger.llm.text import null_to_empty

CHUNK_BYTES = 1 << 19
# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE_MULTIPLIER = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def to_valid_utf8(text: Column | str) -> Column:
    """A text that Python can decode: null is empty, and broken UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def iter_chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut rows of the given sizes into runs that exceed ``limit`` by one row at most."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches, cut into chunks by the size of their column ``text``."""
    for batch in batches:
        yield from (
            batch[rows] for rows in iter_chunk_slices(byte_lengths(batch["text"]))
        )


def chunked_udf(
    step: Callable[..., pa.Array], result_type: str, limit: int = CHUNK_BYTES
):
    """A column function that gives ``step`` its arguments as Arrow arrays, a chunk at a time."""

    def run(*columns: pa.Array) -> pa.Array:
        texts = (
            column
            for column in columns
            if column.type in (pa.string(), pa.large_string())
        )
        pieces = iter_chunk_slices(sum(byte_lengths(column) for column in texts), limit)
        return pa.concat_arrays(
            [step(*(column[rows] for column in columns)) for rows in pieces]
        )

    run.__name__ = step.__name__.lstrip("_")
    return F.arrow_udf(run, result_type)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text in UTF-8."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start if laid end to end, and where the last one ends."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many ranges, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of one holder of each distinct value, and each element's number among those."""
    encoded = pa.array(values).dictionary_encode()
    numbers = encoded.indices.to_numpy().astype(np.int64)
    holders = np.empty(len(encoded.dictionary), np.int64)
    holders[numbers] = np.arange(len(values))
    return holders, numbers


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers under which every bit affects the others."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def code_points(text: str) -> np.ndarray:
    """A text as an array of numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def struct_array(**fields) -> pa.StructArray:
    """An array of structs from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(rows: np.ndarray, row_count: int, values: pa.Array) -> pa.ListArray:
    """One list per row, from values in row order and the row that each belongs to."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class Words:
    """The words of several texts, which are laid end to end between line breaks.

    ``letters`` has the lower-cased code points of ``text``, with zero outside words. The other
    arrays have an element per word, except ``origins``, which is where each text starts.
    """

    text: str
    letters: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], is_letter: Callable[[str], bool] = str.isalnum
    ) -> Words:
        """Find the runs of letters, and hash each regardless of case."""
        text = "\n".join(["", *texts, ""])
        codes = code_points(text).astype(np.int64)
        present = np.flatnonzero(np.bincount(codes))
        table = np.zeros(present[-1] + 1, np.uint32)
        table[present] = [ord(c.lower()[0]) * is_letter(c) for c in map(chr, present)]
        letters = table[codes]

        edges = np.flatnonzero(np.diff(letters != 0)) + 1
        starts, ends = edges[::2], edges[1::2]
        origins = (
            lengths_to_offsets(np.array([len(one) + 1 for one in texts], np.int64)) + 1
        )
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, origins))
        )

        sums = np.cumsum(np.cumprod(np.broadcast_to(MULTIPLIER, len(text))) * letters)
        shift_back = np.cumprod(np.broadcast_to(INVERSE_MULTIPLIER, len(text)))[
            starts - 1
        ]
        hashes = mix_hash64((sums[ends - 1] - sums[starts - 1]) * shift_back)
        return cls(text, letters, origins[:-1], starts, ends, rows, hashes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.rows, minlength=len(self.origins))

    def spelled(self, chosen: np.ndarray) -> list[str]:
        """Some of the words as lower-case strings."""
        spans = concat_ranges(
            self.starts[chosen], self.ends[chosen] - self.starts[chosen] + 1
        )
        return self.letters[spans].tobytes().decode("utf-32-le").split("\0")[:-1]

    def neighbours(self, chosen: np.ndarray, step: int | np.ndarray) -> np.ndarray:
        """The hash of the word ``step`` places after each chosen one; zero beyond its text."""
        others = np.clip(chosen + step, 0, len(self.rows) - 1)
        exists = (others == chosen + step) & (self.rows[others] == self.rows[chosen])
        return self.hashes[others] * exists
