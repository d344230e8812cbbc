"""NumPy building blocks that tasks use to work on many texts at once."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes evenly to ``0 .. buckets - 1`` by their upper half."""
    return ((hashes >> 32) * np.asarray(buckets, np.uint64) >> 32).view(np.int64)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive symbols, in about log2(width) steps."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        symbols = mix64(symbols[:-step] * _GOLDEN + symbols[step:])
        covered += step
    return symbols


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where lists of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths laid end to end: the list of each item, and its position there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def duplicate_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value of a sorted array occurs in it more than once."""
    starts = run_starts(ordered)
    return ~(starts & np.roll(starts, -1))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets as binary values, without copying them."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[tuple[slice, list[bytes]]]:
    """Cut a column into runs of whole texts of about ``max_bytes``: their rows, and their bytes (null: empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    weights = np.maximum(pc.binary_length(texts).to_numpy(), max_bytes // max_rows)
    firsts = np.flatnonzero(run_starts(np.cumsum(weights) // max_bytes))
    for first, end in itertools.pairwise([*firsts.tolist(), len(texts)]):
        yield slice(first, end), texts[first:end].to_pylist()


def document_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 4096
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """``text_chunks`` over the column ``text`` of all batches of a task."""
    for batch in batches:
        for rows, texts in text_chunks(batch["text"], max_bytes, max_rows):
            yield batch[rows], texts


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """The batches of a task, cut to at most ``max_rows`` rows each."""
    for batch in batches:
        for first in range(0, len(batch), max_rows):
            yield batch.slice(first, max_rows)


def concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each behind a space, and the offsets of those spaces. Spaces pad the end."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 7]), np.uint8)
    return data, counts_to_offsets([len(text) + 1 for text in texts])


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts: ``data[starts[i]:ends[i]]``, of which text ``t`` has ``first[t]:first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Split at ASCII white space: the space, and tab to carriage return."""
        data, borders = concat_texts(texts)
        return cls.marked(
            data,
            borders,
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))),
        )

    @classmethod
    def marked(
        cls, data: np.ndarray, borders: np.ndarray, in_word: np.ndarray
    ) -> TokenizedTexts:
        """The runs of marked bytes in the result of ``join_texts``."""
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, borders))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The bytes at each position as an integer: so many of them, or eight."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return eights[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        lengths = self.ends - self.starts
        sums = mix64(self.read(self.starts, lengths))
        long = np.flatnonzero(lengths > 8)
        owner, step = expand((lengths[long] - 1) // 8)
        word, skipped = long[owner], 8 * (step + 1)
        further = self.read(self.starts[word] + skipped, lengths[word] - skipped)
        np.add.at(sums, word, mix64(mix64(further) + skipped.view(np.uint64)))
        return mix64(sums + lengths.view(np.uint64))
