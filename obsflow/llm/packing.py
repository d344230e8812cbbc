"""Packing of documents into training sequences by cutting-stock column generation.

Documents are tokenized and split into pieces no longer than one sequence. ``cutting_stock`` plans which
lengths share a sequence using only the length histogram, whose size is bounded by the sequence capacity.
The pieces of each length are then ranked and assigned to slots by rank.

Pieces that fit no good pattern are concatenated and split at sequence boundaries. This keeps unnecessary
document splits rare, and only the last sequence can exceed ``max_padding``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from obsflow.llm.arrays import (
    binary_array,
    document_chunks,
    expand,
    counts_to_offsets,
    split_batches,
)
from obsflow.llm.cutting_stock import Pattern, solve_cutting_stock
from obsflow.llm.tables import materialize_table
from obsflow.llm.tokens import Vocabulary

PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"

_CHUNK_BYTES = 2**21
_PIECES_PER_STEP = 1024
_SLOT_COLUMNS = ("length", "first_rank", "end_rank", "first_position", "side_by_side")


def _tokenize_and_split(
    texts: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int, id_type: str
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, eos = None, np.array([eos_id], np.uint32)
        for rows, chunk in document_chunks(batches, _CHUNK_BYTES):
            encode = encode or vocabulary.encoder()
            documents = [
                np.concatenate([encode(text.decode(errors="replace")), eos])
                for text in chunk
            ]
            doc_tokens = np.array([len(document) for document in documents])
            doc_idx, piece_idx = expand(-(-doc_tokens // capacity))
            lengths = np.minimum(doc_tokens[doc_idx] - piece_idx * capacity, capacity)
            ids = binary_array(
                np.concatenate(documents).astype(id_type), counts_to_offsets(lengths)
            ).cast(pa.binary())
            columns = {
                "start": piece_idx * capacity,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": ids,
            }
            yield pa.record_batch({"doc_id": rows["doc_id"].take(doc_idx)} | columns)

    return texts.mapInArrow(
        tokenize,
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def _build_slot_ranges(
    plan: Mapping[Pattern, int], histogram: Mapping[int, int], capacity: int
) -> pa.Table:
    """Map the rank ranges of each piece length to slots. Positions are global token offsets across all sequences."""
    ranges, assigned, position = [], Counter(), 0
    for pattern, repeats in plan.items():
        offset = 0
        for length, count in Counter(pattern).items():
            ranges.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + repeats * count,
                    position + offset,
                    count,
                )
            )
            assigned[length] += repeats * count
            offset += length * count
        position += repeats * capacity
    for length, count in sorted((Counter(histogram) - assigned).items()):
        ranges.append((length, assigned[length], histogram[length], position, count))
        position += length * count
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(ranges, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _rank_by_length(pieces: DataFrame, max_group_size: int, seed: int) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, determined only by piece content and the seed.

    Lengths can be heavily skewed, so pieces are ranked within hash buckets and offset by cumulative bucket counts.
    """
    hashed = pieces.withColumn(
        "draw", xxhash64("doc_id", "start", "doc_tokens", lit(seed))
    )
    sliced = hashed.withColumn(
        "slice", pmod("draw", lit(math.isqrt(max_group_size) + 1))
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    slices = (
        sliced.groupBy("length", "slice")
        .count()
        .select("length", "slice", slice_offset.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw", "doc_id", "start", "ids")
    )
    return sliced.join(slices, ["length", "slice"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _split_at_sequence_ends(
    pieces: DataFrame, capacity: int, id_type: str
) -> DataFrame:
    def split_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, _PIECES_PER_STEP):
            position = rows["position"].to_numpy()
            length = rows["length"].to_numpy()
            head_length = np.minimum(length, capacity - position % capacity)
            piece_idx, is_tail = expand(1 + (head_length < length))
            split_offset = is_tail * head_length[piece_idx]
            lengths = (
                np.where(is_tail, length[piece_idx], head_length[piece_idx])
                - split_offset
            )
            ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), id_type).astype(
                "<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(piece_idx),
                    "start": rows["start"].to_numpy()[piece_idx] + split_offset,
                    "length": lengths,
                    "doc_tokens": rows["doc_tokens"].take(piece_idx),
                    "sequence_id": (position[piece_idx] + split_offset) // capacity,
                    "offset": (position[piece_idx] + split_offset) % capacity,
                    "ids": binary_array(ids, counts_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    return pieces.mapInArrow(split_pieces, f"{PIECE_SCHEMA}, ids BINARY")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.02,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all tokens into sequences. Returns one ``PIECE_SCHEMA`` row per piece, plus ``ids`` as little-endian uint32.

    Each document is tokenized in full and terminated with ``eos_id``; a null or empty text yields only that
    id. ``start`` is the piece's token offset in its document, and ``offset`` is its offset in the sequence.
    Sequences are numbered from 0 and grouped by pattern, so shuffle them for training.

    Every row is packed, including rows with a null id and the duplicates that a multi-epoch mix requires.
    The result does not depend on row order or partitioning. Empty input returns an empty result.
    """
    if capacity < 1 or not 0 < max_padding < 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    vocabulary = Vocabulary.from_file(tokenizer_file)
    id_type = "<u2" if max(vocabulary.largest_id, eos_id) < 2**16 else "<u4"
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        col(text_col).cast("string").alias("text"),
    )
    pieces = materialize_table(
        _tokenize_and_split(texts, vocabulary, eos_id, capacity, id_type), "pieces"
    )

    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _build_slot_ranges(
        solve_cutting_stock(histogram, capacity, max_padding), histogram, capacity
    )
    # A plan has at most one pattern per length, so the capacity alone bounds the broadcast size.
    slots = broadcast(docs.sparkSession.createDataFrame(slots))
    ranked = _rank_by_length(pieces, max(histogram.values(), default=0), seed)
    assigned = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    slot_idx = col("rank") - col("first_rank")
    sequence_idx = call_function("div", slot_idx, col("side_by_side"))
    piece_idx = slot_idx % col("side_by_side")
    position = (
        col("first_position") + sequence_idx * capacity + piece_idx * col("length")
    )
    return _split_at_sequence_ends(
        assigned.select(*pieces.columns, position.alias("position")), capacity, id_type
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, padded ``ids``, and ``lengths`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, lit(4 * capacity), lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )
