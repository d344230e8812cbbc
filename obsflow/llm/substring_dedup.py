"""Substring deduplication with prefix-partitioned suffix trees (based on Mansour et al., ERA, 2011).

Each symbol is a word. Two positions share a passage of ``min_words`` words if and only if their suffixes
are under the same internal node at that depth, so the tree is only built to that depth.

1. Prune suffixes that the prefilter proves to be leaves above that depth. Deduplicate the remaining
   text spans, then prune any suffixes that become unique as a result.
2. Sum suffix sizes by their first 1, 2, 4, ... words. Assign each suffix to the group of its shortest
   prefix that is rare enough for the group to fit in memory. A group holds complete subtrees.
3. Build each group's subtrees top-down, comparing actual words rather than hashes. Under each
   maximum-depth node, the earliest leaf is the source and all other leaves are repeats of it.
4. Merge repeats into maximal repeats where both they and their sources start at consecutive words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    zeroifnull,
)

from obsflow.llm import parcels
from obsflow.llm.arrays import (
    TokenizedTexts,
    binary_array,
    document_chunks,
    expand,
    duplicate_mask,
    counts_to_offsets,
    rolling_hashes,
    run_starts,
    hash_to_bucket,
)
from obsflow.llm.sieve import find_candidate_positions
from obsflow.llm.tables import (
    Store,
    group_count,
    prepare_texts,
    scratch_tables,
    materialize_table,
)
from obsflow.operators.skew import salted_join

GROUP_BYTES = 20 * 2**20
# Caps the broadcast prefix bitmap (one bit per bucket and prefix length) at 32 MB per prefix length.
MAX_BUCKETS = 2**28

_BYTES_PER_WORD, _BYTES_PER_SYMBOL = 6, 4
# Shorter n-grams match common phrases too often to prune effectively.
_MIN_KEY_WORDS = 8
_CHUNK_BYTES = 2**20
_SPAN_SCHEMA = "doc_id BIGINT, start INT, length INT, text BINARY"
_REPEAT_SCHEMA = (
    "doc_id BIGINT, start INT, length INT, source_id BIGINT, source_start INT"
)


def _long_suffixes(words: TokenizedTexts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each suffix with at least ``depth`` words."""
    text_idx, position = expand(np.maximum(words.counts - depth + 1, 0))
    return text_idx, words.first[text_idx] + position


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values, in about log2(width) passes."""
    indices, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = indices[:-step], indices[step:]
        indices = np.where(values[right] < values[left], right, left)
        covered += step
    return indices


def minimizer_keys(
    words: TokenizedTexts, depth: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimizer keys, the key count per text, and the key index of each suffix of at least ``depth`` words.

    A suffix's key is the smallest n-gram hash within its first ``depth`` words (winnowing; Schleimer
    et al., 2003). Adjacent suffixes usually select the same n-gram, which is emitted only once. Matching
    suffixes select equal n-grams at different positions, so their key always appears at least twice.
    """
    text_idx, suffixes = _long_suffixes(words, depth)
    hashes = rolling_hashes(words.hashes(), ngram_size)
    min_idx = _sliding_argmin(hashes, depth - ngram_size + 1)[suffixes]
    is_new = run_starts(min_idx)
    return (
        hashes[min_idx[is_new]],
        np.bincount(text_idx[is_new], minlength=len(words.counts)),
        np.cumsum(is_new) - 1,
    )


def _build_spans(
    batch: pa.RecordBatch, words: TokenizedTexts, depth: int, kept: np.ndarray
) -> pa.RecordBatch:
    """Build one span for each run of consecutive suffixes selected by the ``kept`` mask."""
    text_idx, suffixes = (column[kept] for column in _long_suffixes(words, depth))
    is_start = run_starts(text_idx, suffixes - np.arange(len(suffixes)))
    text_idx = text_idx[is_start]
    first = suffixes[is_start]
    end = suffixes[np.roll(is_start, -1)] + depth
    raw_texts = (
        words.data[begin:stop].tobytes()
        for begin, stop in zip(words.starts[first], words.ends[end - 1])
    )
    location = {
        "doc_id": batch["doc_id"].to_numpy()[text_idx],
        "start": batch["start"].to_numpy()[text_idx]
        + (first - words.first[text_idx]).astype(np.int32),
        "length": (end - first).astype(np.int32),
    }
    return pa.record_batch(
        location
        | {
            "text": pa.array(
                [b" ".join(text.split()) + b" " for text in raw_texts], pa.binary()
            )
        }
    )


def _prune_spans(spans: DataFrame, depth: int, ngram_size: int) -> DataFrame:
    """Return the subspans that may contain a repeat of ``depth`` words, with one space after each word of ``text``.

    ``spans`` must have a unique ``number`` column. An ``ngram_size`` below ``depth`` shuffles fewer keys,
    but also retains suffixes that share only that n-gram.
    """

    def extract_keys(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return minimizer_keys(TokenizedTexts.split(chunk), depth, ngram_size)[:2]

    def extract_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunk in document_chunks(batches, _CHUNK_BYTES):
            words = TokenizedTexts.split(chunk)
            positions = batch["positions"]
            _, counts, key_idx = minimizer_keys(words, depth, ngram_size)
            candidate_idx = (
                np.repeat(counts_to_offsets(counts)[:-1], positions.value_lengths())
                + positions.flatten().to_numpy()
            )
            yield _build_spans(
                batch, words, depth, kept=np.isin(key_idx, candidate_idx)
            )

    total_bytes = spans.agg(F.sum(octet_length("text"))).first()[0] or 0
    suffixes_per_key = (depth - ngram_size + 2) / 2
    texts = spans.select(col("number").alias("doc_id"), "text")
    candidates = find_candidate_positions(
        texts, extract_keys, int(total_bytes / _BYTES_PER_WORD / suffixes_per_key)
    )
    # Avoid a broadcast join: one task would run both the prefilter's last step and this one, using two Python workers.
    joined = spans.hint("merge").join(
        candidates.withColumnRenamed("doc_id", "number"), "number"
    )
    return joined.mapInArrow(extract_candidate_spans, _SPAN_SCHEMA)


def _with_unique_number(spans: DataFrame) -> DataFrame:
    """Add a unique ``number`` column. The result must be materialized so that all consumers see the same values."""
    return spans.withColumn("number", monotonically_increasing_id())


def _deduplicate_spans(
    spans: DataFrame, materialize: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct span with a unique ``number``, and the rest as repeats of it."""
    spans = materialize(spans.withColumn("digest", unhex(sha2("text", 256))))
    earliest = F.min(struct("doc_id", "start", "length", "text")).alias("earliest")
    originals = materialize(
        _with_unique_number(
            spans.groupBy("digest").agg(earliest).select("digest", "earliest.*")
        )
    )
    sources = originals.select(
        "digest", col("doc_id").alias("source_id"), col("start").alias("source_start")
    )
    repeats = salted_join(
        spans.drop("text"), sources, ["digest"], ["doc_id", "start"]
    ).filter(
        (col("doc_id") != col("source_id")) | (col("start") != col("source_start"))
    )
    return originals.drop("digest"), materialize(repeats.drop("digest"))


def _prune_and_deduplicate(
    texts: DataFrame, depth: int, materialize: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the spans to build suffix trees from, and the repeats found among identical spans.

    Short keys prune most of the corpus cheaply. Full-length keys then trim the rest to repeat boundaries,
    so a passage yields the same span regardless of context. A span that matched only its exact duplicates
    is unique after deduplication, and prefiltering it again is far cheaper than shuffling its suffixes.
    """
    ngram_size = depth // 2 if depth // 2 >= _MIN_KEY_WORDS else depth
    spans = texts.withColumns({"number": col("doc_id"), "start": lit(0)})
    if ngram_size < depth:
        spans = materialize(_with_unique_number(_prune_spans(spans, depth, ngram_size)))
    originals, repeats = _deduplicate_spans(
        _prune_spans(spans, depth, depth), materialize
    )
    return materialize(_prune_spans(originals, depth, ngram_size)), repeats


def _prefix_lengths(depth: int) -> list[int]:
    return [
        *itertools.takewhile(
            lambda length: length < depth, (2**power for power in itertools.count())
        ),
        depth,
    ]


def _prefix_groups(
    words: TokenizedTexts, suffixes: np.ndarray, depth: int, num_buckets: int
) -> np.ndarray:
    """Return a matrix of group ids with one row per prefix length and one column per suffix."""
    symbols = words.hashes()
    levels = enumerate(_prefix_lengths(depth))
    return np.stack(
        [
            level * num_buckets
            + hash_to_bucket(rolling_hashes(symbols, size)[suffixes], num_buckets)
            for level, size in levels
        ]
    )


@dataclass(frozen=True)
class PrefixPartitioner:
    """Assigns suffixes to groups, ``buckets`` per prefix length. The ``crowded`` bitmap flags oversized groups."""

    depth: int
    buckets: int
    crowded: Broadcast[np.ndarray]

    def groups(self, words: TokenizedTexts, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's shortest-prefix group that is not oversized, or -1 if all its groups are."""
        candidates = _prefix_groups(words, suffixes, self.depth, self.buckets)
        fits = (self.crowded.value[candidates // 64] >> candidates % 64) & 1 == 0
        return np.where(
            fits.any(axis=0),
            candidates[fits.argmax(axis=0), np.arange(len(suffixes))],
            -1,
        )

    @property
    def places_all(self) -> bool:
        """True only if ``groups`` never returns -1."""
        word_idx, bit = divmod(
            (len(_prefix_lengths(self.depth)) - 1) * self.buckets, 64
        )
        return not (
            self.crowded.value[word_idx] >> bit
            or self.crowded.value[word_idx + 1 :].any()
        )


def build_prefix_partitioner(
    spans: DataFrame, depth: int, group_bytes: int
) -> PrefixPartitioner:
    """Sum suffix sizes at each prefix length to build a partitioner that limits every group to ``group_bytes``."""
    path_bytes = depth * (F.length("text") / col("length") + _BYTES_PER_SYMBOL)
    total_bytes = (
        spans.agg(F.sum(ceil(path_bytes) * (col("length") - depth + 1))).first()[0] or 0
    )
    num_buckets = min(
        group_count(spans.sparkSession, 2 * total_bytes, group_bytes), MAX_BUCKETS
    )

    def compute_group_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk in document_chunks(batches, _CHUNK_BYTES):
            words = TokenizedTexts.split(chunk)
            _, suffixes = _long_suffixes(words, depth)
            suffix_bytes = (
                words.ends[suffixes + depth - 1]
                - words.starts[suffixes]
                + depth * _BYTES_PER_SYMBOL
            )
            groups, group_idx = np.unique(
                _prefix_groups(words, suffixes, depth, num_buckets), return_inverse=True
            )
            sizes = np.bincount(
                group_idx.ravel(), np.tile(suffix_bytes, len(group_idx))
            ).astype(np.int64)
            yield parcels.pack_records(
                groups // 64, bits=(groups % 64).astype(np.int8), sizes=sizes
            )

    def flag_oversized_groups(table: pa.Table) -> pa.Table:
        bits, sizes = parcels.unpack_records(table, "bits", "sizes")
        bitmask = np.packbits(
            np.bincount(bits, sizes, 64) > group_bytes, bitorder="little"
        ).view("<i8")
        return pa.table({"word": table["group"][:1], "marks": bitmask})

    group_sizes = spans.select("text").mapInArrow(
        compute_group_sizes, "group BIGINT, bits ARRAY<TINYINT>, sizes ARRAY<BIGINT>"
    )
    bitmasks = group_sizes.groupBy("group").applyInArrow(
        flag_oversized_groups, "word BIGINT, marks BIGINT"
    )
    bitmasks = bitmasks.filter(col("marks") != 0).toArrow()
    oversized_bitmap = np.zeros(
        len(_prefix_lengths(depth)) * num_buckets // 64 + 1, np.int64
    )
    oversized_bitmap[bitmasks["word"].to_numpy()] = bitmasks["marks"].to_numpy()
    return PrefixPartitioner(
        depth, num_buckets, spans.sparkSession.sparkContext.broadcast(oversized_bitmap)
    )


def find_deepest_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of the rows of ``paths``. Return the row indices under maximum-depth internal nodes, and their node ids.

    Each level splits every node by the next symbol. A branch with a single suffix becomes a leaf and is
    not expanded further. Row order is preserved within each node.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for symbols in np.ascontiguousarray(paths.T):
        branches = nodes << 32 | symbols[leaves]
        order = np.argsort(branches, kind="stable")
        branches = branches[order]
        is_internal = duplicate_mask(branches)
        leaves = leaves[order][is_internal]
        nodes = np.cumsum(run_starts(branches))[is_internal]
    return leaves, nodes


def _extract_suffixes(
    spans: pa.RecordBatch,
    texts: list[bytes],
    partitioner: PrefixPartitioner,
    placed: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, document id, start and leading words of suffixes with a group if ``placed``, else without one."""
    words = TokenizedTexts.split(texts)
    text_idx, suffixes = _long_suffixes(words, partitioner.depth)
    groups = partitioner.groups(words, suffixes)
    selected = (groups >= 0) == placed
    groups, text_idx, suffixes = (
        groups[selected],
        text_idx[selected],
        suffixes[selected],
    )
    starts = spans["start"].to_numpy()[text_idx] + (
        suffixes - words.first[text_idx]
    ).astype(np.int32)
    data = words.data.tobytes()
    ends = words.ends[suffixes + partitioner.depth - 1] + 1
    paths = np.array(
        [
            data[begin:end]
            for begin, end in zip(words.starts[suffixes].tolist(), ends.tolist())
        ],
        object,
    )
    return groups, spans["doc_id"].to_numpy()[text_idx], starts, paths


def _repeats_in_subtrees(spans: DataFrame, partitioner: PrefixPartitioner) -> DataFrame:
    depth = partitioner.depth

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunk in document_chunks(batches, _CHUNK_BYTES):
            groups, ids, starts, paths = _extract_suffixes(
                batch, chunk, partitioner, placed=True
            )
            yield parcels.pack_records(
                groups, ids=ids, starts=starts, paths=pa.array(paths, pa.binary())
            )

    def find_group_repeats(group: pa.Table) -> pa.Table:
        ids, starts, paths = parcels.unpack_records(group, "ids", "starts", "paths")
        data = np.frombuffer(b"".join(paths), np.uint8)
        words = binary_array(
            data, np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
        )
        symbols = words.dictionary_encode().indices.to_numpy().reshape(-1, depth)
        order = np.lexsort((starts, ids))
        leaves, nodes = find_deepest_nodes(symbols[order])
        leaves = order[leaves]
        is_original = run_starts(nodes)
        repeat = leaves[~is_original]
        source = leaves[is_original][np.cumsum(is_original) - 1][~is_original]
        location = {
            "doc_id": ids[repeat],
            "start": starts[repeat],
            "length": np.full(len(repeat), depth, np.int32),
        }
        return pa.table(
            location | {"source_id": ids[source], "source_start": starts[source]}
        )

    suffixes = spans.mapInArrow(
        partition_suffixes,
        "group BIGINT, ids ARRAY<BIGINT>, starts ARRAY<INT>, paths ARRAY<BINARY>",
    )
    return suffixes.groupBy("group").applyInArrow(find_group_repeats, _REPEAT_SCHEMA)


def _skewed_suffixes(spans: DataFrame, partitioner: PrefixPartitioner) -> DataFrame:
    """Return the suffixes whose groups are all oversized, each as a span of its leading words.

    Each such subtree is a single path to one maximum-depth node, so an aggregation can find its earliest leaf.
    """

    def extract_skewed_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunk in document_chunks(batches, _CHUNK_BYTES):
            _, ids, starts, paths = _extract_suffixes(
                batch, chunk, partitioner, placed=False
            )
            location = {
                "doc_id": ids,
                "start": starts,
                "length": np.full(len(ids), partitioner.depth, np.int32),
            }
            yield pa.record_batch(location | {"text": pa.array(paths, pa.binary())})

    return spans.mapInArrow(extract_skewed_spans, _SPAN_SCHEMA)


def _merge_consecutive_repeats(repeats: DataFrame, depth: int) -> DataFrame:
    """Merge repeats whose suffixes are consecutive in both the document and the source."""
    repeats = repeats.withColumn("shift", col("source_start") - col("start"))
    alignment_cols = ["doc_id", "source_id", "shift"]
    window = (
        Window.partitionBy(*alignment_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffixes_before = zeroifnull(F.sum(col("length") - depth + 1).over(window))
    return (
        repeats.withColumn("chain", col("start") - suffixes_before)
        .groupBy(*alignment_cols, "chain")
        .agg(
            F.min("start").alias("first"),
            F.max(col("start") + col("length")).alias("end"),
        )
        .select(
            "doc_id",
            col("first").alias("start"),
            (col("end") - col("first")).alias("length"),
            "source_id",
            (col("first") + col("shift")).alias("source_start"),
        )
    )


def _find_repeats(texts: DataFrame, depth: int, group_bytes: int) -> DataFrame:
    if depth < 1 or group_bytes < 1:
        raise ValueError("min_words and group_bytes must be positive")
    with scratch_tables(texts.sparkSession, "suffix-trees") as materialize:
        spans, repeats = _prune_and_deduplicate(texts, depth, materialize)
        partitioner = build_prefix_partitioner(spans, depth, group_bytes)
        repeats = repeats.unionByName(_repeats_in_subtrees(spans, partitioner))
        if not partitioner.places_all:
            repeats = repeats.unionByName(
                _deduplicate_spans(_skewed_suffixes(spans, partitioner), materialize)[1]
            )
        return materialize_table(_merge_consecutive_repeats(repeats, depth), "repeats")


def maximal_repeats(
    docs: DataFrame,
    min_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Find every passage of at least ``min_words`` words that also occurs earlier, along with its first occurrence.

    Returns ``doc_id``, ``start``, ``length``, ``source_id`` and ``source_start``, with lengths and zero-based
    offsets in words. Occurrences are ordered by document id, then by offset. A repeat extends as long as
    the same source is the earliest, so repeats within a document may overlap. ``group_bytes`` limits the
    suffix data that a task holds at once. Nulls and duplicate ids are handled as in ``remove_repeats``.
    """
    return _find_repeats(prepare_texts(docs, id_col, text_col), min_words, group_bytes)


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove all ``maximal_repeats`` and return ``doc_id``, ``n_words``, ``n_removed`` and ``text``.

    Words are split on ASCII whitespace and compared without normalization. ``text`` joins the remaining
    words with single spaces. Repeats are detected on the input only, not again after removal. Null and
    empty texts have no words, and long texts are not truncated. Rows with a null id are dropped. Rows
    sharing an id are deduplicated first, so they are not repeats of each other. Empty input gives an empty result.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in document_chunks(batches, _CHUNK_BYTES):
            word_counts = []
            removed_counts = []
            cleaned_texts = []
            for text, spans in zip(chunk, batch["spans"].to_pylist()):
                words, kept_words, cursor = text.split(), [], 0
                for span in spans or ():
                    kept_words += words[cursor : span["start"]]
                    cursor = max(cursor, span["start"] + span["length"])
                kept_words += words[cursor:]
                word_counts.append(len(words))
                removed_counts.append(len(words) - len(kept_words))
                cleaned_texts.append(b" ".join(kept_words))
            text_array = pa.array(cleaned_texts, pa.binary()).view(pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": word_counts,
                    "n_removed": removed_counts,
                    "text": text_array,
                }
            )

    texts = prepare_texts(docs, id_col, text_col)
    sorted_spans = sort_array(collect_list(struct("start", "length")))
    spans = (
        _find_repeats(texts, min_words, group_bytes)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"
    return texts.join(spans, "doc_id", "left").mapInArrow(remove_spans, schema)
