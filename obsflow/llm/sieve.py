"""A cheap prefilter that eliminates most unique keys in a corpus before exact duplicate detection.

Duplicates are rare, and exact matching is expensive per key. The prefilter shuffles only a fingerprint
and a location for each key. It retains every duplicate key, with a false positive rate of about one in
ten thousand. It can prove that a key is unique, but never that two keys are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obsflow.llm.arrays import (
    document_chunks,
    expand,
    duplicate_mask,
    mix64,
    run_starts,
    hash_to_bucket,
)
from obsflow.llm.parcels import pack_records, unpack_records
from obsflow.llm.tables import group_count

KEYS_PER_BUCKET = 600_000
_CHUNK_BYTES = 2**21
_POSTINGS_SCHEMA = "group BIGINT, ids ARRAY<BIGINT>, positions ARRAY<INT>"

KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def _partition_keys(
    ids: np.ndarray, keys: np.ndarray, counts: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a chunk's keys, emitting each distinct key to its bucket once.

    Keys duplicated within the chunk also have all their occurrences sent to a bucket salted by chunk.
    Even a hot key that makes up a third of the corpus adds only one record per chunk to its unsalted bucket.
    """
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_representative, is_duplicate = np.empty((2, len(keys)), bool)
    is_representative[order], is_duplicate[order] = run_starts(
        sorted_keys
    ), duplicate_mask(sorted_keys)
    selected = np.concatenate(
        [np.flatnonzero(is_representative), np.flatnonzero(is_duplicate)]
    )
    salt = mix64(ids[:1])
    shuffle_keys = np.concatenate(
        [keys[is_representative], mix64(keys[is_duplicate] + salt)]
    )
    doc_idx, positions = expand(counts)
    postings = {
        "ids": ids[doc_idx[selected]],
        "positions": positions[selected].astype(np.int32),
    }
    return pack_records(
        hash_to_bucket(shuffle_keys, num_buckets),
        **postings,
        fingerprints=shuffle_keys.astype(np.int32),
    )


def find_candidate_positions(
    texts: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return each ``doc_id`` with the sorted ``positions`` of its potentially duplicated keys.

    ``texts`` must have a unique ``doc_id`` and a ``text`` column. ``extract_keys`` maps a batch of texts to
    a flat array of 64-bit keys and the key count per text. ``expected_keys`` is only used to size the
    buckets. Documents with no candidate keys are omitted.
    """
    num_buckets = group_count(texts.sparkSession, expected_keys, KEYS_PER_BUCKET)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in document_chunks(batches, _CHUNK_BYTES):
            yield _partition_keys(
                batch["doc_id"].to_numpy(), *extract_keys(chunk), num_buckets
            )

    def filter_candidates(bucket: pa.Table) -> pa.Table:
        ids, positions, fingerprints = unpack_records(
            bucket, "ids", "positions", "fingerprints"
        )
        packed = np.sort(
            fingerprints.astype(np.uint64) << 32 | np.arange(len(ids), dtype=np.uint64)
        )
        dup_idx = np.sort(packed[duplicate_mask(packed >> 32)].astype(np.uint32))
        return pa.table(
            pack_records(
                hash_to_bucket(mix64(ids[dup_idx]), num_buckets),
                ids=ids[dup_idx],
                positions=positions[dup_idx],
            )
        )

    def collect_positions(bucket: pa.Table) -> pa.Table:
        ids, positions = unpack_records(bucket, "ids", "positions")
        distinct_ids, doc_idx = np.unique(ids, return_inverse=True)
        packed = np.sort(doc_idx << 32 | positions)
        packed = packed[run_starts(packed)]
        offsets = np.searchsorted(packed >> 32, np.arange(len(distinct_ids) + 1))
        position_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), packed.astype(np.int32)
        )
        return pa.table({"doc_id": distinct_ids, "positions": position_lists})

    # Bucket assignment depends on which texts share a chunk. Sort so that a retried task forms the same chunks.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id")
    postings = sorted_texts.mapInArrow(
        emit_postings, f"{_POSTINGS_SCHEMA}, fingerprints ARRAY<INT>"
    )
    candidates = postings.groupBy("group").applyInArrow(
        filter_candidates, _POSTINGS_SCHEMA
    )
    return candidates.groupBy("group").applyInArrow(
        collect_positions, "doc_id BIGINT, positions ARRAY<INT>"
    )
