"""Exact Jaccard similarity self-join of documents on their word shingles, using PartEnum signatures.

Documents that share a signature are candidate pairs, which are verified against their full shingle sets.
Four steps avoid an all-pairs comparison within large buckets, without affecting connectivity:

1. Exact duplicates are removed before signatures are computed.
2. Signatures that two sets do not share give a lower bound on their distance. A set with too many
   unique signatures cannot have a match and is pruned. The others are indexed only by their rarest
   signatures, enough that any match must share one (prefix filtering), so boilerplate creates no buckets.
3. Each member of a bucket is first compared only with the pivot, the bucket's most typical member.
   This connects a cluster of near-duplicates in linear time.
4. The other members of a bucket are compared pairwise, unless the size filter or parity bitmap filter
   (Sandes, Teodoro and Melo, 2020) prunes the pair. When only components are needed, pairs that
   are already connected are skipped too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from obsflow.llm.arrays import (
    document_chunks,
    expand,
    counts_to_offsets,
    split_batches,
    hash_to_bucket,
)
from obsflow.llm.components import connected_components
from obsflow.llm.exact_dedup import find_duplicate_groups
from obsflow.llm.parcels import pack_records, unpack_records
from obsflow.llm.partenum import PartEnum, SignatureBands, shingle_sets
from obsflow.llm.sieve import find_candidate_positions
from obsflow.llm.tables import (
    Store,
    group_count,
    deduplicate_by_id,
    prepare_texts,
    scratch_tables,
    materialize_table,
)
from obsflow.operators.skew import salted_join

_CHUNK_BYTES = 2**19
_SETS_PER_STEP = 128
_SIGNATURES_PER_BLOCK = 200_000
_SHINGLES_PER_TILE = 2_000_000
_BITMAP_WORDS = 16
# Each row of the within-bucket join scans its whole bucket, so hot keys get fewer rows per salt.
_COSTLY_ROWS_PER_SALT = 200


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of ``jaccard_join``.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``copy_of`` (the smallest id with
    the same text) and ``component_id`` (the smallest id in its connected component). ``links`` has verified
    pairs of distinct texts, identified by their ``copy_of``: ``a < b`` and their ``similarity``.

    With ``every_link=True``, ``links`` contains all such pairs, and ``members`` also has ``n_links``:
    the number of other documents that meet the similarity threshold, including exact duplicates.
    """

    members: DataFrame
    links: DataFrame


def _count_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in document_chunks(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": shingle_sets(chunk, shingle_words)[1],
                }
            )

    return texts.mapInArrow(count_partition, "doc_id BIGINT, size BIGINT")


def _estimate_signature_count(sizes: DataFrame, scheme: PartEnum) -> int:
    num_sets, mean_size = sizes.agg(count("*"), zeroifnull(ceil(avg("size")))).first()
    return (
        num_sets
        * scheme.per_part
        * int(scheme.signings(np.array([mean_size])).parts.sum())
    )


def _find_candidate_docs(
    texts: DataFrame, sizes: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Compute signatures and return the ``doc_id`` of texts that share enough of them to possibly have a match."""

    def compute_chunk_signatures(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = shingle_sets(chunk, shingle_words)
        parts = scheme.signings(counts).parts.reshape(-1, 2).sum(axis=1)
        return scheme.signatures(shingles, counts).ravel(), parts * scheme.per_part

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SETS_PER_STEP):
            doc_idx, _ = expand(batch["positions"].value_lengths().to_numpy())
            is_candidate = scheme.may_have_partner(
                batch["size"].to_numpy(),
                doc_idx,
                batch["positions"].flatten().to_numpy(),
            )
            yield batch.select(["doc_id"]).filter(is_candidate)

    shared_positions = find_candidate_positions(
        texts, compute_chunk_signatures, _estimate_signature_count(sizes, scheme)
    )
    # Force a sort-merge join. With a broadcast join, one task would run both the last step of
    # find_candidate_positions and this filter, in two Python workers. Executors keep all their workers
    # and reuse them in turn, so worker memory would stay doubled from then on.
    return shared_positions.join(sizes.hint("merge"), "doc_id").mapInArrow(
        filter_candidates, "doc_id BIGINT"
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's ``shingles``, the set's ``size``, and a parity ``bitmap`` where each shingle flips one bit."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunk in document_chunks(batches, _CHUNK_BYTES):
            shingles, sizes = shingle_sets(chunk, shingle_words)
            bitmaps = np.zeros((len(chunk), _BITMAP_WORDS), np.uint64)
            np.bitwise_xor.at(
                bitmaps,
                (expand(sizes)[0], shingles // 64 % _BITMAP_WORDS),
                1 << shingles % 64,
            )
            shingle_lists = pa.ListArray.from_arrays(
                counts_to_offsets(sizes).astype(np.int32), shingles.view(np.int64)
            )
            columns = {
                "size": sizes,
                "shingles": shingle_lists,
                "bitmap": list(bitmaps.view(np.int64)),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    return texts.mapInArrow(
        shingle_partition,
        "doc_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>, bitmap ARRAY<BIGINT>",
    )


def _compute_signatures(
    block: pa.Table, scheme: PartEnum
) -> tuple[SignatureBands, np.ndarray, np.ndarray]:
    """Return a block's signature bands, its flattened signatures, and each signature's index into those bands."""
    sizes = block["size"].to_numpy()
    bands = scheme.signings(sizes)
    signatures = scheme.signatures(
        unpack_records(block, "shingles")[0].view(np.uint64), sizes
    )
    return (
        bands,
        signatures.ravel().view(np.int64),
        expand(bands.parts * scheme.per_part)[0],
    )


def _count_signature_frequencies(
    blocks: GroupedData, num_groups: int, scheme: PartEnum
) -> DataFrame:
    """Return packed records of each block's shared ``signatures`` and their global ``frequencies``.

    Counts are pre-aggregated per block, so very common signatures do not cause skew. A signature that
    occurs only in secondary bands counts as unshared, because those sets are paired in their primary band.
    """

    def compute_partial_counts(block: pa.Table) -> pa.Table:
        _, signatures, band_idx = _compute_signatures(block, scheme)
        distinct, inverse, counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        fields = {
            "counts": counts.astype(np.int32),
            "inhabited": np.bincount(inverse, band_idx % 2 == 0) > 0,
        }
        packed = pa.table(
            pack_records(
                hash_to_bucket(distinct.view(np.uint64), num_groups),
                signatures=distinct,
                **fields,
            )
        )
        return packed.append_column("sender", pa.repeat(block["block"][0], len(packed)))

    def merge_counts(packed: pa.Table) -> pa.Table:
        signatures, counts, in_primary_band = unpack_records(
            packed, "signatures", "counts", "inhabited"
        )
        block_ids = np.repeat(
            packed["sender"].to_numpy(),
            pc.list_value_length(packed["counts"]).to_numpy(),
        )
        _, inverse = np.unique(signatures, return_inverse=True)
        frequencies = np.bincount(inverse, counts).astype(np.int64)[inverse]
        shared = (frequencies > 1) & (np.bincount(inverse, in_primary_band) > 0)[
            inverse
        ]
        return pa.table(
            pack_records(
                block_ids[shared],
                signatures=signatures[shared],
                frequencies=frequencies[shared],
            )
        )

    base_schema = "group BIGINT, signatures ARRAY<BIGINT>"
    partial_counts = blocks.applyInArrow(
        compute_partial_counts,
        f"{base_schema}, counts ARRAY<INT>, inhabited ARRAY<BOOLEAN>, sender BIGINT",
    )
    return partial_counts.groupBy("group").applyInArrow(
        merge_counts, f"{base_schema}, frequencies ARRAY<BIGINT>"
    )


def _build_signature_buckets(
    sets: DataFrame, scheme: PartEnum, store: Store
) -> DataFrame:
    """Return ``signature``, ``doc_id`` and ``typicality`` for the rarest shared signatures of each set.

    ``typicality`` is the set's mean signature frequency in that band. A set has more signatures than
    words, so they are counted and ranked as arrays, one block at a time, and only the selected ones become rows.
    """

    def select_rarest(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        bands, signatures, band_idx = _compute_signatures(block, scheme)
        lookup_idx = pc.index_in(
            signatures, pc.list_flatten(block_counts["signatures"])
        )
        frequencies = (
            pc.list_flatten(block_counts["frequencies"])
            .take(lookup_idx)
            .fill_null(0)
            .to_numpy()
        )
        selected = scheme.rarest(bands, signatures, frequencies)
        selected = selected[frequencies[selected] > 0]
        selected_bands = band_idx[selected]
        typicality = np.bincount(band_idx, frequencies)[selected_bands] / (
            bands.parts[selected_bands] * scheme.per_part
        )
        doc_ids = block["doc_id"].to_numpy()[selected_bands // 2]
        return pa.table(
            {
                "signature": signatures[selected],
                "doc_id": doc_ids,
                "typicality": typicality,
            }
        )

    num_groups = group_count(
        sets.sparkSession,
        _estimate_signature_count(sets, scheme),
        _SIGNATURES_PER_BLOCK,
    )
    blocks = (
        sets.drop("bitmap")
        .withColumn("block", pmod(xxhash64("doc_id"), num_groups))
        .groupBy("block")
    )
    counts_by_block = store(
        _count_signature_frequencies(blocks, num_groups, scheme)
    ).groupBy("group")
    return blocks.cogroup(counts_by_block).applyInArrow(
        select_rarest, "signature BIGINT, doc_id BIGINT, typicality DOUBLE"
    )


def _to_distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pairs = df.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    )
    return pairs.filter(col("a") != col("b")).distinct()


def _pairs_with_pivots(buckets: DataFrame) -> DataFrame:
    pivots = buckets.groupBy("signature").agg(
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("pivot")
    )
    return _to_distinct_pairs(
        salted_join(buckets, pivots, ["signature"], ["doc_id"]), "doc_id", "pivot"
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same ``largest`` component when doing so reduces the number of candidate pairs.

    A cluster of near-duplicates spans dozens of buckets, most of which would generate the same pairs.
    """
    merge_targets = (
        members.groupBy("largest", "doc_id", "outside")
        .agg(
            F.sum("outsiders").alias("meetings"), F.min("signature").alias("signature")
        )
        .groupBy("largest")
        .agg(
            when(
                count("*") * count_if("outside") <= F.sum("meetings"),
                F.min("signature"),
            ).alias("pool")
        )
    )
    signature = coalesce("pool", "signature").alias("signature")
    merged = salted_join(members, merge_targets, ["largest"], ["doc_id"])
    return merged.select(signature, "doc_id", "component", "outside").distinct()


def _multi_component_buckets(
    buckets: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return the members of multi-component buckets, flagging those ``outside`` the bucket's largest component."""
    component = coalesce("component", "doc_id").alias("component")
    labelled = buckets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.select("signature", "doc_id", component)
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    mixed_buckets = (
        labelled.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(largest, (F.sum("count") - F.max("count")).alias("outsiders"))
        .filter(col("outsiders") > 0)
    )
    members = salted_join(labelled, mixed_buckets, ["signature"], ["doc_id"])
    return _merge_buckets(
        store(members.withColumn("outside", col("component") != col("largest")))
    )


def _cross_component_pairs(
    buckets: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    store: Store,
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    Only members outside a bucket's largest component are used as probes.
    """
    members = store(
        _multi_component_buckets(buckets, components, store).join(
            sets.drop("shingles"), "doc_id"
        )
    )
    probes = members.filter("outside").select("signature", struct("*").alias("asker"))

    numer, denom = threshold.as_integer_ratio()
    hamming_dist = sum(
        bit_count(col("bitmap")[i].bitwiseXOR(col("asker.bitmap")[i]))
        for i in range(_BITMAP_WORDS)
    )
    candidates = salted_join(
        members, probes, ["signature"], ["doc_id"], rows_per_salt=_COSTLY_ROWS_PER_SALT
    ).filter(
        (~col("outside") | (col("component") < col("asker.component")))
        & (
            least("size", "asker.size") * denom
            >= greatest("size", "asker.size") * numer
        )
        & (
            hamming_dist.cast("long") * (denom + numer)
            <= (col("size") + col("asker.size")) * (denom - numer)
        )
    )
    return _to_distinct_pairs(candidates, "doc_id", "asker.doc_id")


def _tile_key(pairs: DataFrame, sets: DataFrame) -> Column:
    """Return a key that hash-partitions pairs into a square grid, sized so each tile has few pairs or few distinct sets."""
    num_sets, mean_size = sets.agg(count("*"), zeroifnull(ceil(avg("size")))).first()
    num_tiles = group_count(
        sets.sparkSession, 2 * pairs.count() * mean_size, _SHINGLES_PER_TILE
    )
    grid_size = min(
        math.isqrt(num_tiles) + 1,
        group_count(sets.sparkSession, 2 * num_sets * mean_size, _SHINGLES_PER_TILE),
    )
    return pmod(xxhash64("a"), grid_size) * grid_size + pmod(xxhash64("b"), grid_size)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter the materialized ``pairs`` to those that meet the Jaccard threshold, using integer arithmetic.

    Each set is shuffled once per tile that needs it, regardless of how many pairs it has in that tile.
    """

    def compute_overlaps(tile: pa.Table, tile_sets: pa.Table) -> pa.Table:
        shingles_by_id = dict(
            zip(tile_sets["doc_id"].to_pylist(), tile_sets["shingles"].to_numpy())
        )
        set_pairs = [
            (shingles_by_id[a], shingles_by_id[b])
            for a, b in zip(tile["a"].to_pylist(), tile["b"].to_pylist())
        ]
        overlaps = [
            len(np.intersect1d(left, right, assume_unique=True))
            for left, right in set_pairs
        ]
        size_sums = [len(left) + len(right) for left, right in set_pairs]
        return pa.table(
            {"a": tile["a"], "b": tile["b"], "sizes": size_sums, "common": overlaps}
        )

    tile_key = _tile_key(pairs, sets)
    tile_doc_ids = pairs.select(
        tile_key.alias("tile"), explode(array("a", "b")).alias("doc_id")
    ).distinct()
    sets_by_tile = tile_doc_ids.join(
        sets.select("doc_id", "shingles"), "doc_id"
    ).groupBy("tile")
    tiles = pairs.withColumn("tile", tile_key).groupBy("tile").cogroup(sets_by_tile)
    pair_overlaps = tiles.applyInArrow(
        compute_overlaps, "a BIGINT, b BIGINT, sizes BIGINT, common BIGINT"
    )
    union_size = col("sizes") - col("common")
    matches = pair_overlaps.filter(
        col("common") * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select("a", "b", (col("common") / union_size).alias("similarity"))


def _with_link_counts(
    canonical_docs: DataFrame, links: DataFrame, duplicates: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links`` to each distinct text, counting its own duplicates plus all linked texts and their duplicates."""
    duplicate_counts = store(
        duplicates.groupBy(col("keep_id").alias("copy_of")).agg(
            count("*").alias("further")
        )
    )
    edges = (
        links.select("a", "b").union(links.select("b", "a")).toDF("copy_of", "other")
    )
    weighted_edges = salted_join(
        edges,
        duplicate_counts.withColumnRenamed("copy_of", "other"),
        ["other"],
        ["copy_of"],
        "left",
    )
    link_counts = weighted_edges.groupBy("copy_of").agg(
        F.sum(zeroifnull("further") + 1).alias("linked")
    )
    n_links = when(
        col("size") > 0, zeroifnull("linked") + zeroifnull("further")
    ).otherwise(0)
    with_counts = canonical_docs.join(link_counts, "copy_of", "left").join(
        duplicate_counts, "copy_of", "left"
    )
    return with_counts.select(*canonical_docs.columns, n_links.alias("n_links"))


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    every_link: bool = True,
) -> JaccardJoinResult:
    """Link and cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    By default all links are returned and counted, so output is quadratic in the size of a near-duplicate
    cluster. Pass ``every_link=False`` if only components are needed: already connected texts are not compared.
    The components are the same, but ``links`` is only guaranteed to connect them and ``n_links`` is omitted.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words becomes a single shingle; long texts are not truncated. A null, empty
    or blank text has no shingles and matches nothing. Shingles are compared by 64-bit hashes, and
    the threshold is inclusive. Rows with a null id are dropped, rows that share an id count as
    one document, and empty input produces empty results.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    texts = prepare_texts(docs, id_col, text_col)
    duplicates = find_duplicate_groups(texts).filter(col("doc_id") != col("keep_id"))
    distinct_texts = texts.join(duplicates, "doc_id", "left_anti")

    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        sizes = store(_count_shingles(distinct_texts, shingle_words))
        candidates = store(
            _find_candidate_docs(distinct_texts, sizes, shingle_words, scheme)
        )
        sets = store(
            _build_shingle_sets(
                texts.join(candidates, "doc_id", "left_semi"), shingle_words
            )
        )
        buckets = store(_build_signature_buckets(sets, scheme, store))

        pivot_pairs = store(_pairs_with_pivots(buckets))
        links = materialize_table(
            _verify_pairs(pivot_pairs, sets, scheme.threshold), "links"
        )
        components = connected_components(links, store)
        known_components = components.limit(0) if every_link else components
        remaining_pairs = _cross_component_pairs(
            buckets, known_components, sets, scheme.threshold, store
        ).subtract(pivot_pairs)
        new_links = materialize_table(
            _verify_pairs(store(remaining_pairs), sets, scheme.threshold), "links"
        )
        if not new_links.isEmpty():
            links = links.unionByName(new_links)
            components = connected_components(
                components.toDF("a", "b").union(new_links.select("a", "b")), store
            )

        canonical_docs = sizes.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            col("doc_id").alias("copy_of"),
            "size",
            coalesce("component", "doc_id").alias("component"),
        )
        if every_link:
            canonical_docs = store(
                _with_link_counts(canonical_docs, links, duplicates, store)
            )
        duplicate_members = salted_join(
            duplicates.withColumnRenamed("keep_id", "copy_of"),
            canonical_docs,
            ["copy_of"],
            ["doc_id"],
        )
        members = canonical_docs.withColumn("doc_id", col("copy_of")).unionByName(
            duplicate_members.drop("group_size")
        )
        component_id = (
            when(col("size") > 0, col("component"))
            .otherwise(col("doc_id"))
            .alias("component_id")
        )
        count_cols = ["n_links"] if every_link else []
        members = members.select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id,
            "copy_of",
            *count_cols,
        )
        return JaccardJoinResult(materialize_table(members, "components"), links)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the document with the smallest id in each ``jaccard_join`` component, with all its columns."""
    docs = deduplicate_by_id(docs, id_col)
    members = jaccard_join(
        docs, threshold, shingle_words, id_col, text_col, every_link=False
    ).members
    duplicate_ids = materialize_table(
        members.filter(col("doc_id") != col("component_id")).select("doc_id"),
        "near-copies",
    )
    return docs.join(
        duplicate_ids, docs[id_col] == duplicate_ids["doc_id"], "left_anti"
    )
