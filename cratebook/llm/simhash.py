"""SimHash near-duplicate detection, using pivot distance tables to find similar fingerprints.

If two fingerprints have Hamming distance ``d``, their distances to any reference fingerprint, or
*pivot*, differ by at most ``d``. A table of distances to many pivots therefore prunes nearly all
pairs, and only the remaining candidates are compared.

To distribute the work across tasks, fingerprints are assigned to overlapping buckets of a few
hundred by subsets of their bits, such that every near-duplicate pair shares at least one bucket.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    find_all,
    indices,
    let,
    text_or_empty,
)
from cratebook.llm.frames import select_with_row_struct, prefilter
from cratebook.operators.components import (
    connected_components,
    find_min_connected_nodes,
)
from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize, materialize_measured, scratch_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
NUM_PIVOTS = 32
BUCKET_SIZE = 512

_FINGERPRINT_BITS = 64


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ", *(F.get(words, start + i) for i in range(shingle_words))
                )
            )

        min_shingles = F.least(F.size(words), F.lit(1))
        return F.transform(
            indices(F.greatest(F.size(words) - shingle_words + 1, min_shingles)),
            hash_shingle,
        )

    return let(find_all(ascii_lower(text), WORD_PATTERN), hash_shingles)


def _compute_majority_bits(hash_lists: pa.Array) -> np.ndarray:
    """For each list of hashes, return the bits that are set in more than half of them."""
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    sizes = hash_lists.value_lengths().to_numpy()
    non_empty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    sizes = sizes[non_empty]
    fingerprints = np.zeros(len(non_empty), np.uint64)
    # Each pass counts two bit positions, one in each half of a 64-bit sum.
    for bit in range(32):
        sums = np.add.reduceat(hashes >> bit & 0x1_0000_0001, starts)
        for shift in (0, 32):
            is_set = 2 * (sums >> shift & 0xFFFF_FFFF) > sizes
            fingerprints[non_empty] |= is_set.astype(np.uint64) << (bit + shift)
    return fingerprints.view(np.int64)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit SimHash ``fingerprint`` for each row.

    ASCII letters are lowercased, and every shingle contributes, including duplicates. A text
    shorter than ``shingle_words`` forms a single shingle, and one with no words has fingerprint 0.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                2, "fingerprint", pa.array(_compute_majority_bits(batch["hashes"]))
            )

    hashed_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        _shingle_hashes(text_or_empty(), shingle_words).alias("hashes"),
    )
    return hashed_df.mapInArrow(
        compute_fingerprints, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def build_bucket_masks(n_buckets: float, max_distance: int) -> list[int]:
    """Build bit masks that each produce at least ``n_buckets`` buckets.

    There is one mask for every way to omit ``max_distance`` blocks from a set of disjoint bit
    blocks, so fingerprints within ``max_distance`` of each other match under at least one mask.
    """
    key_bits = min(
        math.ceil(math.log2(max(n_buckets, 1))), _FINGERPRINT_BITS - max_distance
    )
    for n_key_blocks in range(1, _FINGERPRINT_BITS - max_distance + 1):
        width = math.ceil(key_bits / n_key_blocks)
        if width * (n_key_blocks + max_distance) <= _FINGERPRINT_BITS:
            blocks = [
                (2**width - 1) << (width * block)
                for block in range(n_key_blocks + max_distance)
            ]
            return sorted(
                {sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)}
            )
    return [0]


def _build_comparison_blocks(
    fingerprints_df: DataFrame, masks: list[int], cell_size: int
) -> DataFrame:
    """Build size-bounded ``members`` lists: one per bucket, or per chunk pair if it is oversized."""
    fingerprint = F.col("fingerprint")
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    bucket_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
            for mask in signed_masks
        )
    )
    bucketed_df = fingerprints_df.select(
        fingerprint, F.explode(bucket_keys).alias("cell")
    )
    chunk_counts_df = bucketed_df.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * cell_size)).alias("n_chunks")
    )
    bucketed_df = lookup_join(
        bucketed_df, chunk_counts_df.filter("n_chunks > 1"), "cell", "left"
    ).fillna({"n_chunks": 1})
    chunk = F.pmod(F.xxhash64(fingerprint), F.col("n_chunks"))
    other_chunk = F.col("other")
    return (
        bucketed_df.withColumn("other", F.explode(indices(F.col("n_chunks"))))
        .groupBy("cell", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk))
        .agg(F.collect_list(fingerprint).alias("members"))
        .select("members")
    )


def find_close_pairs(
    fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N index array of all unsigned fingerprint pairs within ``max_distance``."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int16)
    order = np.argsort(pivot_distances[0])
    pivot_distances = pivot_distances[:, order]
    # After sorting by distance to the first pivot, a fingerprint's candidates directly follow it.
    positions = np.arange(len(fingerprints))
    n_candidates = (
        np.searchsorted(pivot_distances[0], pivot_distances[0] + max_distance, "right")
        - positions
        - 1
    )
    left = np.repeat(positions, n_candidates)
    right = (
        left
        + 1
        + np.arange(len(left))
        - np.repeat(np.cumsum(n_candidates) - n_candidates, n_candidates)
    )
    for distances in pivot_distances[1:]:
        remaining = np.flatnonzero(
            np.abs(distances[left] - distances[right]) <= max_distance
        )
        left, right = left[remaining], right[remaining]
    pairs = order[np.stack([left, right])]
    return pairs[
        :,
        np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
        <= max_distance,
    ]


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``group``, the connected component of ``fingerprint`` values within ``max_distance``."""
    pivots = np.random.default_rng(0).integers(
        0, 2**_FINGERPRINT_BITS, NUM_PIVOTS, np.uint64
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One edge per member gives the same components as emitting every matching pair.
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for block in batch["members"]:
                members = np.sort(block.values.to_numpy())
                pairs = find_close_pairs(members.view(np.uint64), pivots, max_distance)
                roots = members[find_min_connected_nodes(len(members), pairs)]
                edges.append(np.stack([members, roots])[:, members != roots])
            yield pa.record_batch(list(np.hstack(edges)), ["node", "other"])

    with scratch_scope(df.sparkSession) as keep:
        distinct_df, metrics = materialize_measured(
            df.select("fingerprint").distinct(), n=F.count("*")
        )
        blocks_df = _build_comparison_blocks(
            distinct_df,
            build_bucket_masks(metrics["n"] / cell_size, max_distance),
            cell_size,
        )
        components_df = connected_components(
            blocks_df.mapInArrow(build_edges, "node bigint, other bigint")
        )
        groups_df = keep(components_df.toDF("fingerprint", "group"))
    grouped_df = lookup_join(df, groups_df, "fingerprint", "left")
    return grouped_df.withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint`` and ``component_id`` (the group's lowest id) for each row.

    Fingerprints are deduplicated first, so exact duplicates add no search cost. Texts with no
    words, including nulls, are grouped like any other. Rows with duplicate ids are grouped
    independently by their text. A group with only null ids has a null ``component_id``.
    """
    fingerprints_df = materialize(fingerprint_documents(docs, shingle_words))
    grouped_df = materialize(
        group_fingerprints(fingerprints_df.drop("text_hash"), max_distance)
    )
    min_ids_df = grouped_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped_df, min_ids_df, "group").drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group, with all input columns.

    If several rows share that id and the same text, an arbitrary one is kept.
    """
    fingerprints_df = materialize(fingerprint_documents(docs, shingle_words))
    counts_df = fingerprints_df.groupBy(fingerprints_df.columns).agg(
        F.count("*").alias("n_rows")
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "text_hash", "n_rows")
    )
    by_group = group_fingerprints(materialize(counts_df), max_distance).groupBy("group")
    canonical_df = materialize(by_group.agg(first_row.alias("first")).select("first.*"))

    join_keys = ["doc_id", "text_hash"]
    keyed_df = select_with_row_struct(
        docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    unique_keys_df = canonical_df.filter("n_rows = 1")
    duplicate_keys_df = canonical_df.filter("n_rows > 1")
    duplicates_df = lookup_join(
        prefilter(keyed_df, duplicate_keys_df, "text_hash"),
        duplicate_keys_df,
        join_keys,
        "left_semi",
    )
    deduplicated_df = lookup_join(
        keyed_df, unique_keys_df, join_keys, "left_semi"
    ).unionByName(duplicates_df.dropDuplicates(join_keys))
    return deduplicated_df.select("row.*")
