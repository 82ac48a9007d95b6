"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A *spot signature* is an anchor word, such as "the" or "is", plus the chain of content words that
follows it. Anchors are frequent in prose and rare in menus and adverts, so a document's signatures
capture its main content rather than its boilerplate. Signature sets are compared by Jaccard
similarity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratebook.llm.expressions import (
    TERM_PATTERN,
    between,
    find_all,
    indices,
    let,
    text_or_empty,
)
from cratebook.llm.frames import select_with_row_struct, prefilter
from cratebook.llm.stop_words import ANCHORS, STOP_WORDS
from cratebook.operators.components import connected_components
from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize, scratch_scope

# With two-word chains, this matches texts with a five-word shingle similarity of 0.8. It is set
# below 0.8 because signatures only sample a text, so edits can affect them disproportionately.
SIMILARITY_THRESHOLD = 0.7

# Tolerance on the pruning bounds, so that floating-point error never drops a true match.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Parameters for extracting spot signatures.

    A chain takes every ``distance``-th content word (non-stop word), up to ``chain_length`` words.
    An anchor covers only the ``reach`` content words that follow it.
    """

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1
    reach: int = 8


def spot_signatures(text: Column, config: SpotSigsConfig = SpotSigsConfig()) -> Column:
    """Return a text's sorted, distinct signature hashes. The array is never empty.

    Case and punctuation are ignored. Chains are truncated at the end of the text, and an anchor
    after the last content word yields no signature. After ``reach`` content words without an
    anchor, each further content word starts a chain, so that a table is not fingerprinted by its
    footer alone. If there are no anchored signatures, every content word starts a chain. A text
    without content words, such as a null or empty one, is hashed whole as a single signature.
    """
    text = F.coalesce(text, F.lit(""))

    def hash_words(words: Column) -> Column:
        def hash_content_words(positions: Column) -> Column:
            def build_chain(start: Column) -> list[Column]:
                offsets = range(
                    0, config.chain_length * config.distance, config.distance
                )
                return [words[F.get(positions, start + offset)] for offset in offsets]

            def hash_anchored(position: Column, index: Column) -> Column:
                skipped = between(
                    F.coalesce(F.get(positions, index - 1) + 1, F.lit(0)), position
                )
                anchor_positions = F.filter(
                    skipped, lambda i: words[i].isin(*config.anchors)
                )
                chain = build_chain(index + config.distance - 1)
                return F.transform(
                    anchor_positions, lambda i: F.xxhash64(words[i], *chain)
                )

            def hash_unanchored(start_indices: Column) -> Column:
                return F.transform(
                    start_indices, lambda index: F.xxhash64(*build_chain(index))
                )

            def fill_gaps(anchored: Column) -> Column:
                def is_uncovered(index: Column) -> Column:
                    no_anchor = (
                        F.size(anchored[index - lag]) == 0
                        for lag in range(config.reach)
                    )
                    return F.when(
                        index >= config.reach, reduce(and_, no_anchor, F.lit(True))
                    )

                content_indices = indices(F.size(positions))
                gap_signatures = hash_unanchored(
                    F.filter(content_indices, is_uncovered)
                )
                has_anchors = F.exists(anchored, lambda hashes: F.size(hashes) > 0)
                return (
                    F.when(has_anchors, F.concat(F.flatten(anchored), gap_signatures))
                    .when(F.size(positions) > 0, hash_unanchored(content_indices))
                    .otherwise(F.array(F.xxhash64(text)))
                )

            return let(F.transform(positions, hash_anchored), fill_gaps)

        stop_words = sorted({*config.stop_words, *config.anchors})
        return let(
            F.filter(indices(F.size(words)), lambda i: ~words[i].isin(stop_words)),
            hash_content_words,
        )

    return F.sort_array(
        F.array_distinct(let(find_all(F.lower(text), TERM_PATTERN), hash_words))
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Encode signatures as a fingerprint string with 16 hex digits per signature."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def jaccard_similarity(signatures: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    total_size = F.size(signatures) + F.size(other)
    return let(
        F.size(F.array_intersect(signatures, other)),
        lambda overlap: overlap / (total_size - overlap),
    )


def length_partition(size: Column, threshold: float = SIMILARITY_THRESHOLD) -> Column:
    """Map a set size to a partition, so that matching sets are in the same or adjacent ones."""
    return F.floor(F.log(1 / (threshold - _EPSILON), size))


def is_match(
    signatures: Column, other: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Check whether the Jaccard similarity meets the threshold, applying a length filter first."""
    sizes = F.size(signatures), F.size(other)
    could_match = F.least(*sizes) / F.greatest(*sizes) >= threshold
    return could_match & (jaccard_similarity(signatures, other) >= threshold)


def _postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix-filtered inverted index in which matching sets share a ``bucket``.

    With signatures ordered from rarest to most frequent, two matching sets must overlap in their
    prefixes, so only prefixes are indexed. ``n_rest`` counts the signatures from the indexed one
    onwards. Each set is indexed in its own length partition (``at_home``) and in the next one, so
    a matching pair always shares a bucket in which at least one posting is ``at_home``.
    """
    exploded = sets.select(
        "node",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("spot"),
    )
    counts = exploded.groupBy("spot").agg(F.count("*").alias("n_sets"))
    shared = materialize(counts.filter("n_sets > 1"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_sets"), "spot")
    partition = length_partition(F.col("size"), threshold) + (~F.col("at_home")).cast(
        "long"
    )
    return materialize(
        lookup_join(prefilter(exploded, shared, "spot"), shared, "spot")
        .withColumn("n_rest", F.row_number().over(frequency_window))
        .filter(F.col("n_rest") >= F.col("size") * (threshold - _EPSILON))
        .withColumn("at_home", F.explode(F.lit([True, False])))
        .select(
            F.xxhash64("spot", partition).alias("bucket"),
            "node",
            "size",
            "n_rest",
            "at_home",
        )
    )


def _rename_as_other(postings: DataFrame) -> DataFrame:
    renames = {name: f"other_{name}" for name in postings.columns if name != "bucket"}
    return postings.withColumnsRenamed(renames | {"node": "other"})


def _matches(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs of postings and return the matches as ``node, other`` edges."""
    max_overlap = F.least("n_rest", "other_n_rest")
    could_match = (
        max_overlap / (F.col("size") + F.col("other_size") - max_overlap) >= threshold
    )
    candidates = pairs.filter(could_match & (F.col("at_home") | F.col("other_at_home")))
    edges = materialize(
        candidates.filter("node != other").select("node", "other").distinct()
    )
    joined = edges
    for endpoint in edges.columns:
        endpoint_sets = sets.select(
            F.col("node").alias(endpoint), F.col("signatures").alias(f"{endpoint}_set")
        )
        joined = lookup_join(
            joined, prefilter(endpoint_sets, edges, endpoint), endpoint
        )
    matched = joined.filter(is_match(F.col("node_set"), F.col("other_set"), threshold))
    return materialize(matched.select(edges.columns))


def _apply_prefix_filter(postings: DataFrame, threshold: float) -> DataFrame:
    """Keep postings with enough remaining signatures to match a set of equal or greater size."""
    overlap_ratio = threshold / (1 + threshold) - _EPSILON
    return postings.filter(F.col("n_rest") >= 2 * overlap_ratio * F.col("size"))


def _find_cross_class_candidates(postings: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs of postings from different components, with the larger set first.

    Matching sets overlap by at least ``threshold / (1 + threshold)`` of their combined size, and
    so by at least twice that fraction of the smaller set. Only postings with that many signatures
    remaining are looked up, so texts that share boilerplate but fall short of the threshold are
    never paired. Whole components are pruned before individual sets are joined.
    """
    overlap_ratio = threshold / (1 + threshold) - _EPSILON
    smaller = _rename_as_other(_apply_prefix_filter(postings, threshold))
    component_bounds = smaller.groupBy("bucket", "other_component").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_n_rest").alias("most_rest"),
    )
    could_match = F.least("n_rest", "most_rest") >= overlap_ratio * (
        F.col("size") + F.col("least_size")
    )
    is_candidate = (
        F.expr("component != other_component AND least_size <= size") & could_match
    )
    larger = lookup_join(
        postings.filter("at_home"), component_bounds, "bucket", condition=is_candidate
    )
    is_ordered = F.expr("other_size < size OR other_size = size AND other < node")
    return lookup_join(
        larger, smaller, ["bucket", "other_component"], condition=is_ordered
    )


def _cluster_signature_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a match.

    Each set is first compared with one hub per bucket, which links most near-duplicates in linear
    time. The second pass then only needs to compare sets in different components.
    """
    postings = _postings(sets, threshold)
    # Use the set with the fewest rare signatures as the hub, since it is likely the original.
    hub = F.min(
        F.struct(F.col("size") - F.col("n_rest"), "node", "size", "n_rest", "at_home")
    )
    hubs = (
        _apply_prefix_filter(postings, threshold)
        .filter("at_home")
        .groupBy("bucket")
        .agg(hub.alias("hub"))
    )
    hubs = hubs.select("bucket", "hub.*").select(postings.columns)
    hub_edges = _matches(
        lookup_join(postings, _rename_as_other(hubs), "bucket"), sets, threshold
    )

    initial_components = connected_components(hub_edges, follow_chains=False)
    labelled = lookup_join(postings, initial_components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    pairs = _find_cross_class_candidates(labelled, threshold)
    edges = initial_components.toDF("node", "other").union(
        _matches(pairs, sets, threshold)
    )
    return connected_components(edges, follow_chains=False)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id, class_id`` for each input row.

    ``class_id`` is the lowest ``doc_id`` in the connected component of matches. The search is
    exact, and identical fingerprints are deduplicated first. Null and empty texts form one class.
    Rows with the same id are clustered independently by their own text, and a class with only null
    ids has a null ``class_id``.
    """
    with scratch_scope(docs.sparkSession) as keep:
        fingerprints = docs.select(
            "doc_id", spot_signatures(text_or_empty(), config).alias("signatures")
        )
        fingerprints = materialize(
            fingerprints.withColumn("node", F.xxhash64("signatures"))
        )
        sets = materialize(fingerprints.drop("doc_id").dropDuplicates(["node"]))
        clustered = lookup_join(
            fingerprints.select("doc_id", "node"),
            _cluster_signature_sets(sets, threshold),
            "node",
            "left",
        )
        clustered = clustered.select(
            "doc_id", F.coalesce("component", "node").alias("component")
        )
        class_ids = clustered.groupBy("component").agg(
            F.min("doc_id").alias("class_id")
        )
        return keep(lookup_join(clustered, class_ids, "component").drop("component"))


def compare_texts(
    rows: DataFrame,
    other_cols: Sequence[str],
    threshold: float = SIMILARITY_THRESHOLD,
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Compare each row's ``text`` with its other text columns, such as earlier versions.

    Adds or replaces ``fingerprint`` and ``length_partition``, as well as ``<name>_fingerprint``,
    ``<name>_likeness`` (Jaccard similarity) and ``<name>_matches`` for each of ``other_cols``.
    """

    def compute_signatures(text: Column) -> Column:
        return spot_signatures(text, config)

    with_signatures = select_with_row_struct(
        rows, sets=F.transform(F.array("text", *other_cols), compute_signatures)
    )
    signatures = F.col("sets")[0]
    row = F.col("row").withField("fingerprint", signatures_to_hex(signatures))
    row = row.withField(
        "length_partition", length_partition(F.size(signatures), threshold)
    )
    for index, name in enumerate(other_cols, 1):
        other = F.col("sets")[index]
        row = row.withField(f"{name}_fingerprint", signatures_to_hex(other))
        row = row.withField(f"{name}_likeness", jaccard_similarity(signatures, other))
        row = row.withField(f"{name}_matches", is_match(signatures, other, threshold))
    return with_signatures.select(row.alias("row")).select("row.*")
