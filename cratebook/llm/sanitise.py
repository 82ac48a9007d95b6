"""Redact PII and the terms from which it could be inferred.

Implements C-sanitisation (Sánchez and Batet, 2016), with the corpus as the attacker's knowledge.
The protected *entities* are the values matched by the PII patterns, such as an e-mail address. An
entity's information content is ``-log p(entity)``. A term's *disclosure* is its pointwise mutual
information (PMI) with the entity, divided by that information content: 1 if the term only occurs
in texts that contain the entity, and 0 if the two are independent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.llm.expressions import (
    TERM_PATTERN,
    to_code_points,
    slice_code_points,
    find_all,
    let,
    find_match_spans,
    exclusive_scan,
    text_or_empty,
)
from cratebook.llm.frames import prefilter
from cratebook.llm.personal_data import PII_TYPES, PiiType, find_personal_data
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.workspace import materialize, scratch_scope

REDACTION_PLACEHOLDER = "[REMOVED]"

# The look-behind avoids quadratic matching time on long runs of letters.
_BOUNDARY_TERM_PATTERN = (
    rf"\A{TERM_PATTERN}|(?<!{TERM_PATTERN.removesuffix('+')}){TERM_PATTERN}\z"
)


def truncate(term: Column) -> Column:
    """Generalise a term to its first half, three characters at most: ``90210`` to ``90*``."""
    prefix_length = F.least(F.lit(3), F.floor(F.length(term) / 2)).cast("int")
    return F.concat(F.left(term, prefix_length), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """The PII types to redact and the thresholds for detecting revealing terms.

    A term and an entity co-occur in any text that contains both, at any distance. The term is
    revealing if its disclosure exceeds ``max_disclosure`` and the two co-occur in at least
    ``min_contexts`` differently worded contexts, which rules out a single chance co-occurrence and
    its duplicates. The context is the passage within ``window`` code points of the entity if the
    term occurs there, and otherwise the whole text. ``generalise`` maps a lowercase term to a
    broader one.
    """

    kinds: Sequence[PiiType] = PII_TYPES
    max_disclosure: float = 0.9
    min_contexts: int = 3
    window: int = 100
    generalise: Callable[[Column], Column] = truncate


def _add_broader_terms(terms: Column, policy: RedactionPolicy) -> Column:
    def add_generalised(distinct_terms: Column) -> Column:
        return F.array_union(
            distinct_terms,
            F.transform(distinct_terms, lambda term: policy.generalise(term)),
        )

    return let(F.array_distinct(terms), add_generalised)


def _expand_term_occurrences(terms: Column, policy: RedactionPolicy) -> Column:
    """Return each term and its generalised form, keeping duplicates."""
    return F.flatten(
        F.transform(terms, lambda term: F.array(term, policy.generalise(term)))
    )


def _min_bigram_hash(terms: Column) -> Column:
    """Return the minimum bigram hash (MinHash), which a text shares with most near-duplicates."""
    return F.array_min(
        F.transform(terms, lambda term, i: F.xxhash64(term, F.get(terms, i + 1)))
    )


def _find_texts_with_pii(texts_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the texts that contain PII, as ``row_no, text, wording, mentions``.

    Each mention holds the ``entity`` hash, the complete terms ``inside`` it and those ``nearby``.
    """

    def extract_complete_terms(snippet: Column) -> Column:
        # Snippets include one extra code point per side, so terms at the boundary are out of range.
        return find_all(
            F.lower(F.regexp_replace(snippet, _BOUNDARY_TERM_PATTERN, "")), TERM_PATTERN
        )

    def build_mention(span: Column, code_points: Column) -> Column:
        before = slice_code_points(
            code_points, span["start"], span["start"] + policy.window + 1
        )
        after = slice_code_points(
            code_points,
            span["end"] + policy.window + 1,
            span["end"] + 2 * policy.window + 2,
        )
        inside = slice_code_points(
            code_points, span["start"] + policy.window, span["end"] + policy.window + 2
        )
        return F.struct(
            F.xxhash64(span["kind"], F.lower(span["value"])).alias("entity"),
            extract_complete_terms(inside).alias("inside"),
            extract_complete_terms(F.concat_ws(" ", before, after)).alias("nearby"),
        )

    def build_mentions(spans: Column) -> Column:
        padding = F.lit(" " * (policy.window + 1))
        padded = to_code_points(F.concat(padding, F.col("text"), padding))
        mentions = let(
            padded,
            lambda code_points: F.transform(
                spans, lambda x: build_mention(x, code_points)
            ),
        )
        return F.when(F.size(spans) > 0, F.array(mentions))

    numbered_df = texts_df.withColumn("row_no", F.monotonically_increasing_id())
    nested_mentions = let(
        find_personal_data(F.col("text"), policy.kinds), build_mentions
    )
    pii_texts_df = numbered_df.select(
        "row_no", "text", F.explode(nested_mentions).alias("mentions")
    )
    min_hash = let(find_all(F.lower("text"), TERM_PATTERN), _min_bigram_hash)
    return materialize(pii_texts_df.withColumn("wording", min_hash))


def _filter_supported_mentions(
    pii_texts_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return mentions of entities with enough contexts, adding ``passage`` and ``n_entity``."""
    mentions_df = pii_texts_df.select("row_no", "wording", F.inline("mentions"))
    mentions_df = mentions_df.withColumn("passage", _min_bigram_hash(F.col("nearby")))
    max_contexts = F.least(
        F.count("*"), F.count_distinct("passage") + F.count_distinct("wording")
    )
    entities_df = mentions_df.groupBy("entity").agg(
        F.count_distinct("row_no").alias("n_entity"), max_contexts.alias("most_ways")
    )
    supported_df = entities_df.filter(F.col("most_ways") >= policy.min_contexts).drop(
        "most_ways"
    )
    return materialize(lookup_join(mentions_df.drop("wording"), supported_df, "entity"))


def _find_cooccurrences(
    pii_texts_df: DataFrame, terms: DataFrame, n_texts: float, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per text and ``context`` in which an entity and a candidate term co-occur."""
    mentions_df = _filter_supported_mentions(pii_texts_df, policy)
    text_terms = _expand_term_occurrences(
        find_all(F.lower("text"), TERM_PATTERN), policy
    )
    term_counts_df = (
        prefilter(pii_texts_df, mentions_df, "row_no")
        .select("row_no", "wording", F.explode(text_terms).alias("term"))
        .groupBy("row_no", "wording", "term")
        .agg(F.count("*").alias("n_uses"))
    )
    # A term with a higher document frequency cannot exceed the threshold, even if it occurs in
    # all of the entity's texts and regardless of how many of those are duplicates.
    threshold = min(max(policy.max_disclosure, 0.0), 1.0)
    max_doc_freq = F.col("n_entity") + F.pow(
        "n_entity", F.lit(threshold)
    ) * n_texts ** (1 - threshold)
    text_entities_df = mentions_df.select("row_no", "entity", "n_entity").distinct()
    pairs_df = lookup_join(
        lookup_join(term_counts_df, terms, "term"),
        text_entities_df,
        "row_no",
        condition=F.col("n_term") <= max_doc_freq,
    )

    join_keys = ["row_no", "entity", "term"]
    nearby_df = mentions_df.withColumn(
        "term", F.explode(_add_broader_terms(F.col("nearby"), policy))
    )
    inside_df = mentions_df.withColumn(
        "term", F.explode(_expand_term_occurrences(F.col("inside"), policy))
    )
    window_terms_df = (
        empty_dataframe(
            [
                nearby_df.select(*join_keys, "passage"),
                inside_df.select(*join_keys, F.lit(1).alias("n_inside")),
            ]
        )
        .groupBy(join_keys)
        .agg(
            F.collect_set("passage").alias("passages"),
            F.sum("n_inside").alias("n_inside"),
        )
    )
    # A term that is part of the entity only counts if it also occurs elsewhere in the text.
    contexts = F.when(F.size("passages") > 0, F.col("passages")).when(
        F.col("n_uses") > F.coalesce("n_inside", F.lit(0)), F.array("wording")
    )
    return lookup_join(pairs_df, window_terms_df, join_keys, "left").withColumn(
        "context", F.explode(contexts)
    )


def _compute_disclosure_scores(
    texts_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the maximum disclosure of each candidate term, including generalised terms."""
    # Smooth with one extra document without the entity, so its information content stays positive.
    n_texts = texts_df.count() + 1.0
    text_terms = _add_broader_terms(find_all(F.lower("text"), TERM_PATTERN), policy)
    occurrences_df = texts_df.select(F.explode(text_terms).alias("term"))
    doc_freqs_df = occurrences_df.groupBy("term").agg(F.count("*").alias("n_term"))
    pair_counts_df = (
        _find_cooccurrences(
            _find_texts_with_pii(texts_df, policy), doc_freqs_df, n_texts, policy
        )
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(
            F.count_distinct("row_no").alias("n_both"),
            F.count_distinct("context").alias("ways"),
        )
        .filter(F.col("ways") >= policy.min_contexts)
    )

    n_duplicates = F.col("n_both") - F.least("ways", "n_both")
    information_content = F.log(n_texts / (F.col("n_entity") - n_duplicates))
    pmi = information_content + F.log(
        F.try_divide(F.col("n_both") - n_duplicates, F.col("n_term") - n_duplicates)
    )
    return pair_counts_df.groupBy("term").agg(
        F.max(pmi / information_content).alias("disclosure")
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each revealing ``term``, lowercased, with its ``disclosure`` and ``replacement``.

    Probabilities are estimated over all input rows, but duplicates of a passage in which the term
    and entity co-occur count once. The replacement is the generalised term, or the redaction
    placeholder if the generalised term is also revealing.
    """
    with scratch_scope(docs.sparkSession) as keep:
        scores_df = _compute_disclosure_scores(
            docs.select(text_or_empty().alias("text")), policy
        )
        revealing_df = materialize(
            scores_df.filter(F.col("disclosure") > policy.max_disclosure)
        )
        unsafe_df = revealing_df.select(
            F.col("term").alias("broader"),
            F.lit(REDACTION_PLACEHOLDER).alias("removed"),
        )
        generalised_df = revealing_df.withColumn(
            "broader", policy.generalise(F.col("term"))
        )
        replacement = F.coalesce(
            "removed", "broader", F.lit(REDACTION_PLACEHOLDER)
        ).alias("replacement")
        replacements_df = lookup_join(
            generalised_df, unsafe_df, "broader", "left"
        ).select("term", "disclosure", replacement)
        return keep(replacements_df.filter(F.col("term").rlike(rf"\A{TERM_PATTERN}\z")))


def _make_span(kind: Column, match: Column, replacement: Column) -> Column:
    bounds = (match[name].alias(name) for name in ("start", "end"))
    return F.struct(kind.alias("kind"), *bounds, replacement.alias("replacement"))


def _build_replacement_maps(texts_df: DataFrame, terms: DataFrame) -> DataFrame:
    """Build a ``replacements`` map, keyed by term, for each ``text_hash`` with revealing terms."""
    occurrences_df = texts_df.select(
        "text_hash", F.explode(find_all(F.col("text"), TERM_PATTERN)).alias("term")
    )
    matched_df = lookup_join(
        prefilter(occurrences_df.withColumn("term", F.lower("term")), terms, "term"),
        terms,
        "term",
    )
    replacement_map = F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
    return materialize(
        matched_df.groupBy("text_hash").agg(replacement_map.alias("replacements"))
    )


def _term_spans(text: Column, replacements: Column) -> Column:
    def to_span(term: Column) -> Column:
        return _make_span(F.lit("term"), term, replacements[F.lower(term["value"])])

    spans = F.transform(find_match_spans(text, TERM_PATTERN), to_span)
    revealing_spans = F.filter(spans, lambda span: span["replacement"].isNotNull())
    return F.when(replacements.isNotNull(), revealing_spans).otherwise(F.array())


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply each span's replacement to the text, skipping spans nested inside another span."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], (-span["end"]).alias("longer"), span.alias("span")
        )

    def rebuild_text(ordered_spans: Column, code_points: Column) -> Column:
        def build_segment(span: Column, cursor: Column) -> Column:
            prefix = slice_code_points(
                code_points, cursor, F.greatest(cursor, span["start"])
            )
            return F.when(span["end"] > cursor, F.concat(prefix, span["replacement"]))

        segments = F.zip_with(
            ordered_spans,
            exclusive_scan(ordered_spans["end"], F.greatest),
            build_segment,
        )
        suffix = slice_code_points(
            code_points, F.array_max(ordered_spans["end"]), F.length(text)
        )
        return F.concat(F.array_join(segments, ""), suffix)

    sorted_spans = F.sort_array(F.transform(spans, with_sort_key))["span"]
    redacted_text = let(
        sorted_spans, lambda x: let(to_code_points(text), lambda y: rebuild_text(x, y))
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def sanitise_documents(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the replaced ``spans`` for each input row.

    A span is ``kind, start, end, replacement``, with code point offsets into the original text.
    PII spans come first, ordered by kind and start. Spans of kind ``term`` follow, one for each
    occurrence of a revealing term, even in documents that don't mention its entity. ``terms`` may
    be the output of ``find_revealing_terms`` on another corpus; by default it is computed from
    ``docs``.

    Null text yields an empty string with no spans. Null and duplicate ids pass through.
    """
    terms = find_revealing_terms(docs, policy) if terms is None else terms
    texts_df = docs.select(
        "doc_id", text_or_empty().alias("text"), F.xxhash64("text").alias("text_hash")
    )
    pii_spans = F.transform(
        find_personal_data(F.col("text"), policy.kinds),
        lambda match: _make_span(
            match["kind"], match, F.format_string("[%S]", match["kind"])
        ),
    )
    return (
        lookup_join(
            texts_df, _build_replacement_maps(texts_df, terms), "text_hash", "left"
        )
        .withColumn(
            "spans",
            F.concat(pii_spans, _term_spans(F.col("text"), F.col("replacements"))),
        )
        .select(
            "doc_id",
            _replace_spans(F.col("text"), F.col("spans")).alias("text"),
            "spans",
        )
    )
