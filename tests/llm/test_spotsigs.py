import random

import pytest
import regex
from pyspark.sql import functions as F

from cratebook.llm import spotsigs
from cratebook.llm.stop_words import ANCHORS, STOP_WORDS
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def compute_signatures(text, chain_length=2, distance=1, window_size=8):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_words, anchors = [], []
    for word in words:
        if word in ANCHORS:
            anchors.append((word, len(content_words) + distance - 1))
        elif word not in STOP_WORDS:
            content_words.append(word)
    valid_anchors = [
        (word, pos) for word, pos in anchors if pos - distance + 1 < len(content_words)
    ]
    window_starts = (
        [0, *(pos - distance + 1 for _, pos in valid_anchors)] if valid_anchors else []
    )
    covered_positions = {
        start + offset for start in window_starts for offset in range(window_size)
    }
    chain_starts = valid_anchors + [
        (None, pos) for pos in range(len(content_words)) if pos not in covered_positions
    ]
    chains = {
        (word, *content_words[pos : pos + chain_length * distance : distance])
        for word, pos in chain_starts
    }
    return chains or {text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize(
    ("length", "distance", "threshold"),
    [(4, 1, 0.8), (3, 2, 0.8), (2, 1, spotsigs.SIMILARITY_THRESHOLD)],
)
def test_compare_texts_returns_jaccard_similarity_of_signatures(
    spark, length, distance, threshold
):
    article = generate_text(1, 300)
    pairs = [(article, apply_random_edits(article, n, n)) for n in (0, 1, 5, 40)]
    pairs += [
        (article, generate_text(2)),
        (article, "Home | Shop | Login\n" + article.upper()),
    ]
    pairs += [
        ("no anchor here at all", "no anchor here"),
        (None, ""),
        ("?!", "!?"),
        ("of of", "of"),
    ]
    texts_df = create_df(spark, "text string, other string", pairs).withColumn(
        "sets", F.lit("extra")
    )
    compared_df = spotsigs.compare_texts(
        texts_df,
        ["other"],
        threshold,
        spotsigs.SpotSigsConfig(chain_length=length, distance=distance),
    )
    for row in compared_df.collect():
        left_sigs, right_sigs = (
            compute_signatures(text, length, distance) for text in row[:2]
        )
        assert (row.other_likeness, row.sets) == (
            jaccard(left_sigs, right_sigs),
            "extra",
        )
        assert row.other_matches == (jaccard(left_sigs, right_sigs) >= threshold)
        assert len(row.fingerprint) == 16 * len(left_sigs)
        assert (row.fingerprint == row.other_fingerprint) == (left_sigs == right_sigs)


def test_matches_shingle_near_duplicates_but_not_unrelated_texts(spark):
    texts = [generate_text(n, 200 + 5 * n) for n in range(100)]
    candidates = [
        (text, apply_random_edits(text, n, len(text.split()) // 50), texts[n - 1])
        for n, text in enumerate(texts)
    ]
    near_duplicates = [
        row for row in candidates if 0.8 <= jaccard(*map(shingles, row[:2])) < 0.85
    ]
    assert len(near_duplicates) > 50
    texts_df = create_df(
        spark, "text string, copy string, unrelated string", near_duplicates
    )
    compared_df = spotsigs.compare_texts(texts_df, ["copy", "unrelated"])
    assert set(
        collect_rows(compared_df.select("copy_matches", "unrelated_matches"))
    ) == {(True, False)}


def test_footer_does_not_dominate_similarity_of_text_without_anchors(spark):
    body, unrelated_body = (
        " ".join(f"{prefix}{n}" for n in range(200)) for prefix in ("row", "cell")
    )
    footer = "This is the end of the page"
    texts = [
        (f"{body} {footer}", body, f"{unrelated_body} {footer}"),
        (
            f"{footer} {body}",
            f"{footer} {apply_random_edits(body, 0, 3)}",
            f"{footer} {unrelated_body}",
        ),
    ]
    texts_df = create_df(spark, "text string, copy string, unrelated string", texts)
    for row in spotsigs.compare_texts(texts_df, ["copy", "unrelated"]).collect():
        assert row.copy_matches and row.unrelated_likeness < 0.05


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_finds_same_clusters_as_brute_force(spark, threshold):
    rng, texts = random.Random(0), []
    for seed in range(12):
        versions = [generate_text(seed, rng.choice([12, 60, 200]))]
        for _ in range(12):
            edited_text = apply_random_edits(
                rng.choice(versions), rng.random(), rng.choice([0, 1, 3, 9])
            )
            versions.append(
                edited_text[: int(len(edited_text) * rng.choice([1, 1, 0.85, 0.6]))]
            )
        texts += versions
    rows = make_document_rows(texts) + make_edge_case_rows()
    signature_sets = [compute_signatures(row[1]) for row in rows]
    adjacency = {
        a: [b for b, y in enumerate(signature_sets) if jaccard(x, y) >= threshold]
        for a, x in enumerate(signature_sets)
    }
    cluster_ids = brute_force.connected_components(adjacency)

    def get_min_doc_id(row_index):
        ids = (
            row[0]
            for i, row in enumerate(rows)
            if cluster_ids[i] == cluster_ids[row_index]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    clusters_df = spotsigs.near_duplicate_classes(
        create_documents_df(spark, rows), threshold
    )
    assert_same_rows(
        collect_rows(clusters_df),
        [(row[0], get_min_doc_id(i)) for i, row in enumerate(rows)],
    )


@pytest.mark.parametrize(
    ("threshold", "n_own"), [(0.8, 15), (spotsigs.SIMILARITY_THRESHOLD, 20)]
)
def test_prunes_candidate_pairs_that_share_only_a_long_quote(
    spark, monkeypatch, threshold, n_own
):
    pair_counts = []
    original_matches = spotsigs._matches

    def spy_on_matches(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_matches(pairs_df, *args)

    def make_anchored_text(prefix, count):
        return " ".join(f"the {prefix}x{n}" for n in range(count))

    monkeypatch.setattr(spotsigs, "_matches", spy_on_matches)
    texts = [
        f"{make_anchored_text(n, n_own)} {make_anchored_text('quoted', 100 - n_own)}"
        for n in range(400)
    ]
    clusters_df = spotsigs.near_duplicate_classes(
        create_documents_df(spark, make_document_rows(texts)), threshold
    )
    assert sorted(collect_rows(clusters_df)) == [(n, n) for n in range(len(texts))]
    assert sum(pair_counts) < 10 * len(texts)


def test_empty_input_returns_no_rows(no_documents):
    assert spotsigs.near_duplicate_classes(no_documents).collect() == []
