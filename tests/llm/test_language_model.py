import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm import queries
from cratebook.llm.language_model import parcels, seating
from cratebook.llm.language_model.fit import TrainingConfig, fit_model
from cratebook.llm.language_model.score import score_documents
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    tokenize_lowercase,
    make_document_rows,
    generate_text,
)

KEYS = seating.mix_hash(np.arange(40_000), 0)
PRIOR = seating.PitmanYorPrior(discount=0.7, strength=2.0)
TEXTS = [generate_text(n, 30, vocabulary=12) + f" rare{n % 5}" for n in range(60)] + [
    None,
    "",
]
FAST_SAMPLING_PARAMS = {"burn_in": 0, "samples": 2}


def tokenize_with_eos(text):
    return [*tokenize_lowercase(text), " "]


def test_pack_and_unpack_round_trip_arrays():
    arrays = [[], [0, -1, 2**32 - 1, 2**32, 2**63 - 1, -(2**63)], list(range(1000)), []]
    payload = pa.scalar(parcels.pack(*map(np.array, arrays)))
    assert [array.tolist() for array in parcels.unpack(payload)] == arrays


@pytest.mark.parametrize("shape", [0.3, 1.0, 40.0])
def test_gamma_variates_have_expected_mean_and_variance(shape):
    samples = seating.draw_gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


def test_gibbs_table_counts_converge_to_chinese_restaurant_process():
    n_customers, rng = 30, np.random.default_rng(0)
    sequential_tables = np.ones(len(KEYS))
    for n_seated in range(1, n_customers):
        sequential_tables += rng.random(len(KEYS)) < PRIOR.parent_share(
            sequential_tables, n_seated
        )

    gibbs_tables = np.ones(len(KEYS), np.int64)
    for sweep in range(40):
        new_table_rate = PRIOR.draw_openness(
            gibbs_tables, seating.mix_hash(KEYS, 2 * sweep)
        )
        gibbs_tables = PRIOR.draw_tables(
            np.full(len(KEYS), n_customers),
            new_table_rate,
            seating.mix_hash(KEYS, 2 * sweep + 1),
        )
    assert (gibbs_tables.mean(), gibbs_tables.std()) == pytest.approx(
        (sequential_tables.mean(), sequential_tables.std()), rel=0.02
    )


@pytest.mark.parametrize("rate", [0.01, 3.0, 40.0, 2000.0])
def test_large_count_approximation_matches_exact_sampler(rate, monkeypatch):
    args = np.full(4000, 250), np.full(4000, rate), KEYS[:4000]
    exact = PRIOR.draw_tables(*args)
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 10)
    approximate = PRIOR.draw_tables(*args)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.02, abs=0.3)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.2)


def test_counts_are_exact_and_held_out_scores_beat_add_one_smoothing(spark, corpus_dir):
    docs = [
        (
            row.doc_id,
            row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 7 == 2,
            tokenize_with_eos(row.text),
        )
        for row in queries.read_documents(spark, corpus_dir).collect()
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    n_tokens = counts.total()

    def build_expected_row(doc_id, held_out, tokens):
        base_score = sum(
            math.log10((counts[x] + 1) / (n_tokens + len(counts) + 1)) for x in tokens
        )
        return (
            doc_id,
            held_out,
            len(tokens),
            sum(x in counts for x in tokens),
            n_tokens,
            base_score,
        )

    scored_rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:6] for row in scored_rows], [build_expected_row(*doc) for doc in docs]
    )
    assert all(row.score < 0 for row in scored_rows)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model that treats nearly all n-grams as rare and routes them to shards in several hops."""
    config = TrainingConfig(
        shard_tokens=150, max_shared=30, fan_out=3, **FAST_SAMPLING_PARAMS
    )
    return fit_model(create_documents_df(spark, make_document_rows(TEXTS)), config)


def predict_probabilities(spark, model, texts):
    scored_df = score_documents(
        create_documents_df(spark, make_document_rows(texts)), model
    ).orderBy("doc_id")
    return 10 ** np.ravel(collect_rows(scored_df.select("score")))


def test_text_probabilities_sum_to_one(spark, model):
    words = [*{word for text in TEXTS for word in tokenize_lowercase(text)}, "unknown"]
    probs = predict_probabilities(
        spark, model, ["", *words, *(f"{a} {b}" for a in words for b in words)]
    )
    empty_prob, one_word_probs, two_word_probs = np.split(probs, [1, 1 + len(words)])
    # In a bigram model, p(a b c) = p(a b) p(b c) / p(b), so longer texts form a geometric series.
    transitions = two_word_probs.reshape(len(words), -1) / one_word_probs[:, None]
    probs_by_last_word = one_word_probs @ np.linalg.inv(
        np.eye(len(words)) - transitions
    )
    assert empty_prob[0] + probs_by_last_word.sum() == pytest.approx(1, 1e-3)


def test_texts_with_same_id_and_crc32_are_scored_separately(spark, model):
    # Constructed CRC-32 collision, as expected among roughly 100,000 texts sharing an ID.
    texts = "fafxaxxu", "rot hix baq"
    assert len({zlib.crc32(text.encode()) for text in texts}) == 1
    rows = [(doc_id, text) for doc_id in (None, 0, 7, 7) for text in texts]
    scored_df = score_documents(create_documents_df(spark, rows), model).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        collect_rows(scored_df),
        [(doc_id, len(tokenize_with_eos(text))) for doc_id, text in rows],
    )


def test_model_is_independent_of_partitioning_and_sharding(spark, model):
    unsharded_model = fit_model(
        create_documents_df(spark, make_document_rows(TEXTS), partitions=1),
        TrainingConfig(**FAST_SAMPLING_PARAMS),
    )
    texts = [*TEXTS, "the unknown rare1 rare2"]
    np.testing.assert_allclose(
        *(predict_probabilities(spark, x, texts) for x in (model, unsharded_model)),
        rtol=1e-4,
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark, no_documents):
    empty_model = fit_model(no_documents, TrainingConfig(burn_in=0, samples=1))
    assert score_documents(no_documents, empty_model).collect() == []
    scored_df = score_documents(
        create_documents_df(spark, make_document_rows(["two words"])), empty_model
    )
    assert collect_rows(scored_df) == [(0, 3, 0, 0.0, 0.0, 1.0)]


def test_model_fit_on_one_null_text_has_one_observation_per_context(spark):
    config = TrainingConfig(PRIOR, PRIOR, burn_in=0, samples=1)
    model = fit_model(create_documents_df(spark, make_document_rows([None])), config)
    discounted_prob, backoff_weight = 0.3 / 3, 2.7 / 3
    assert predict_probabilities(spark, model, [""]) == pytest.approx(
        discounted_prob + backoff_weight * (discounted_prob + backoff_weight / 2)
    )
