import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cratebook.llm import queries, simhash
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    tokenize_lowercase,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    return brute_force.connected_components(
        {
            a: [b for b in fingerprints if (a ^ b).bit_count() <= max_distance]
            for a in fingerprints
        }
    )


def test_fingerprints_and_groups_agree_with_brute_force(spark, corpus_dir):
    docs = [
        (row.doc_id, fingerprint(row.text))
        for row in queries.read_documents(spark, corpus_dir).collect()
    ]
    cluster_ids = cluster_by_hamming_distance({value for _, value in docs})

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in docs
                if cluster_ids[other] == cluster_ids[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in docs
    ]
    assert_same_rows(collect_rows(queries.simhash_groups(spark, corpus_dir)), expected)


def test_grouping_handles_transitive_matches_and_oversized_buckets(spark):
    rng, fingerprints = random.Random(0), {0}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4]))
            )
            fingerprints.add(value)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(40, 64), 6)) for _ in range(300)
    }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    groups_df = simhash.group_fingerprints(
        create_df(spark, "fingerprint bigint", zip(signed_fingerprints)), cell_size=8
    )
    expected = cluster_by_hamming_distance(fingerprints)
    group_pairs = {
        (expected[value % 2**64], group) for value, group in collect_rows(groups_df)
    }
    assert (
        len(group_pairs)
        == len(set(expected.values()))
        == len({group for _, group in group_pairs})
    )


@pytest.mark.parametrize("n_cells", [0, 500, 10**6, 10**9])
def test_any_three_bit_flips_preserve_at_least_one_bucket_key(n_cells):
    masks = simhash.build_bucket_masks(n_cells, 3)
    assert all(mask < 2**64 and 2 ** mask.bit_count() >= n_cells for mask in masks)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    article = generate_text(0, 3000)
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            [apply_random_edits(article, 1, 1), article, article.upper()]
        )
        + make_edge_case_rows(),
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    rows = collect_rows(docs_df)
    cluster_ids = cluster_by_hamming_distance({fingerprint(row[1]) for row in rows})
    rows_by_id_desc = sorted(
        rows, key=lambda row: (row[0] is None, row[0]), reverse=True
    )
    expected = {cluster_ids[fingerprint(row[1])]: row for row in rows_by_id_desc}
    assert deduplicated_df.columns == docs_df.columns and len(expected) == len(rows) - 6
    assert_same_rows(collect_rows(deduplicated_df), list(expected.values()))


def test_empty_input_returns_no_rows(no_documents):
    assert simhash.drop_near_duplicates(no_documents).collect() == []
