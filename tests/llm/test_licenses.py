"""License detection tests. The surrounding text and the license edits are synthetic."""

import random
import re

import numpy as np
import pytest

from cratebook.llm import licenses, queries
from cratebook.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

MIT = " ".join(TEMPLATES[0].text.split())


def test_detects_every_template_without_false_positives(spark):
    texts = [
        f"{generate_text(n)} 🌙\n{template.text.upper()}\n{generate_text(-n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    matches_df = licenses.scan_licenses(
        create_documents_df(spark, make_document_rows(texts) + make_edge_case_rows())
    )
    assert_same_rows(
        collect_rows(matches_df.select("doc_id", "license", "form", "coverage")),
        [
            (n, template.license, template.form, 1.0)
            for n, template in enumerate(TEMPLATES)
        ],
    )


def test_spans_exclude_modified_text(spark):
    before, after = MIT.split(" THE AUTHORS OR COPYRIGHT HOLDERS ")
    text = f"🌙 é {before} Example Incorporated of Somewhere, East, Nowhere {after} {generate_text(1)}"
    [match] = licenses.scan_licenses(
        create_documents_df(spark, [(None, text)] * 2)
    ).collect()
    assert [text[start:end] for start, end in match.spans] == [
        before,
        after.rstrip("."),
    ]
    assert (match.doc_id, match.license, match.start) == (None, "MIT", 4)
    assert 0.96 < match.coverage < 0.98


def test_matches_notices_and_excerpts_but_not_short_or_cross_document_fragments(spark):
    texts = ["All rights reserved. " * 3 + "Released under the MIT License", MIT[:400]]
    texts += [
        "Licensed under the Apache",
        "License, Version 2.0",
        "under the MIT bridge",
        MIT[:100],
    ]
    matches_df = licenses.scan_licenses(
        create_documents_df(spark, make_document_rows(texts), 1).sortWithinPartitions(
            "doc_id"
        )
    )
    starts = sorted(collect_rows(matches_df.select("doc_id", "start")))
    assert starts == [(0, 0), (0, 21), (0, 42), (0, 63), (1, 0)]


def test_partial_matches_report_coverage(spark):
    words = re.findall(r"\w+", MIT)
    grant = MIT.partition("THE SOFTWARE IS PROVIDED")[0]
    coverage_by_excerpt = {grant: len(re.findall(r"\w+", grant)) / len(words)}
    coverage_by_excerpt |= {
        " ".join(words[i : i + 30]): 30 / len(words) for i in range(len(words) - 29)
    }
    coverage_by_excerpt |= {
        f"{verb} under the MIT License": 0.8 for verb in ("Distributed", "Available")
    }
    non_matches = ["Licensed under the Example License", "Some rights reserved"]
    # Padding prevents a stop word in the surrounding text from aligning as an extra license word.
    padding = " x " * 10
    texts = [
        padding.join([generate_text(n), excerpt, generate_text(-n)])
        for n, excerpt in enumerate([*coverage_by_excerpt, *non_matches])
    ]
    matches_df = licenses.scan_licenses(
        create_documents_df(spark, make_document_rows(texts))
    )
    assert_same_rows(
        collect_rows(matches_df.select("doc_id", "license", "coverage")),
        [
            (n, "MIT", coverage)
            for n, coverage in enumerate(coverage_by_excerpt.values())
        ],
    )


def test_detects_all_license_lines_in_sample_corpus(spark, medium_dir):
    lines_df = queries.read_documents(spark, medium_dir).selectExpr(
        "doc_id", "explode(split(text, '\n'))"
    )
    expected_df = lines_df.filter(
        "col RLIKE '(?i)(licensed|released) under|rights reserved'"
    )
    matches_df = queries.license_matches(spark, medium_dir)
    assert_same_rows(
        collect_rows(matches_df.select("doc_id")),
        collect_rows(expected_df.select("doc_id")),
    )


def test_substring_at_guarantee_threshold_shares_a_fingerprint():
    rng = np.random.default_rng(0)
    for _ in range(200):
        letters = rng.integers(97, 123, 100, np.uint16)
        substring = letters[40 : 40 + licenses.NGRAM_SIZE + licenses.WINDOW_SIZE - 1]
        [fingerprint], all_fingerprints = (
            licenses.winnow(substring)[0],
            licenses.winnow(letters)[0],
        )
        assert fingerprint in all_fingerprints and len(all_fingerprints) < 45


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(0)
    for _ in range(100):
        template, words = (rng.choices("abc", k=rng.randrange(12)) for _ in range(2))
        scores = np.zeros((len(template) + 1, len(words) + 1), int)
        for i, j in np.ndindex(len(template), len(words)):
            diagonal = scores[i, j] + (2 if template[i] == words[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        assert licenses.align(template, words, 0, 12)[0] == scores.max()


def test_rejects_template_too_short_to_detect(no_documents):
    with pytest.raises(ValueError, match="letters"):
        licenses.scan_licenses(no_documents, [LicenseTemplate("X", "notice", "MIT")])


def test_empty_input_returns_no_rows(no_documents):
    assert licenses.scan_licenses(no_documents).collect() == []
