"""PII redaction tests. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cratebook.llm import queries, sanitise
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text):
    """Find PII spans with Python's `re`, using unoptimised versions of the four patterns."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    required_chars = {"email": "@", "ip": "."}
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if required_chars.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_pii_spans_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.org",
        "x.y+z@mail.example.com",
        "@",
        "_",
        "%",
        ".",
        "-",
        " ",
        "🌙",
        "é",
        "\n",
        "+",
    ]
    fragments += [
        "10.0.0.1",
        "1.2.3.256",
        "0" * 30 + "7.1.1.1",
        "4111 1111 1111 1111",
        "4111111111111112",
    ]
    fragments += ["+1 (555) 010-9999", "+12", "5", "+378282246310005"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    rows = (
        make_document_rows([*texts, "é a@b.org " * 2000, "a@b" + ".c" * 9000])
        + make_edge_case_rows()
    )
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text, *_):
        spans = find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    actual = collect_rows(queries.personal_data_spans(spark, str(tmp_path)))
    without_terms = [(*row[:6], re.sub(",?term:.*", "", row[6])) for row in actual]
    assert_same_rows(without_terms, [build_expected_row(*row) for row in rows])


@pytest.fixture(scope="module")
def corpus(spark):
    """Two names co-occur with a single email address; the second shares a prefix with other words."""
    mentions = [
        f"{generate_text(n, 9)} Zyxwell Bokunder, jo@example.com {generate_text(-n, 9)}"
        for n in range(1, 21)
    ]
    duplicates = [f"Quibble kim@example.com {generate_text(0, 9)}"] * 10
    background_texts = [f"{generate_text(n, 40)} bokalo" for n in range(100, 400)]
    return create_documents_df(
        spark,
        make_document_rows(
            ["🌙 ZYXWELL met Bokunder.", *mentions, *duplicates, *background_texts]
        ),
    )


def compute_text_fingerprint(text):
    terms = re.findall(r"\w+", text.lower().replace("jo@example.com", ""))
    term_hashes = [xxhash.xxh64_intdigest(term.encode(), 42) for term in terms]
    bigram_hashes = [
        xxhash.xxh64_intdigest(term.encode(), seed)
        for seed, term in zip(term_hashes, terms[1:])
    ]
    return min(value ^ 2**63 for value in [*bigram_hashes, term_hashes[-1]])


def test_terms_that_repeatedly_cooccur_with_an_entity_are_revealing(corpus):
    n_cooccurrences = len(
        {
            compute_text_fingerprint(row.text)
            for row in corpus.collect()
            if "jo@" in row.text
        }
    )
    information_content = math.log((corpus.count() + 1) / n_cooccurrences)
    disclosure = (
        information_content + math.log(n_cooccurrences / (n_cooccurrences + 1))
    ) / information_content
    assert_same_rows(
        collect_rows(sanitise.find_revealing_terms(corpus)),
        [("zyxwell", disclosure, "[REMOVED]"), ("bokunder", disclosure, "bok*")],
    )


def test_revealing_terms_are_redacted_everywhere_and_other_texts_are_unchanged(corpus):
    before = dict(collect_rows(corpus.select("doc_id", "text")))
    after = {row.doc_id: row for row in sanitise.sanitise_documents(corpus).collect()}
    assert after[0].text == "🌙 [REMOVED] met bok*."
    assert [span[:3] for span in after[0].spans] == [("term", 2, 9), ("term", 14, 22)]
    assert (
        after[1].text
        == f"{generate_text(1, 9)} [REMOVED] bok*, [EMAIL] {generate_text(-1, 9)}"
    )
    assert after[21].text.startswith("Quibble [EMAIL] ")
    assert all(
        (after[n].text, after[n].spans) == (before[n], [])
        for n in range(31, len(before))
    )


def test_revealing_terms_are_detected_at_any_distance_from_entity(spark):
    signature = f"{generate_text('signature', 30)} jo@example.com"
    distant_mentions = [
        f"Zyxwell {generate_text(n, 300)} {signature}" for n in range(6)
    ]
    mixed_distance_mentions = [
        f"Quibble {generate_text(n, 300 if n > 13 else 6)} 10.0.0.1"
        for n in range(10, 30)
    ]
    name_in_email_mentions = [
        f"Vexley {generate_text(n, 300)} vexley@example.org" for n in range(30, 36)
    ]
    duplicates = [f"Wumpus {generate_text(40, 300)} kim@example.net"] * 6
    single_mention = [
        f"Yarrow {' 10.0.0.2 '.join(generate_text(n, 60) for n in range(41, 46))}"
    ]
    background_texts = [
        f"{generate_text(n, 40)} {generate_text('signature', 30)}"
        for n in range(100, 200)
    ]
    # Add texts with the full synthetic vocabulary so that none of its words is flagged by chance.
    background_texts += [
        " ".join(sorted(set(generate_text("everything", 100_000).split())))
    ] * 20
    texts = [
        *distant_mentions,
        *mixed_distance_mentions,
        *name_in_email_mentions,
        *duplicates,
        *single_mention,
        *background_texts,
    ]
    terms_df = sanitise.find_revealing_terms(
        create_documents_df(spark, make_document_rows(texts))
    )
    assert_same_rows(
        collect_rows(terms_df.select("term", "disclosure")),
        [("zyxwell", 1.0), ("quibble", 1.0), ("vexley", 1.0)],
    )


def test_overlapping_spans_are_fully_redacted(spark):
    texts = [
        "to jo@example.com.",
        "+378282246310005!",
        "a@b.1.2.3.4 111111111111111 z",
        None,
    ]
    terms_df = create_df(
        spark, "term string, replacement string", [("example", "exa*")]
    )
    sanitised_df = sanitise.sanitise_documents(
        create_df(spark, DOCUMENTS_DDL, make_document_rows(texts)), terms=terms_df
    )
    assert collect_rows(
        sanitised_df.orderBy("doc_id").select("text", F.size("spans"))
    ) == [
        ("to [EMAIL].", 2),
        ("[PHONE]!", 2),
        ("[EMAIL][CARD] z", 3),
        ("", 0),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert sanitise.sanitise_documents(no_documents).collect() == []
