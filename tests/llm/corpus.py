"""Small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "text_hash",
        "line_hash",
        "doomed",
        "before",
        "after",
        "fingerprint",
        "group",
        "size",
    ),
    *(
        "copies",
        "key",
        "verdict",
        "spans",
        "term",
        "start",
        "id",
        "sets",
        "node",
        "a.b",
        "c d",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STOP_WORDS = "the a is of and to in was".split()


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return tokenize((text or "").translate(_LOWER))


def generate_text(seed, n_words=80, vocabulary=5000):
    """Generate lines of synthetic words, about a third of which are stop words."""
    rng = random.Random(seed)

    def generate_word():
        digits = str(rng.randrange(vocabulary) + 10_000)
        synthetic_word = "".join("bodunikaler"[int(digit)] for digit in digits)
        return rng.choice(_STOP_WORDS) if rng.random() < 0.35 else synthetic_word

    return "".join(
        generate_word() + rng.choice("\n" + " " * 14) for _ in range(n_words)
    ).strip()


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_document_rows(texts, n_sources=7):
    return [(n, text, "en", f"site{n % n_sources}") for n, text in enumerate(texts)]


def make_edge_case_rows():
    """Build edge cases: nulls in each column, empty, blank and long texts, duplicate ids and rows."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "É É é İ ẞ",
        "a\u00a0b\u2003c\x1cd",
    ]
    texts += [
        "\ufeff🌙 \0 🌙🌙\r\nx\r\n",
        "x" * 50_000,
        "7" * 20_000,
        generate_text("long", 30_000),
    ]
    rows = [(-n - 1, text, "en", "odd") for n, text in enumerate(texts)]
    rows += [
        (None, generate_text("no id"), "en", "odd"),
        (2**62, generate_text("no source"), None, None),
    ]
    rows += [(900, generate_text("twice"), "en", "odd")] * 2 + [
        (900, generate_text("same id"), "xx", "")
    ]
    return rows


def create_documents_df(spark, rows, partitions=3):
    """Create a repartitioned documents DataFrame with ``CONFLICTING_COLUMNS`` added."""
    docs = create_df(spark, DOCUMENTS_DDL, rows).repartition(partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def assert_agrees_with_sql(result, query, **tables):
    """Assert that ``result`` matches a DuckDB query on the columns that the query returns."""
    with duckdb.connect() as connection:
        for name, path in tables.items():
            connection.read_parquet(path).create_view(name)
        expected = connection.sql(query)
        assert_same_rows(
            collect_rows(result.select(expected.columns)), expected.fetchall()
        )
