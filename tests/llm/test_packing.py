import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cratebook.llm import packing, queries, tokens
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_word_encoder_matches_full_text_tokenization(definition, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 20)
    rng = random.Random(0)
    encoder = tokens.WordEncoder(definition)
    fragments = [
        *"aZ9.'s \t\n\v\u00a0\u2003\x1c\u0301ΣİÅ🌙한\0",
        "<|endoftext|>",
        "don't",
        "  ",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(100)
        ]
        encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_stem_encoder_matches_full_text_tokenization(definition, ids_of, monkeypatch):
    """The fuzzed texts are synthetic."""
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 20)
    rng = random.Random(0)
    encoder = tokens.StemEncoder(definition)
    fragments = [
        *"aZ9.,<|>'sßÉ× \n\u00a0\x1c\u0301Σİ🌙\0",
        "<|endoftext|>",
        "endoftext",
        "don't",
        " Rain",
    ]
    latin_texts = [f"{c} A{c} {c}b{c}. a.{c}" for c in map(chr, range(0x180))]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    for texts in (["", " "], latin_texts, fuzzed_texts, ["a"], ["a"], ["..."]):
        encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_stem_is_encoded_once_regardless_of_case_and_punctuation(
    definition, monkeypatch
):
    encoder = tokens.StemEncoder(definition)
    seen_stems = []
    original_encode = encoder._encode_stems
    monkeypatch.setattr(
        encoder,
        "_encode_stems",
        lambda stems: seen_stems.extend(stems) or original_encode(stems),
    )
    encoder.encode(pa.array(["Rain, rain. RAIN sun"]))
    encoder.encode(pa.array(["rain?! Sun;"]))
    assert seen_stems == ["rain", "sun"]


def test_every_token_is_packed_once_and_sequences_are_nearly_full(
    spark, small_dir, ids_of
):
    docs = queries.read_documents(spark, small_dir).collect()
    expected_ids = {doc.doc_id: ids_of(doc.text) + [1] for doc in docs}
    pieces = []
    packed_counts = Counter()
    for piece in queries.packed_pieces(spark, small_dir).orderBy("start").collect():
        ids = np.array(expected_ids[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        pieces.append(piece)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    assert all(2032 <= length <= 2048 for length in sequence_lengths(pieces)[1:])


def test_partial_sequences_merge_hierarchically_and_edge_case_rows_keep_all_tokens(
    spark, definition, ids_of
):
    rows = (
        make_document_rows(generate_text(n, n % 40) for n in range(150))
        + make_edge_case_rows()
    )
    config = packing.PackingConfig(
        capacity=128, open_windows=4, max_padding=2, merge_width=2
    )
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows, partitions=5), definition, 7, config
    )
    pieces = packed_df.collect()
    assert all(126 <= length <= 128 for length in sequence_lengths(pieces)[1:])

    sequences = dict(
        collect_rows(
            packing.assemble_sequences(packed_df, config).drop("piece_lengths")
        )
    )
    packed_tokens = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        assert len(ids).bit_count() == 1
        piece_tokens = ids[piece.offset : piece.offset + piece.length].tolist()
        packed_tokens.update(
            (piece.doc_id, *token) for token in enumerate(piece_tokens, piece.start)
        )
    expected = (
        (row[0], *token) for row in rows for token in enumerate(ids_of(row[1]) + [7])
    )
    assert packed_tokens == Counter(expected)


def test_packing_uses_best_fit_and_closes_fullest_window(spark, definition):
    sizes = [5, 7, 2, 6, 4, 3]
    docs_df = create_documents_df(
        spark, make_document_rows("a " * (size - 1) for size in sizes), partitions=1
    )
    config = packing.PackingConfig(capacity=10, open_windows=2, max_padding=10)
    packed_df = packing.pack_documents(
        docs_df.sortWithinPartitions("doc_id"), definition, 1, config
    )
    sequences = defaultdict(list)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        sequences[piece.sequence_id].append(piece.length)
    assert list(sequences.values()) == [[7, 2], [6, 4], [5, 3]]


def test_empty_input_returns_no_rows(no_documents):
    assert queries.pack_for_training(no_documents).collect() == []
