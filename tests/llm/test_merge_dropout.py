from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from boxledger.llm.jobs import PIECE_BPE_FILE, dropout_encodings, read_corpus_table
from boxledger.llm.merge_dropout import (
    decode_ids,
    encode_with_dropout,
    load_pieces,
    survives,
)
from boxledger.llm.tokens import tokenizer_file
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents_with_ids,
    prose,
)

_PARTS = st.sampled_from(
    [*"  \nae-é東😀", "the", "tion", "=" * 30, "ab" * 15, " " * 25]
)
_TEXTS = st.lists(
    st.lists(_PARTS, max_size=8).map("".join) | st.text(max_size=20), max_size=3
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_BPE_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def encode(model_file, texts: list[str], dropout: float) -> list[list[int]]:
    pieces = load_pieces(model_file.read_bytes())
    ids, offsets = pieces.encode(texts, np.full(len(texts), 77), dropout)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_encode(model, text: str, dropout: float) -> list[int]:
    """Encode with naive BPE-dropout, rescanning the text for the best merge at every step."""
    symbols = list(enumerate((text and f" {text}").replace(" ", "\u2581")))
    position_seeds = np.arange(len(symbols), dtype=np.uint64) + np.uint64(77)
    skipped = set()
    while True:
        candidates = [
            (-model.get_score(piece), start, piece, i)
            for i, ((start, left), (_, right)) in enumerate(pairwise(symbols))
            if (piece := model.piece_to_id(left + right)) > 258
            and (start, piece) not in skipped
        ]
        if not candidates:
            break
        _, start, piece, i = min(candidates)
        if survives(position_seeds, dropout, np.array([start]), np.array([piece]))[0]:
            symbols[i : i + 2] = [(start, model.id_to_piece(piece))]
        else:
            skipped.add((start, piece))
    with_byte_fallback = (
        (
            [piece]
            if model.piece_to_id(piece)
            else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
        for _, piece in symbols
    )
    return [
        model.piece_to_id(piece) for pieces in with_byte_fallback for piece in pieces
    ]


@settings(deadline=None, max_examples=200)
@given(_TEXTS)
def test_zero_dropout_matches_sentencepiece(model_file, model, texts):
    texts = [text.replace("\u2581", "") for text in texts]
    assert encode(model_file, texts, 0) == [model.encode(text) for text in texts]


@settings(deadline=None, max_examples=100)
@given(_TEXTS, st.sampled_from([0.1, 0.5, 1]))
def test_dropout_matches_reference_implementation(model_file, model, texts, dropout):
    texts = [text.replace("\u2581", "") for text in texts]
    expected = [reference_encode(model, text, dropout) for text in texts]
    assert encode(model_file, texts, dropout) == expected


@settings(deadline=None, max_examples=100)
@given(_TEXTS, st.integers(1, 40))
def test_chunking_does_not_change_token_ids(model_file, texts, chunk_size):
    pieces = load_pieces(model_file.read_bytes())
    row_keys = np.arange(len(texts)) * 999 - 5
    unchunked = pieces.encode(texts, row_keys, 0.3)
    chunked = pieces.encode(texts, row_keys, 0.3, chunk_size)
    assert all(map(np.array_equal, unchunked, chunked))


def test_merges_are_skipped_at_dropout_rate(model_file):
    (ids,) = encode(model_file, [" ".join("a" * 20_000)], 0.1)
    assert len(ids) == pytest.approx(22_000, rel=0.01)


def test_edge_case_texts_round_trip(spark, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        "  a \u2581 b <s> <0x41> \ufeff",
        prose(60_000, 1),
        "ha" * 20_000,
    ]
    encoded_df = encode_with_dropout(documents(spark, texts), model_file, dropout=0.3)
    decoded_df = decode_ids(encoded_df.drop("text"), model_file).where("lossless")
    assert collect_by_id(decoded_df, "text") == [text or "" for text in texts]


def test_encoding_is_deterministic_per_seed_and_key(spark, model_file):
    text = prose(100, 1)
    docs_df = make_documents_with_ids(
        spark, [(1, text), (1, text), (2, text), (None, text)]
    )
    docs_df = docs_df.withColumns({"ids": lit("mine"), "lossless": lit(3)})

    def collect_encodings(df, seed: int) -> set:
        rows = encode_with_dropout(df, model_file, seed=seed).collect()
        assert [row.lossless for row in rows] == [True] * 4
        return {tuple(row.ids) for row in rows}

    baseline = collect_encodings(docs_df, 0)
    assert len(baseline) == 3
    assert collect_encodings(docs_df.coalesce(1), 0) == baseline
    assert not collect_encodings(docs_df, 1) & baseline


def test_decoding_handles_invalid_ids(spark, model_file, model):
    truncated_utf8_ids = [model.piece_to_id("<0xC3>")]
    id_lists = [
        None,
        [],
        [1, *model.encode("fine"), 2],
        [-1, None, 10**6],
        truncated_utf8_ids,
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    assert collect_by_id(decode_ids(df, model_file), "text") == [
        "",
        "",
        "fine",
        "\ufffd" * 3,
        "\ufffd",
    ]


def test_empty_input(spark, model_file):
    assert decode_ids(
        encode_with_dropout(documents(spark, []), model_file), model_file
    ).isEmpty()


def test_sentencepiece_decodes_sample_corpus(spark, sample_dir, model):
    encoded_df = dropout_encodings(spark, sample_dir)
    assert get_physical_plan(encoded_df).count("in_slices(") == 1
    texts = collect_by_id(read_corpus_table(spark, sample_dir, "documents"), "text")
    assert model.decode(collect_by_id(encoded_df, "ids")) == texts
