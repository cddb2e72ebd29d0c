"""Tests for the Viterbi tokenizer: parity with SentencePiece and encode/decode round trips."""

import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ballspark.llm import queries
from ballspark.llm.pieces import PieceVocabulary
from ballspark.llm.texts import TextBlock
from ballspark.llm.tokenization import (
    DEFAULT_MODEL_FILE,
    Tokenizer,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from ballspark.operators.partitioning import create_local_table
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_docs_df, hypothesis_settings, make_edge_case_docs


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def encode_texts(tokenizer, texts):
    return tokenizer.encode(TextBlock.of(pa.array(texts, pa.string()))).to_pylist()


def make_unigram_model(scores, lossless=True):
    """Build a serialized SentencePiece unigram model from synthetic pieces and their scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    entries = (
        encode_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([24, piece_type])
        for text, score, piece_type in pieces
    )
    byte_fallback = b"\x98\x02\x01"
    remove_extra_whitespaces = bytes([32, not lossless])
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, byte_fallback)
        + encode_field(3, remove_extra_whitespaces)
    )


def test_query_token_ids_match_sentencepiece(spark, folder, standard_texts, library):
    expected = {
        doc_id: (len(ids := library.encode(text)), ids, True)
        for doc_id, text in standard_texts.items()
    }
    assert {
        row[0]: row[1:] for row in queries.token_ids(spark, folder).collect()
    } == expected


def test_pieces_and_random_concatenations_match_sentencepiece(library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    texts = [
        *pieces,
        *(
            "".join(rng.choices(pieces, k=4)).replace(" ", "", rng.randrange(4))
            for _ in range(20_000)
        ),
    ]
    texts += [
        f"a{char * n}{suffix}"
        for char in " =-.a"
        for n in range(70)
        for suffix in ("", "the", " b")
    ]
    assert encode_texts(load_tokenizer(), texts) == library.encode(texts)


def test_very_long_words_match_sentencepiece(library):
    random_chars = "".join(random.Random(0).choices("acgt", k=3000))
    texts = [
        "a" * 200_001,
        "na" * 50_000 + random_chars,
        " " * 100_003 + "x",
        "the" * 30_000,
    ]
    assert encode_texts(load_tokenizer(), texts) == library.encode(texts)


def test_megabyte_without_whitespace_needs_few_vectorized_steps(library, monkeypatch):
    texts = ["".join(random.Random(1).choices("acgt", k=1_000_000))]
    step_counts = []
    original_advance = Tokenizer._advance

    def advance_spy(tokenizer, chars, frontier):
        step_counts.append(len(chars))
        return original_advance(tokenizer, chars, frontier)

    monkeypatch.setattr(Tokenizer, "_advance", advance_spy)
    assert encode_texts(load_tokenizer(), texts) == library.encode(texts)
    assert sum(step_counts) < 10_000


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(0)
    words = [
        rng.choice(["", "▁"]) + "".join(rng.choices("abcé", k=rng.randrange(1, 6)))
        for _ in range(300)
    ]
    model = make_unigram_model(
        {word: -rng.uniform(2, 12) for word in [*"▁abcé", *words]}
    )
    texts = [
        "".join(rng.choices("aabbcé  x語", k=rng.randrange(40))) for _ in range(2000)
    ]
    texts += ["".join(rng.choices("abcé", k=1200)) for _ in range(3)]
    reference = SentencePieceProcessor(model_proto=model)
    tokenizer = Tokenizer(PieceVocabulary.parse(model))
    # Compare sorted IDs because segmentations with the same pieces in a different order have equal scores.
    assert list(map(sorted, encode_texts(tokenizer, texts))) == list(
        map(sorted, reference.encode(texts))
    )
    assert reference.decode(encode_texts(tokenizer, texts)) == texts


def test_rejects_lossy_model():
    with pytest.raises(ValueError, match="decoded exactly"):
        PieceVocabulary.parse(make_unigram_model({"a": -1}, lossless=False))


@hypothesis_settings
@given(
    st.lists(
        st.binary(max_size=12) | st.text("▁ a<s>/\n語").map(str.encode), max_size=5
    )
)
def test_arbitrary_bytes_round_trip(texts):
    tokenizer = load_tokenizer()
    assert (
        list(
            tokenizer.decode(
                tokenizer.encode(TextBlock.of(pa.array(texts, pa.binary())))
            )
        )
        == texts
    )


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_documents_round_trip(spark, rows):
    tokens_df = encode_documents(
        make_docs_df(spark, rows, clashing=True), load_tokenizer()
    )
    decoded_df = decode_documents(tokens_df.drop("text"), load_tokenizer())
    assert_rows_equal(
        decoded_df.select("doc_id", "text", "round_trip"),
        [(doc_id, text or "", True) for doc_id, text in rows],
    )


def test_decodes_null_control_and_invalid_token_ids(spark):
    rows = [
        (None, ""),
        ([1, 2], ""),
        ([-1, None, 10**6], "⁇  ⁇  ⁇ "),
        ([3 + 0xC3], "�"),
    ]
    decoded_df = decode_documents(
        create_local_table(spark, rows, "token_ids array<int>, expected string"),
        load_tokenizer(),
    )
    assert [row.text for row in decoded_df.collect()] == [text for _, text in rows]
