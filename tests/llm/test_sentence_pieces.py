import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tierwise.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    SentencePieceModel,
)
from tierwise.llm.sentence_pieces import decode, encode, load_transducer
from tierwise.llm.transducer import compile_transducer

EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"aet \n\t\r.=é梦😀▁\x00", "    ", "the", "ing", "<s>", "<0x41>"])
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS.map("".join) | st.text(), max_size=30)


def encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a protobuf field. The tag and the integer value or length must be one-byte varints."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    return bytes([field_number << 3 | 2, len(value)]) + value


def piece(text: str, score: float = 0, kind: int = NORMAL) -> bytes:
    return encode_protobuf_field(
        1,
        encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + encode_protobuf_field(3, kind),
    )


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(transducer, library, texts):
    token_ids = transducer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert transducer.decode(token_ids).to_pylist() == [
        library.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_concatenated_pieces_and_long_runs_match_sentencepiece(transducer, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(259, library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=5)).replace("▁", "") for _ in range(5_000)]
    texts += [
        pattern * count + "x"
        for pattern in (" ", "=", "-", "ab")
        for count in range(70)
    ]
    texts += [*pieces, "a" * 100_000, generate_text(rng, 3_000).replace(" ", "")]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    ("kind", "adds_prefix", "trims"), [(UNIGRAM, 1, 1), (BPE, 0, 1), (UNIGRAM, 0, 0)]
)
def test_model_types_and_normalizer_options_match_sentencepiece(
    kind, adds_prefix, trims
):
    # Hand-written test vocabulary.
    scores = {
        "▁": -2.1,
        "a": -1.3,
        "b": -1.7,
        "ab": -2.45,
        "ba": -3.6,
        "▁a": -1.95,
        "aba": -3.23,
    }
    model_proto = piece("<unk>", kind=UNKNOWN) + b"".join(
        map(piece, scores, scores.values())
    )
    model_proto += encode_protobuf_field(
        2, encode_protobuf_field(3, kind)
    ) + encode_protobuf_field(
        3, encode_protobuf_field(3, adds_prefix) + encode_protobuf_field(4, trims)
    )
    rng = random.Random(2)
    texts = ["".join(rng.choices("aab ", k=rng.randint(0, 4))) for _ in range(300)]
    texts += ["a?b", "  ab   aba  ", "a??梦b ?? ?", "??", "?!"]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert (
        compile_transducer(SentencePieceModel.parse(model_proto))
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "trims"), [("nmt_nfkc", 1), ("nmt_nfkc", 0), ("nfkc_cf", 1)]
)
def test_character_map_normalization_matches_sentencepiece(model_file, rules, trims):
    character_map = sentencepiece.SentencePieceNormalizer(
        rule_name=rules
    ).serialized_model_proto()
    model_proto = (
        model_file
        + character_map
        + encode_protobuf_field(
            3,
            encode_protobuf_field(3, 1)
            + encode_protobuf_field(4, trims)
            + encode_protobuf_field(5, 1),
        )
    )
    rng = random.Random(4)
    # Ligatures, full-width forms, control characters, Unicode spaces, and letters with combining marks.
    fragments = [
        *"aeAE ﬁ①Ａ㍿ｶﾞ´▁\n\t\x00\x01\xa0\u3000\u200b\u0301\u0302\u0323\u1100\u1161\u11a8"
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(5_000)]
    texts += [*map(chr, range(0xD800)), "e\u0301" * 50_000]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    transducer = compile_transducer(SentencePieceModel.parse(model_proto))
    assert transducer.encode(pa.array(texts)).to_pylist() == expected
    assert transducer.encode(pa.array(["", ""])).to_pylist() == [[], []]
    assert transducer.encode(pa.array([], pa.string())).to_pylist() == []


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    transducer = compile_transducer(SentencePieceModel.parse(model_proto))
    token_ids = transducer.encode(pa.array(texts))
    assert token_ids.to_pylist() == processor.encode(texts)
    assert transducer.decode(token_ids).to_pylist() == [
        processor.decode(ids) for ids in token_ids.to_pylist()
    ]


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_user_defined_pieces_are_not_normalized_or_merged(model_file, rules):
    user_pieces = [
        "<Tag>",
        "<Tag>>",
        "g><",
        "ﬁ①",
        "\n\n",
        "\n\n\n",
        "▁<x",
        "q▁q",
        "\u0301<",
    ]
    model_proto = model_file + b"".join(
        piece(text, kind=USER_DEFINED) for text in user_pieces
    )
    if rules:
        model_proto += sentencepiece.SentencePieceNormalizer(
            rule_name=rules
        ).serialized_model_proto()
        model_proto += encode_protobuf_field(
            3,
            encode_protobuf_field(3, 1)
            + encode_protobuf_field(4, 0)
            + encode_protobuf_field(5, 1),
        )
    rng = random.Random(5)
    fragments = [*user_pieces, *"<>xqe \nﬁ①▁", "the", "<tag", "＜Tag＞"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(5_000)]
    assert_matches_sentencepiece(model_proto, [*texts, "\n" * 10_000])


def test_unigram_model_prefers_user_defined_pieces_and_skips_unused_pieces():
    # Hand-written test vocabulary.
    scores = {
        "▁": -2.1,
        "a": -1.3,
        "b": -1.7,
        "é": -1.9,
        "ab": -2.45,
        "aé": -0.02,
        "baé": -0.05,
    }
    model_proto = piece("<unk>", kind=UNKNOWN) + b"".join(
        map(piece, scores, scores.values())
    )
    model_proto += b"".join(
        piece(text, kind=USER_DEFINED) for text in ("ba", "éb", "bab", "?", "a▁?")
    )
    model_proto += (
        piece("▁a", -0.1, UNUSED)
        + encode_protobuf_field(2, encode_protobuf_field(3, UNIGRAM))
        + encode_protobuf_field(3, encode_protobuf_field(4, 0))
    )
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("abé ?", repeat=length)
    ]
    assert_matches_sentencepiece(model_proto, texts)


def test_document_encode_decode_round_trip(spark, transducer, library):
    texts = dict(
        enumerate(
            [
                None,
                "",
                " two  spaces ",
                "x▁y",
                generate_text(random.Random(3), 300_000, "cc"),
            ]
        )
    )
    encoded_df = encode(create_documents_df(spark, texts), transducer)
    actual = collect_by_doc_id(
        decode(encoded_df, transducer), "token_ids", "n_tokens", "round_trip", "text"
    )
    for doc_id, text in texts.items():
        expected_ids = library.encode(text or "")
        assert actual[doc_id] == (
            expected_ids,
            len(expected_ids),
            text != "x▁y",
            (text or "").replace("▁", " "),
        )


def test_decode_handles_null_special_and_invalid_ids(spark, transducer, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE2>")
    token_id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [lead_byte_id],
        [word_id, None, -5, 10**6],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    expected_texts = ["", "", "the the", "�", "the" + " ⁇ " * 3]
    assert collect_by_doc_id(decode(encoded_df, transducer), "text") == dict(
        enumerate(expected_texts)
    )


def test_rejects_missing_and_unsupported_models(spark, tmp_path, model_file):
    with pytest.raises(FileNotFoundError):
        load_transducer(spark, str(tmp_path / "none.model"))
    with pytest.raises(ValueError, match="unused"):
        SentencePieceModel.parse(model_file + piece("<tag>", kind=UNUSED))
