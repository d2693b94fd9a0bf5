"""Tests that cached per-word encoding matches the reference tokenizer on the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgraph.llm.tokenization import DocumentEncoder, get_tokenizer_path
from tests.llm.samples import load_reference_tokenizer, generate_text

_TEXT_FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "\0"),
    *(
        "word",
        "It's",
        "'ll",
        "12",
        "!?",
        "é",
        "e\u0301",
        "\u0301",
        "ΑΣ",
        "İ",
        "日本",
        "\U0001f600",
    ),
    *(".", ",", "Z", "@", "{", "<|endoftext|>", "pneumonoultramicroscopicsilico"),
]


def encode_texts(encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_token_ids_match_reference_tokenizer(spark, name, specials_as_text):
    encoder = DocumentEncoder(spark, get_tokenizer_path(name), 7, specials_as_text)
    tokenizer = load_reference_tokenizer(name)
    tokenizer.encode_special_tokens = specials_as_text

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(
            st.lists(st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            )
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_matches_reference()


def test_cache_collisions_do_not_change_token_ids(spark):
    encoder = DocumentEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), 0)
    text = generate_text(1, 40_000)
    expected = load_reference_tokenizer("byte_bpe_50k.json").encode(text).ids + [0]
    assert encode_texts(encoder, [text]) == encode_texts(encoder, [text]) == [expected]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = DocumentEncoder(spark, str(tmp_path / "prefixed.json"), 0)
    assert encode_texts(encoder, ["one\ntwo"]) == [
        tokenizer.encode("one\ntwo").ids + [0]
    ]
