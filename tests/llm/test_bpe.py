"""Tests that the tree-based BPE encoder matches tiktoken and satisfies the monoid laws."""

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from railstar.llm import bpe
from railstar.llm.bpe import BytePairCodec, decode_tokens, encode_texts
from railstar.llm.queries import MULTILINGUAL_RANKS, vocabulary_path
from railstar.llm.unicode_16 import find_all
from railstar.sources.inline import create_local_dataframe
from tests.llm.brute_force import multilingual_encoder, build_reference_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(vocabulary_path(MULTILINGUAL_RANKS))


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(text=st.text(st.characters(exclude_categories=["Cs"])) | st.text("aeht '\n1.é"))
def test_encode_matches_reference_and_round_trips(codec, text):
    ids = codec.encode(text)
    assert ids == multilingual_encoder()(text)
    assert codec.decode(ids) == text.encode()


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    merges=st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=3, max_size=25
    ),
    parts=st.tuples(*[st.text("ab", max_size=30)] * 3),
)
def test_join_is_associative_and_exact_for_any_merge_order(merges, parts):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merges)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = BytePairCodec(ranks)
    full_text = "".join(parts)
    a, b, c = (codec._reduce(part.encode()) for part in parts)
    assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
    assert codec.join(a, codec.join(b, c)) == codec._reduce(full_text.encode())
    assert codec.encode(full_text) == build_reference_encoder(ranks)(full_text)


@pytest.mark.parametrize("members", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_reference_for_all_code_points(members):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=members, mergeable_ranks=ranks, special_tokens={}
    )
    expected = set(bytes(reference.encode_ordinary(text)).decode())
    assert not expected.symmetric_difference(find_all(regex.compile(members), text))


def test_newer_unicode_letters_and_digits_are_split_as_symbols(codec):
    for text in ("\u088f's", " 中\U000323b0'll 1\U00011de0't", "a\ua7ce're \u0c5c."):
        assert codec.encode(text) == multilingual_encoder()(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_capture_groups_in_split_pattern_do_not_drop_text(codec):
    capturing_codec = BytePairCodec(codec.ranks, r"'(s|t)| ?\p{L}+|.")
    assert capturing_codec.encode("it's so.") == codec.encode("it's so.")


def test_encodes_long_pieces_with_frequent_cache_eviction(codec, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 50)
    for text in (
        "a" * 20_001,
        " " * 9_999 + "x",
        "=-" * 5_000,
        prose(1, 2_000).replace(" ", ""),
    ):
        assert codec.encode(text) == multilingual_encoder()(text)


def test_dataframe_round_trip_preserves_rows_and_columns(spark, codec):
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(2, 150_000)]
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = decode_tokens(encode_texts(docs, codec), codec).toArrow().to_pylist()
    assert [row["decoded"].decode() for row in actual] == [
        text or "" for _, text in rows
    ]
    assert all(
        row["token_ids"] == multilingual_encoder()(row["text"] or "") for row in actual
    )
    assert_conflicting_columns_preserved(actual)


def test_invalid_token_ids_decode_to_null(spark, codec):
    tokens_df = create_local_dataframe(
        spark, [(None,), ([None],), ([10**6],), ([],)], "token_ids array<int>"
    )
    assert_rows(
        decode_tokens(tokens_df, codec).select("decoded"), [(None,)] * 3 + [(b"",)]
    )


def encode_as_batch(codec, texts):
    batch = pa.array(["not in the slice", *texts])[1:]
    return [ids for chunk in codec.encode_batch(batch) for ids in chunk.to_pylist()]


def test_encode_batch_splits_each_distinct_word_once(codec):
    spy_codec = BytePairCodec(codec.ranks)
    split_calls = []
    spy_codec._split = lambda text: split_calls.append(text) or codec._split(text)
    text = "so it's  so, café it's\nso café"
    assert (
        encode_as_batch(spy_codec, [text] * 100) == [multilingual_encoder()(text)] * 100
    )
    assert split_calls == ["so", " it's", "  so,", " café", "\nso"]


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text("st'1.é中 \n\t\x1c\x85\xa0\u2003\u3000\U000323b0"), max_size=6
    )
)
def test_encode_batch_matches_reference(codec, texts):
    assert encode_as_batch(codec, texts) == list(map(multilingual_encoder(), texts))


def test_encode_batch_never_splits_words_after_whitespace(codec):
    spy_codec = BytePairCodec(codec.ranks)
    split_calls = []
    spy_codec._split = lambda text: split_calls.append(text) or codec._split(text)
    whitespace_chars = regex.findall(r"\s", "".join(map(chr, range(0x110000))))
    texts = [f"a\t{char} \n b" for char in whitespace_chars]
    assert encode_as_batch(spy_codec, texts) == list(map(multilingual_encoder(), texts))
    assert split_calls == texts


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"(?s).{1,5}"])
def test_chunked_batch_uses_codec_split_pattern(codec, monkeypatch, pattern):
    monkeypatch.setattr(bpe, "BYTES_PER_DICTIONARY", 900)
    monkeypatch.setattr(bpe, "BYTES_PER_SLICE", 200)
    custom_codec = BytePairCodec(codec.ranks, pattern)
    texts = [text for seed in range(20) for text in (prose(seed, 25), "")]
    assert encode_as_batch(custom_codec, texts) == list(map(custom_codec.encode, texts))
