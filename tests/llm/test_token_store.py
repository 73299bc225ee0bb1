"""Exact round-trip tests for per-word tokenization, addressable codes and token store files."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railstar.llm.addressable_codes import AddressableCodes, encode_to_arrays
from railstar.llm.array_files import mmap_arrays, write_arrays
from railstar.llm.queries import TRAINING_TOKENIZER, vocabulary_path
from railstar.llm.token_store import read_token_store, lookup_tokens, write_token_store
from railstar.llm.tokenizing import Tokenizer
from tests import support
from tests.llm.brute_force import library_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'sé中1.<\u00a0\u2003\x85\x1c\x7f",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(TRAINING_TOKENIZER))


def encode_texts(tokenizer, texts):
    batches = tokenizer.encode(pa.array(["sliced away", *texts], pa.string())[1:])
    return [
        tokens.tolist()
        for ids, counts in batches
        for tokens in np.split(ids, np.cumsum(counts)[:-1])
    ]


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert encode_texts(tokenizer, texts) == list(map(library_encoder(), texts))


def test_supports_other_tokenizer_types():
    vocab_file = "word_bpe_49k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    actual = encode_texts(Tokenizer.from_file(vocabulary_path(vocab_file)), texts)
    assert actual == list(map(library_encoder(vocab_file), texts))


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 200_000])
def test_ids_round_trip_through_file_with_random_access(tmp_path, size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 2**32, size, np.uint32) >> rng.integers(
        0, 32, size, np.uint32
    )
    write_arrays(f"{tmp_path}/ids", encode_to_arrays(ids))
    codes = AddressableCodes(mmap_arrays(f"{tmp_path}/ids"))
    positions = rng.permutation(size)
    assert np.array_equal(codes.take(positions), ids[positions])
    for start, stop in [
        (0, size),
        (size, size),
        *np.sort(rng.integers(0, size + 1, (20, 2))),
    ]:
        assert np.array_equal(codes.stretch(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        codes.take([size])


def test_small_ids_are_encoded_compactly():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 100_000), 50_000).astype(
        np.uint32
    )
    arrays = encode_to_arrays(ids)
    assert len(arrays["widths"]) > 1
    assert sum(array.nbytes for array in arrays.values()) < len(ids) * 1.1


def test_sharded_store_preserves_order_and_supports_point_lookups(
    spark, tokenizer, tmp_path
):
    rows = [(None, "no id"), (-4, None), (-2, ""), (-1, "twice"), (-1, "twice")]
    rows += [(n, prose(n, 100_000 if n == 30 else 20)) for n in range(80)]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    path = f"{tmp_path}/a store"
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    with support.settings(spark, small_batch_conf):
        write_token_store(docs_df, path, tokenizer, end_id=7, tokens_per_shard=200)
    assert len(list(tmp_path.glob("*/shards/*.tokens"))) > 8

    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    expected = [(doc_id, [*library_encoder()(text), 7]) for doc_id, text in rows]
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == expected
    all_tokens = [token for _, ids in expected for token in ids]
    assert all(
        all_tokens[row.start :][: row.n_tokens] == row.token_ids for row in stored_rows
    )

    positions_df = spark.range(-97, len(all_tokens) + 500, 97).toDF("position")
    support.assert_rows(
        lookup_tokens(positions_df, path), list(enumerate(all_tokens))[::97]
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, path, tokenizer, end_id=7)
