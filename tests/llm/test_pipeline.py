"""End-to-end tests for the five-stage corpus pipeline."""

import pytest

import corpus_pipeline
from railstar.workspace import materialize
from tests.llm.brute_force import library_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import Stop, assert_rows, list_data_files, stopping_at


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [f"{prose(seed)}\n{prose(seed + 100)}" for seed in range(30)]
    texts = [
        *clean_texts,
        prose(50).upper(),
        None,
        clean_texts[0],
        f"{prose(51)}\n{prose(1)}",
        f"{replace_random_words(prose(2), 1, 1)}\n{replace_random_words(prose(102), 1, 2)}",
        # Dummy password for testing.
        f"{prose(52)} password=correct-horse-battery",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs.schema
        docs = materialize(stage(spark, docs, ""))
        assert docs.schema.simpleString() == schema.simpleString()
        stage_outputs.append(collect_by_id(docs))
    remaining_dirty_ids = [
        sorted(set(output) - set(range(30))) for output in stage_outputs
    ]
    assert remaining_dirty_ids == [[32, 33, 34, 35], [33, 34, 35], [33, 35], [33, 35]]

    expected_texts = dict(enumerate(clean_texts)) | {
        33: prose(51),
        35: f"{prose(52)} [ASSIGN]",
    }
    assert {
        doc_id: row["text"] for doc_id, row in stage_outputs[-1].items()
    } == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1].values())
    assert_conflicting_columns_preserved(stage_outputs[-1].values())

    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, texts))
    lengths = [
        (doc_id, len(library_encoder()(text)) + 1)
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(packed.select("doc_id", "n_tokens"), lengths)


def test_every_stage_handles_edge_case_rows(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, prose(1, 30_000))] * 2
    docs = with_conflicting_columns(documents(spark, rows, None))
    counts = [
        len(stage(spark, docs, "").collect()) for _, stage in corpus_pipeline.STAGES
    ]
    num_pieces = -(-(len(library_encoder()(rows[-1][1])) + 1) // 8192)
    assert counts == [
        2,
        len(rows),
        len(rows),
        len(rows),
        len(EDGE_CASE_TEXTS) + 2 * num_pieces,
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0


def test_interrupted_run_resumes_and_sequences_contain_cleaned_texts(
    spark, tmp_path, capsys
):
    clean_texts = [prose(seed) for seed in range(20)] + [prose(20, 9000)]
    # Dummy password for testing.
    texts = [
        *clean_texts,
        f"{prose(21)} password=correct-horse-battery",
        clean_texts[0],
        "too short",
    ]
    corpus_dir = write_corpus(tmp_path, texts)
    output_dir = f"{tmp_path}/run [1]"
    sequences_dir = f"{tmp_path}/ids"
    with stopping_at(corpus_pipeline, "drop_near_duplicates"), pytest.raises(Stop):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    completed_files = list_data_files(output_dir)
    with stopping_at(corpus_pipeline, "remove_repeated_runs"):
        corpus_pipeline.main([corpus_dir, output_dir, "--sequences", sequences_dir])
    assert completed_files and completed_files < list_data_files(output_dir)
    assert "near_dedup" in capsys.readouterr().out

    expected_texts = [*clean_texts, f"{prose(21)} [ASSIGN]"]
    sizes = corpus_pipeline.get_corpus_sizes_by_stage(
        spark, corpus_dir, output_dir
    ).collect()
    assert [row.documents for row in sizes] == [24, 23, 22, 22, 22]
    assert sizes[-1].characters == sum(map(len, expected_texts))

    sequences = collect_by_id(spark.read.parquet(sequences_dir), "sequence_id")
    doc_tokens = [[] for _ in expected_texts]
    for piece in (
        corpus_pipeline.run(spark, corpus_dir, output_dir)
        .orderBy("doc_offset")
        .collect()
    ):
        ids = sequences[piece.sequence_id]["token_ids"]
        assert len(ids) == piece.capacity
        doc_tokens[piece.doc_id] += ids[piece.offset : piece.offset + piece.n_tokens]
    assert doc_tokens == [[*library_encoder()(text), 50256] for text in expected_texts]

    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, write_corpus(tmp_path, clean_texts), output_dir)
