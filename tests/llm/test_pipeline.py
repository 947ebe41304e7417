import pandas as pd

import corpus_pipeline
from airshed.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    read_parquet_table,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    docs, labels = read_parquet_table("documents"), read_parquet_table("labels")
    edge_cases = [(1000 + i, *row[1:]) for i, row in enumerate(EDGE_CASE_ROWS[:4])]
    edge_cases = pd.DataFrame(
        edge_cases, columns=["doc_id", "text", "lang", "source"]
    ).assign(n_chars=0)
    docs = pd.concat([docs, edge_cases, docs[:3]]).assign(copies="x", label="y")
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    labels.to_parquet(tmp_path / "labels.parquet")

    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def spy_materialize(df):
        stage_outputs.append(original_materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    assert corpus_pipeline.run(spark, str(tmp_path)) is stage_outputs[-1]
    quality_filtered, lang_filtered, deduplicated, mixed, pieces = (
        df.toPandas() for df in stage_outputs
    )

    assert all(df.columns == list(docs.columns) for df in stage_outputs[:-1])
    retention_rate = (
        labels.doc_id.isin(quality_filtered.doc_id).groupby(labels.quality).mean()
    )
    assert (retention_rate[0], retention_rate[1]) == (0, 1)
    assert set(lang_filtered.doc_id) == set(quality_filtered.doc_id) - set(
        edge_cases.doc_id
    )
    assert deduplicated.text.is_unique
    assert lang_filtered.text.nunique() - len(deduplicated) < 5
    assert set(mixed.doc_id) < set(deduplicated.doc_id)
    assert mixed.doc_id.value_counts().max() == 3
    packed_copies = (
        pieces.groupby("doc_id").length.sum()
        / pieces.groupby("doc_id").doc_tokens.max()
    )
    assert packed_copies.to_dict() == mixed.doc_id.value_counts().to_dict()


def run_pipeline(docs, data_dir):
    labels = create_small_df(docs.sparkSession, [(7, 1)], "doc_id bigint, quality int")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return corpus_pipeline.run(docs.sparkSession, str(data_dir))


def test_handles_edge_case_rows_and_packs_long_text_without_truncation(spark, tmp_path):
    pieces = run_pipeline(make_edge_case_documents(spark), tmp_path).collect()
    # Mixing drops the row with a null ID: its source is downsampled by about that row's word count.
    assert {piece.doc_id for piece in pieces} == {5, 6, 7}
    long_doc_pieces = [piece for piece in pieces if piece.doc_id == 5]
    assert (
        sum(piece.length for piece in long_doc_pieces)
        == long_doc_pieces[0].doc_tokens
        > 100_000
    )


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline(make_documents(spark, []), tmp_path).collect() == []
