"""End-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from clickgrove.llm.tables import SCHEMAS
from clickgrove.sources.small import from_rows
from tests.llm.support import EDGE_CASE_ROWS, random_text, with_clashing_columns
from tests.support import assert_same_rows, records, collect_tuples

CLEAN_DOCS = [(doc_id, random_text(60, doc_id)) for doc_id in range(60)]
# "snerk" is a made-up toxic word for this test.
TOXIC_DOCS = [
    (doc_id, f"{random_text(60, doc_id)} snerk") for doc_id in range(100, 115)
]
FOOTER = "\nhome\nabout us\ncontact"
BENCHMARK_ITEM = random_text(30, "item")
INJECTED_DOCS = [
    (200, random_text(60, 200) + FOOTER),
    (201, random_text(60, 201) + FOOTER),
    (202, random_text(60, 200) + FOOTER),
    (203, f"{CLEAN_DOCS[5][1]} more"),
    (204, f"{random_text(60, 204)} {BENCHMARK_ITEM}"),
]
EXPECTED_DOCS = [
    *CLEAN_DOCS,
    INJECTED_DOCS[0],
    (201, random_text(60, 201)),
    *EDGE_CASE_ROWS[:-1],
]


def write_corpus(spark, output_dir, rows):
    tables = {
        "documents": [(doc_id, text, None, "crawl", None) for doc_id, text in rows],
        "labels": [
            (doc_id, None, int(doc_id >= 100))
            for doc_id, _ in [*CLEAN_DOCS[:50], *TOXIC_DOCS[:10]]
        ],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for name, table_rows in tables.items():
        from_rows(spark, table_rows, SCHEMAS[name]).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_applies_every_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        spark, tmp_path, [*CLEAN_DOCS, *TOXIC_DOCS, *INJECTED_DOCS, *EDGE_CASE_ROWS]
    )
    result = records(corpus_pipeline.run(spark, data_dir, tmp_path / "work"))
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], EXPECTED_DOCS)
    assert all(
        row["round_trip"] and (row["n_chars"] or 0) == len(row["text"] or "")
        for row in result
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "work" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() - len(EXPECTED_DOCS) for df in stage_dfs] == [4, 3, 1, 0, 0]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs[:-1]
    )

    stub_stages = [
        (name, lambda *_: pytest.fail("A finished stage ran again."))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert corpus_pipeline.run(spark, data_dir, tmp_path / "work").count() == len(
        EXPECTED_DOCS
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, str(tmp_path / "another_corpus"), tmp_path / "work")


def test_stages_preserve_clashing_columns(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS[:-1])
    docs = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, data_dir).drop(
            "n_chars", "piece_ids", "n_pieces", "round_trip"
        )
        assert_same_rows(
            collect_tuples(result_df), collect_tuples(docs.drop("n_chars"))
        )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
