"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and encode raw documents as token ids.

Each stage is a function of ``(spark, docs, data_dir)``. All stages except the last return the same columns as their
input. See each stage's operator for how it handles null ids and texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickgrove.llm.decontamination import drop_contaminated
from clickgrove.llm.jaccard_join import SimilaritySettings, drop_near_duplicates
from clickgrove.llm.jobs import load_piece_vocabulary
from clickgrove.llm.line_dedup import drop_repeated_lines
from clickgrove.llm.piece_encoding import encode_texts
from clickgrove.llm.tables import read_corpus_table
from clickgrove.llm.toxicity import drop_toxic, fit_toxicity
from clickgrove.sources.files import SharedPath
from clickgrove.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote. Nothing is dropped if there are no labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and recompute ``n_chars``.

    Documents that have all their lines removed are dropped.
    """
    return drop_repeated_lines(docs, window=3).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents are linked when their 5-gram Jaccard similarity is at least 0.8. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilaritySettings(n_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``piece_ids``, ``n_pieces`` and ``round_trip``. A null or empty text has no pieces."""
    return encode_texts(docs, load_piece_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    Outputs are written to ``work_dir``, or to a new directory under ``spark.checkpoint.dir``. A table is committed to
    its final path only when complete, so a rerun with the same ``work_dir`` resumes after the last completed stage.
    Raises ``ValueError`` if ``work_dir`` was initialized with a different input directory.
    """
    work_path = SharedPath(
        spark, str(work_dir) if work_dir else new_scratch_path(spark)
    )
    recorded_data_dir = (work_path / "input.json").read_or_create_json(
        lambda: {"data_dir": str(sf_dir)}
    )["data_dir"]
    if recorded_data_dir.rstrip("/") != str(sf_dir).rstrip("/"):
        raise ValueError(
            f"{work_path.uri} holds the stages of {recorded_data_dir}, not of {sf_dir}."
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = work_path / name
        if not output_path.exists():
            writer = stage(spark, docs, sf_dir).write
            output_path.create(lambda staging_path: writer.parquet(staging_path.uri))
        docs = spark.read.parquet(output_path.uri)
    return docs
