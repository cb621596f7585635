"""Corpus jobs. Each applies one operator to a full table using its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    lit,
    size,
    sort_array,
)

from clickgrove.llm.decontamination import ContaminationRule, contamination_report
from clickgrove.llm.expressions import in_first_fold
from clickgrove.llm.jaccard_join import JaccardJoin, SimilaritySettings
from clickgrove.llm.language_model import fit_language_model, score_texts
from clickgrove.llm.license_rules import PLAIN_RULES, RULES
from clickgrove.llm.licenses import scan_licenses
from clickgrove.llm.line_dedup import remove_repeated_lines
from clickgrove.llm.piece_encoding import PieceVocabulary, encode_texts
from clickgrove.llm.surrogates import replace_personal_data
from clickgrove.llm.tables import read_corpus_table
from clickgrove.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from clickgrove.llm.url_filter import (
    BoostingSettings,
    UrlRule,
    fit_url_model,
    match_url_rule,
    extract_host,
    classify_urls,
)
from clickgrove.llm.vector_search import to_fixed_point, top_k_by_inner_product

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Keywords that flag a host as spam when they appear as whole words in the hostname.
SPAM_HOST_WORDS = (
    "betting",
    "casino",
    "cheap",
    "loans",
    "pills",
    "poker",
    "porn",
    "replica",
    "spam",
    "viagra",
    "xxx",
)

PIECE_MODEL = "piece_bpe_32k.model"


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, with the matching spans (tiles) as evidence."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(
        _read_texts(spark, data_dir),
        benchmark,
        ContaminationRule(min_match, min_coverage),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document.

    The base columns locate "mit license", "apache license" and "general public license", even when a more specific
    signature suppresses those matches. ``labels`` also includes the licenses of all unsuppressed signatures.
    """
    plain_rule_ids = [RULES.index(rule) for rule in PLAIN_RULES]
    scanned = scan_licenses(_read_texts(spark, data_dir))
    scanned = scanned.withColumn(
        "base",
        F.filter(
            "detections", lambda detection: detection["rule"].isin(plain_rule_ids)
        ),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").cast("bigint").alias("first_word"),
        array_max("base.first_word").cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_union("base.label", "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = ToxicitySettings.max_examples,
) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that contributed to it.

    One fifth of the ids is held out from training, so their scores can be used to evaluate the classifier.
    """
    docs = _read_texts(spark, data_dir)
    held_out = in_first_fold("doc_id", 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels, ToxicitySettings(max_examples=max_examples))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str = "public trial key"
) -> DataFrame:
    """Replace the PII in each document with surrogate values. Pass a secret key for a production release."""
    return replace_personal_data(_read_texts(spark, data_dir), str(key))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = BoostingSettings.max_examples,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The boosted trees train on weak labels: a URL is labelled blocked if a rule blocks it or its host has a spam
    keyword. Neither the rules nor the keywords are features, so the model generalizes to lexically similar URLs.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    is_spam = extract_host("url").rlike(rf"\b(?:{'|'.join(SPAM_HOST_WORDS)})\b")
    is_blocked = (
        match_url_rule("url", URL_RULES)["verdict"].eqNullSafe("block") | is_spam
    )
    model = fit_url_model(
        pages,
        pages.withColumn("blocked", is_blocked),
        BoostingSettings(max_examples=max_examples),
    )
    return classify_urls(pages, model, URL_RULES).drop("url")


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    return encode_texts(
        _read_texts(spark, data_dir), load_piece_vocabulary(model_path)
    ).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under neural and unigram models trained on 90% of the ids."""
    docs = _read_texts(spark, data_dir)
    held_out = in_first_fold("doc_id", 10)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = (
        lit(model.vocabulary.value.n_tokens).cast("bigint").alias("train_tokens")
    )
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def line_dedup(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """Remove from each document any ``window`` consecutive lines that appeared earlier in the corpus."""
    return remove_repeated_lines(_read_texts(spark, data_dir), window)


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, n_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    groups = JaccardJoin(
        _read_texts(spark, data_dir), SimilaritySettings(n_words, threshold)
    ).groups()
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def exact_top_k_search(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each id divisible by ``query_every``.

    Embedding values are quantized to units of 1/256.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding"), 256).alias("vector")
    )
    return top_k_by_inner_product(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def load_piece_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load the vocabulary from ``model_path``, defaulting to ``PIECE_MODEL`` in ``$TOKENIZER_DIR``."""
    return PieceVocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
