"""Tests for the log-bilinear network and the language model built on it."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickgrove.llm import jobs
from clickgrove.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_texts,
    tokenize,
)
from clickgrove.llm.log_bilinear import LogBilinear
from clickgrove.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, collect_tuples


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def compute_expected_unigram_scores(training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokens_of(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((n + 0.1) / smoothed_total) for n in freqs
        )


def test_contrastive_objective_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = LogBilinear(
        n_inputs=5, noise=np.full(4, 0.25), n_context=2, n_dimensions=3, seed=0
    )
    network.parameters[:] = rng.normal(0, 0.5, len(network.parameters))
    contexts = rng.integers(0, 5, (2, 9))
    targets = rng.integers(0, 4, 9)
    noise = np.array([0, 3, 3])

    def compute_objective(flat_params):
        inputs, positions, outputs, biases = np.split(flat_params, [15, 21, 33])
        predicted = (
            inputs.reshape(3, 5)[:, contexts] * positions.reshape(3, 2, 1)
        ).sum(axis=1)
        logits = (
            outputs.reshape(3, 4).T @ predicted + biases[:, None] - math.log(len(noise))
        )
        return (
            -np.logaddexp(0, -logits[targets, range(9)]).sum()
            - np.logaddexp(0, logits[noise]).sum()
        )

    params = network.parameters.astype(float)
    steps = 1e-5 * np.eye(len(network.parameters))
    numerical_grad = [
        (compute_objective(params + step) - compute_objective(params - step)) / 2e-5
        for step in steps
    ]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        numerical_grad, abs=1e-4
    )


def test_next_token_probabilities_sum_to_one(spark):
    texts = [random_text(300, seed, n_distinct=400) for seed in range(30)]
    model = fit_language_model(documents(spark, texts))
    vocabulary = model.vocabulary.value
    words = sorted({word for text in texts for word in text.split()})
    contexts, classes, counts = vocabulary.encode(
        *tokenize(pa.array([" ".join(words)]))
    )
    all_classes = np.arange(len(vocabulary.masses))
    prob_per_count = np.exp(
        model.network.log_probabilities(
            contexts[:, [7] * len(all_classes)], all_classes
        )
    )
    prob_per_count /= vocabulary.masses
    unseen_prob = 0.1 * prob_per_count[: -ModelSettings.n_own_classes].sum()
    assert (
        prob_per_count[classes] * (counts + 0.1)
    ).sum() + unseen_prob == pytest.approx(1, abs=1e-5)


def test_model_learns_word_order(spark):
    cycle = [f"w{i}" for i in range(20)]
    model = fit_language_model(
        documents(spark, [" ".join(cycle * (50 + n)) for n in range(60)]).coalesce(2)
    )
    docs = documents(spark, [" ".join(cycle), " ".join(reversed(cycle))])
    forward, backward = records(score_texts(docs, model).orderBy("doc_id"))
    assert forward["base_score"] == pytest.approx(backward["base_score"])
    assert forward["perplexity"] < 3 and backward["score"] < backward["base_score"]


@pytest.mark.parametrize("max_shared_tokens", [2**21, 300, 1])
def test_counts_are_exact_whether_tokens_are_broadcast_or_joined(
    spark, max_shared_tokens
):
    train_rows = [
        *EDGE_CASE_ROWS,
        *((n, f"{random_text(200, n, n_distinct=300)} The É") for n in range(20)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "THE é É\u00a0w1"),
        (2, random_text(100_000, 99, n_distinct=400)),
    ]
    settings = ModelSettings(max_shared_tokens=max_shared_tokens)
    model = fit_language_model(
        with_clashing_columns(documents(spark, train_rows)), settings
    )
    scored = collect_tuples(
        score_texts(with_clashing_columns(documents(spark, rows)), model)
    )
    assert_same_rows(
        [row[:4] for row in scored],
        compute_expected_unigram_scores([text for _, text in train_rows], rows),
    )
    assert all(-math.inf < row[4] < 0 for row in scored)


def test_handles_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_tuples(score_texts(documents(spark, []), model)) == []
    scored = collect_tuples(score_texts(documents(spark, EDGE_CASE_ROWS), model))
    assert_same_rows(
        [row[:4] for row in scored], compute_expected_unigram_scores([], EDGE_CASE_ROWS)
    )


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    rows = collect_tuples(
        read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scored = records(jobs.language_model_scores(spark, medium_dir))
    unigram_scores = [
        (row["doc_id"], row["n_tokens"], row["n_known"], row["base_score"])
        for row in scored
    ]
    assert_same_rows(
        unigram_scores, compute_expected_unigram_scores(training_texts, rows)
    )
    assert {row["train_tokens"] for row in scored} == {
        sum(len(tokens_of(text)) for text in training_texts)
    }
    held_out = [row for row in scored if row["held_out"]]
    assert sum(row["score"] for row in held_out) > 0.97 * sum(
        row["base_score"] for row in held_out
    )
