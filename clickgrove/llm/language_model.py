"""Score texts with a log-bilinear neural language model trained on the full corpus.

Text is split on ASCII whitespace, only A-Z is lowercased, and an end token is appended to each text. The output
distribution is factored by class, which keeps it normalized over a vocabulary of any size:

    P(token | context) = P(class | context) * (token count + 0.1) / (class mass)

The most frequent tokens each have a dedicated class. All others are bucketed by their two-byte suffix, a strong
signal for language, inflection and punctuation. Each shared class also reserves one out-of-vocabulary token. The
network predicts the first factor. Token counts stay in a Spark DataFrame.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from clickgrove.llm.batches import (
    SLICE_BYTES,
    SortedHashIndex,
    to_list_array,
    apply_text_udf,
    prepare_workers,
    concat_ranges,
    segment_sums,
    to_struct_array,
    slice_text_batches,
)
from clickgrove.llm.expressions import text_or_empty
from clickgrove.llm.log_bilinear import LogBilinear
from clickgrove.llm.rows import checkpoint_step
from clickgrove.llm.words import ODD_MULTIPLIER, tokenize_whitespace

SMOOTHING = 0.1

# A token id is the word's hash with this many low bits replaced by a hash of the word's suffix.
_HASH_BUCKET_BITS = 7
_N_HASH_BUCKETS = 2**_HASH_BUCKET_BITS
_END_TOKEN = 0


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    The ``n_own_vectors`` most frequent tokens get dedicated input embeddings, and the ``n_own_classes`` most frequent
    get dedicated output classes.

    Training splits the documents into ``n_steps`` shards. For each shard, every partition trains a replica of the
    network and the replicas are averaged, so training makes a single pass over the tokens.

    Tokens with a relative frequency above ``1 / max_shared_tokens`` are broadcast, so the broadcast holds fewer than
    ``max_shared_tokens`` tokens. The rest are looked up with a join, and none is frequent enough to be a hot key.
    """

    n_context: int = 3
    n_dimensions: int = 16
    n_own_vectors: int = 2048
    n_own_classes: int = 128
    n_steps: int = 2
    max_shared_tokens: int = 2**21
    seed: int = 0


class Vocabulary:
    """An index of the frequent tokens, plus the mass (total smoothed count) of each class."""

    def __init__(self, counts: DataFrame, settings: ModelSettings):
        by_bucket = counts.groupBy(pmod("token", lit(_N_HASH_BUCKETS)).alias("ending"))
        totals = by_bucket.agg(
            F.sum("n").alias("n"), count("*").alias("n_distinct")
        ).toArrow()
        buckets, n_tokens, n_distinct = (column.to_numpy() for column in totals.columns)
        self.n_tokens = int(n_tokens.sum())
        self.n_distinct = int(n_distinct.sum())
        self._settings = settings

        frequent = counts.filter(col("n") > self.rare_up_to).toArrow()
        tokens = frequent["token"].to_numpy().view(np.uint64)
        order = np.argsort(tokens)
        tokens = tokens[order]
        frequencies = frequent["n"].to_numpy()[order]
        by_rank = np.argsort(-frequencies, kind="stable")
        # Append sentinel values for index -1, which the lookup returns for rare or unseen tokens.
        self._tokens = SortedHashIndex(tokens)
        self._counts = np.append(frequencies, 0)
        self._ranks = np.append(
            np.argsort(by_rank), max(settings.n_own_vectors, settings.n_own_classes)
        )

        top_indices = by_rank[: settings.n_own_classes]
        top_masses = frequencies[top_indices] + SMOOTHING
        bucket_masses = (
            np.bincount(buckets, n_tokens + SMOOTHING * n_distinct, _N_HASH_BUCKETS)
            + SMOOTHING
        )
        self.masses = np.append(
            bucket_masses
            - np.bincount(
                _hash_bucket(tokens[top_indices]), top_masses, _N_HASH_BUCKETS
            ),
            top_masses,
        )

    @property
    def rare_up_to(self) -> int:
        return self.n_tokens // self._settings.max_shared_tokens

    @property
    def n_inputs(self) -> int:
        """The number of input embeddings: suffix buckets, dedicated token embeddings and start-of-text padding."""
        return _N_HASH_BUCKETS + self._settings.n_own_vectors + 1

    def encode(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's context input ids, class and count (0 for rare or unseen tokens)."""
        indices = self._tokens.find(tokens)
        buckets = _hash_bucket(tokens)
        ranks = self._ranks[indices]
        input_ids = np.where(
            ranks < self._settings.n_own_vectors, _N_HASH_BUCKETS + ranks, buckets
        )
        contexts = np.stack(
            [np.roll(input_ids, lag + 1) for lag in range(self._settings.n_context)]
        )
        for lag, context in enumerate(contexts):
            context[
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag + 1))
            ] = (self.n_inputs - 1)
        return (
            contexts,
            np.where(
                ranks < self._settings.n_own_classes, _N_HASH_BUCKETS + ranks, buckets
            ),
            self._counts[indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``counts`` holds ``token`` and its count ``n`` for every training token."""

    counts: DataFrame
    vocabulary: Broadcast[Vocabulary]
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the model on them.

    Null text is treated as empty and yields only an end token. Duplicate rows each count, and no other column is read.
    Empty input produces a model that treats every token as unseen. The network depends on the input partitioning.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(text_or_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token bigint, n bigint")
    counts = checkpoint_step(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    vocabulary = Vocabulary(counts, settings)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    noise_probs = vocabulary.masses / vocabulary.masses.sum()
    network = LogBilinear(
        vocabulary.n_inputs,
        noise_probs,
        settings.n_context,
        settings.n_dimensions,
        settings.seed,
    )
    for step in range(settings.n_steps):
        shard = texts.filter(pmod(xxhash64("text"), lit(settings.n_steps)) == step)
        network = _train_step(network, shard, broadcast_vocab, (settings.seed, step))
    return LanguageModel(counts, broadcast_vocab, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of the full text, and
    ``base_score`` is a unigram baseline with the same counts, which shows the gain from context. Null text is scored
    as empty, and rows with null or duplicate ids are scored independently. Only ``doc_id`` and ``text`` are read.
    Empty input produces an empty result.
    """
    broadcast_vocab = model.vocabulary
    network = model.network
    vocabulary = model.vocabulary.value

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        tokens, offsets = tokenize(texts)
        contexts, classes, counts = broadcast_vocab.value.encode(tokens, offsets)
        class_terms = (
            network.log_probabilities(contexts, classes) / math.log(10)
            - np.log10(broadcast_vocab.value.masses)[classes]
        )
        return to_struct_array(
            n_tokens=np.diff(offsets),
            class_part=segment_sums(class_terms, offsets),
            count_part=segment_sums(np.log10(counts + SMOOTHING), offsets),
            rare=to_list_array(
                tokens[counts == 0].view(np.int64),
                segment_sums((counts == 0).astype(np.int64), offsets),
            ),
        )

    schema = "n_tokens bigint, class_part double, count_part double, rare array<bigint>"
    partial_scores = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, compute_partial_scores, schema).alias("sums"),
    ).select("doc_id", "sums.*")
    partial_scores = checkpoint_step(
        partial_scores.withColumn("row_no", monotonically_increasing_id())
    )
    # The partial scores treat rare tokens as unseen. Add a correction for those that appeared in training.
    rare_counts = model.counts.filter(col("n") <= vocabulary.rare_up_to)
    known_rare_by_row = (
        partial_scores.select("row_no", explode("rare").alias("token"))
        .join(rare_counts, "token")
        .groupBy("row_no")
    )
    corrections = known_rare_by_row.agg(
        count("*").alias("n_seen"), F.sum(log10(col("n") / SMOOTHING + 1)).alias("gain")
    )
    count_part = col("count_part") + coalesce("gain", lit(0.0))
    score = col("class_part") + count_part
    unigram_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    doc_stats = partial_scores.withColumn(
        "n_frequent", col("n_tokens") - size("rare")
    ).drop("rare")
    return doc_stats.join(corrections, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + coalesce("n_seen", lit(0))).alias("n_known"),
        (count_part - col("n_tokens") * math.log10(unigram_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and the offsets that delimit each text."""
    words = tokenize_whitespace(texts)
    suffix_lengths = np.minimum(words.ends - words.starts, 2)
    buckets = words.read(
        words.ends - suffix_lengths, suffix_lengths
    ) * ODD_MULTIPLIER >> np.uint64(64 - _HASH_BUCKET_BITS)
    tokens = words.hashes & ~np.uint64(_N_HASH_BUCKETS - 1) | buckets
    return np.insert(tokens, words.offsets[1:], _END_TOKEN), words.offsets + np.arange(
        len(words.offsets)
    )


def _hash_bucket(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (_N_HASH_BUCKETS - 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
        tokens, counts = np.unique(tokenize(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})


def _train_step(
    network: LogBilinear,
    texts: DataFrame,
    broadcast_vocab: Broadcast[Vocabulary],
    seed: tuple[int, ...],
) -> LogBilinear:
    """Train a replica of ``network`` on each partition of ``texts`` and return their token-weighted average."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        replica = copy.deepcopy(network)
        squared_grads = np.zeros_like(network.parameters)
        n_tokens = 0
        for batch in slice_text_batches(batches):
            contexts, classes, _ = broadcast_vocab.value.encode(
                *tokenize(batch["text"])
            )
            replica.learn(contexts, classes, squared_grads, rng)
            n_tokens += len(classes)
        updated_indices = np.flatnonzero(replica.parameters != network.parameters)
        deltas = (replica.parameters - network.parameters)[updated_indices].astype(
            float
        )
        yield pa.record_batch(
            {
                "parameter": updated_indices,
                "shift": deltas * n_tokens,
                "n": np.full(len(updated_indices), n_tokens),
            }
        )

    updates = texts.mapInArrow(
        train_partition, "parameter bigint, shift double, n bigint"
    )
    totals = (
        updates.groupBy("parameter")
        .agg(F.sum("shift").alias("shift"), F.sum("n").alias("n"))
        .toArrow()
    )
    updated_indices, deltas, n_tokens = (column.to_numpy() for column in totals.columns)
    averaged_network = copy.deepcopy(network)
    averaged_network.parameters[updated_indices] += deltas / n_tokens.max(initial=1)
    return averaged_network
