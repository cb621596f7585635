"""Toxicity classification using k-nearest neighbours with TF-IDF cosine similarity.

Over the full vocabulary, cosine similarity mostly reflects topic, and a few insults in a long text barely affect it.
The vocabulary is therefore limited to the terms (words and stems) that predict the label, with document frequencies
computed over the whole corpus. An extra catch-all term counts every word, so an incidental match in a long text
yields a different vector from the same word in a short one. The search is exact within this feature space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    log,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from clickgrove.llm.batches import (
    SortedHashIndex,
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    segment_sums,
    to_struct_array,
    slice_text_batches,
)
from clickgrove.llm.block_max import BlockMaxIndex, positions_within_runs
from clickgrove.llm.expressions import text_or_empty
from clickgrove.llm.rows import bounded_sample, checkpoint_step, with_struct_fields
from clickgrove.llm.words import Words, tokenize_alphanumeric, ngram_hash_sets, mix64

# Prefix lengths in bytes. Longer words also count as these prefixes, which groups inflected forms in any language.
STEM_BYTES = (4, 5, 6, 7, 8)

_SKETCH_SIZE = 8
_SLOT_BITS = 17
_MIN_ODDS_RATIO = 5.0
# A term is decisive (explains the label) if at least this fraction of the examples containing it are toxic.
_DECISIVE_TERM_THRESHOLD = 0.9
# Weight of the prior, in votes of identical neighbours. The prior is the toxic rate of the examples with no terms.
_PRIOR_VOTES = 0.5

_PREDICTION_SCHEMA = "score double, evidence array<struct<example_id bigint, similarity double, toxic boolean>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity classifier, which votes among the ``n_neighbours`` nearest examples.

    A term needs a likelihood-ratio statistic of at least ``min_evidence`` against the label. Terms are selected in
    up to ``selection_passes`` passes, each over the examples that contain no decisive term from an earlier pass.

    The classifier is fitted on a hash sample of the labelled documents, capped at ``max_examples`` documents and
    ``max_postings`` index entries. These limits and ``max_terms`` bound the broadcast size.
    """

    n_neighbours: int = 15
    min_evidence: float = 18.0
    selection_passes: int = 4
    max_examples: int = 30_000
    max_terms: int = 8_192
    max_postings: int = 2_000_000


class TfidfVectorizer:
    """Converts texts to L2-normalized vectors with the weights ``(1 + ln count) * idf``.

    A catch-all term with an IDF of 1 is appended to the vocabulary. It is only set for texts that match another term.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        self._terms = SortedHashIndex(terms)
        self.idf = np.append(idf, 1.0)
        self._is_taken = np.zeros(2**_SLOT_BITS, bool)
        self._is_taken[_hash_slots(terms)] = True

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened term indices and weights of all texts, and the number of entries per text."""
        words = tokenize_alphanumeric(texts)
        text_indices, term_indices = map(np.concatenate, zip(*self._occurrences(words)))
        n_features = len(self.idf)
        flat_indices, counts = np.unique(
            text_indices * n_features + term_indices, return_counts=True
        )
        matched_texts = np.unique(flat_indices // n_features)
        catch_all_indices = matched_texts * n_features + len(self._terms)
        insert_positions = np.searchsorted(flat_indices, catch_all_indices)
        text_indices, terms = np.divmod(
            np.insert(flat_indices, insert_positions, catch_all_indices), n_features
        )
        weights = (
            1 + np.log(np.insert(counts, insert_positions, words.counts[matched_texts]))
        ) * self.idf[terms]
        norms = np.sqrt(np.bincount(text_indices, weights**2))
        return (
            terms,
            weights / norms[text_indices],
            np.bincount(text_indices, minlength=len(texts)),
        )

    def _occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and term indices of in-vocabulary words and stems. A hash-slot prefilter rejects most others."""
        for word_indices, hashes in _iter_word_forms(words):
            candidates = np.flatnonzero(self._is_taken.take(_hash_slots(hashes)))
            term_indices = self._terms.find(hashes[candidates])
            yield np.searchsorted(
                words.offsets, word_indices[candidates[term_indices >= 0]], "right"
            ) - 1, term_indices[term_indices >= 0]


class NeighbourClassifier:
    """A k-nearest-neighbours classifier over indexed examples, with votes weighted by squared cosine similarity.

    The toxic vote fraction is calibrated with Platt scaling, fitted on the examples' leave-one-out votes.
    """

    def __init__(
        self, vectorizer: TfidfVectorizer, examples: pa.Table, n_neighbours: int
    ):
        self.space, self._k = vectorizer, n_neighbours
        self.example_ids = examples["doc_id"].to_numpy()
        self._toxic = examples["toxic"].to_numpy()
        list_arrays = [examples[name].combine_chunks() for name in ("terms", "weights")]
        terms, weights = (values.flatten().to_numpy() for values in list_arrays)
        sizes = list_arrays[0].value_lengths().to_numpy()
        self._index = BlockMaxIndex(terms, weights, sizes, len(vectorizer.idf))
        self._prior = (self._toxic[sizes == 0].sum() + 0.1) / (
            np.count_nonzero(sizes == 0) + 1
        )
        logits = self._vote_logits(
            *self._neighbours(terms, weights, sizes, leave_out_own=True)
        )
        self._calibration = _fit_platt_scaling(logits, self._toxic)

    def classify(self, texts: pa.Array) -> pa.Array:
        neighbours, similarities, counts = self._neighbours(*self.space.vectors(texts))
        slope, intercept = self._calibration
        evidence = to_struct_array(
            example_id=self.example_ids[neighbours],
            similarity=similarities,
            toxic=self._toxic[neighbours],
        )
        scores = _sigmoid(
            slope * self._vote_logits(neighbours, similarities, counts) + intercept
        )
        return to_struct_array(score=scores, evidence=to_list_array(evidence, counts))

    def _neighbours(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        leave_out_own: bool = False,
    ):
        query_indices, neighbours, similarities = self._index.nearest_to_each(
            terms, weights, sizes, self._k + leave_out_own
        )
        candidates = np.flatnonzero(
            neighbours != (query_indices if leave_out_own else -1)
        )
        top_k = candidates[positions_within_runs(query_indices[candidates]) < self._k]
        return (
            neighbours[top_k],
            similarities[top_k],
            np.bincount(query_indices[top_k], minlength=len(sizes)),
        )

    def _vote_logits(
        self, neighbours: np.ndarray, similarities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        offsets = sizes_to_offsets(counts)
        is_toxic = self._toxic[neighbours]
        toxic_votes = (
            segment_sums(similarities**2 * is_toxic, offsets)
            + _PRIOR_VOTES * self._prior
        )
        clean_votes = segment_sums(
            similarities**2 * ~is_toxic, offsets
        ) + _PRIOR_VOTES * (1 - self._prior)
        return np.log(toxic_votes / clean_votes)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> NeighbourClassifier:
    """Fit a classifier on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels with a null in either column or no matching document are ignored, and conflicting labels resolve to toxic.
    Duplicate and near-duplicate examples count once; otherwise every rare word in a heavily duplicated text would
    look toxic. With no examples, every text scores 0.1.
    """
    examples = checkpoint_step(
        _deduplicate_examples(
            checkpoint_step(_sample_examples(docs, labels, settings.max_examples))
        )
    )
    terms = _select_discriminative_terms(examples, settings)
    vectorizer = TfidfVectorizer(terms, _compute_idf(docs, terms))
    return NeighbourClassifier(
        vectorizer,
        _vectorize_examples(examples, vectorizer, settings),
        settings.n_neighbours,
    )


def score_toxicity(docs: DataFrame, classifier: NeighbourClassifier) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``evidence``, the neighbours that voted.

    Only ``text`` is read, so duplicates get the same score, and no shuffle is needed. A text with no indexed terms,
    such as a null or empty one, has no evidence and scores like the examples with no terms. Similarity ties are broken
    by the index's fixed order. Existing columns with these names are overwritten, and empty input stays empty.
    """
    return with_struct_fields(docs, _prediction_column(docs, classifier))


def drop_toxic(
    docs: DataFrame, classifier: NeighbourClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_prediction_column(docs, classifier)["score"] < threshold)


def _prediction_column(docs: DataFrame, classifier: NeighbourClassifier) -> Column:
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_classifier.value.classify(texts),
        _PREDICTION_SCHEMA,
    )


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word or stem occurrence."""
    word_indices, hashes = map(np.concatenate, zip(*_iter_word_forms(words)))
    return words.text_numbers[word_indices], hashes


def _iter_word_forms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes, first for whole words and then for the stems of each length."""
    lengths = words.ends - words.starts
    prefixes = words.read(words.starts, max(STEM_BYTES))
    yield np.arange(len(lengths)), words.hashes
    for n_bytes in STEM_BYTES:
        word_indices = np.flatnonzero(lengths > n_bytes)
        yield word_indices, mix64(
            prefixes.take(word_indices) & np.uint64(256**n_bytes - 1)
        )


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        ngram_hashes, sizes = ngram_hash_sets(texts, 5)
        sketch_sizes = np.minimum(sizes, _SKETCH_SIZE)
        return to_list_array(
            ngram_hashes[
                concat_ranges(sizes_to_offsets(sizes)[:-1], sketch_sizes)
            ].view(np.int64),
            sketch_sizes,
        )

    doc_labels = (
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    )
    sampled_labels = bounded_sample(
        checkpoint_step(doc_labels.join(docs.select("doc_id").distinct(), "doc_id")),
        max_examples,
        "doc_id",
    )
    examples = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sketch = apply_text_udf(docs.sparkSession, compute_sketches, "array<bigint>")
    sort_key = struct(
        xxhash64("doc_id", "text").alias("draw"),
        monotonically_increasing_id().alias("row_no"),
    )
    return examples.withColumns({"sketch": sketch, "turn": sort_key})


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples that rank first within their label for at least half of the 5-gram hashes in their sketch."""
    by_ngram = examples.select(
        "toxic", "turn", explode_outer("sketch").alias("gram")
    ).groupBy("toxic", "gram")
    # Keep at most one row per sampled id, even if the id is duplicated.
    first_seen_counts = (
        by_ngram.agg(F.min("turn").alias("turn"))
        .groupBy("turn")
        .count()
        .join(examples, "turn")
    )
    retained_keys = (
        first_seen_counts.filter(2 * col("count") >= size("sketch"))
        .groupBy("doc_id")
        .agg(F.min("turn").alias("turn"))
    )
    return examples.join(broadcast(retained_keys), ["doc_id", "turn"]).select(
        "doc_id", "text", "toxic"
    )


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return the sorted hashes of the terms with a large, statistically significant effect on the label's odds.

    Later passes exclude the examples with common insults. Few toxic ones then remain, so rare insults are detectable.
    """
    selected_terms = decisive_terms = np.zeros(0, np.uint64)
    for _ in range(settings.selection_passes):
        counts = checkpoint_step(_term_counts(examples, decisive_terms))
        totals = counts.filter(isnull("term")).first()
        if not totals or not 0 < totals["toxic"] < totals["n"]:
            break
        scored_terms = _score_terms(
            counts.filter(isnotnull("term")), totals["n"], totals["toxic"]
        )
        significant_terms = scored_terms.filter(
            (col("evidence") >= settings.min_evidence)
            & (col("effect") >= _MIN_ODDS_RATIO)
        )
        top_terms = (
            significant_terms.orderBy(desc("evidence"), "term")
            .limit(settings.max_terms)
            .toArrow()
        )
        terms = top_terms["term"].to_numpy().view(np.uint64)
        selected_terms = np.union1d(
            selected_terms,
            terms[~np.isin(terms, selected_terms)][
                : settings.max_terms - len(selected_terms)
            ],
        )
        new_decisive_terms = np.intersect1d(
            selected_terms, terms[top_terms["is_decisive"].to_numpy()]
        )
        if not len(new_decisive_terms):
            break
        decisive_terms = np.union1d(decisive_terms, new_decisive_terms)
    return selected_terms


def _term_counts(examples: DataFrame, decisive_terms: np.ndarray) -> DataFrame:
    """Count total (``n``) and ``toxic`` examples per ``term``, excluding examples that contain a decisive term.

    The row with a null term holds the totals over all examples without a decisive term.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decisive_index = SortedHashIndex(decisive_terms)
        for batch in slice_text_batches(batches):
            text_indices, hashes = _terms(tokenize_alphanumeric(batch["text"]))
            is_included = np.ones(len(batch), bool)
            labels = batch["toxic"].cast(pa.int64()).to_numpy()
            is_included[text_indices[decisive_index.find(hashes) >= 0]] = False
            occurrences = pa.table(
                {
                    "text": text_indices,
                    "term": hashes.view(np.int64),
                    "toxic": labels[text_indices],
                }
            )
            occurrences = occurrences.filter(is_included[text_indices]).group_by(
                occurrences.column_names, use_threads=False
            )
            by_term = occurrences.aggregate([]).group_by("term", use_threads=False)
            counts = by_term.aggregate([("toxic", "count"), ("toxic", "sum")])
            counts = counts.select(["term", "toxic_count", "toxic_sum"])
            yield from counts.to_batches()
            yield pa.record_batch(
                [[None], [is_included.sum()], [labels[is_included].sum()]],
                schema=counts.schema,
            )

    partial_counts = examples.mapInArrow(
        count_documents, "term bigint, toxic_count bigint, toxic_sum bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("toxic_count").alias("n"), F.sum("toxic_sum").alias("toxic")
    )


def _score_terms(counts: DataFrame, total: int, total_toxic: int) -> DataFrame:
    """Compute each term's likelihood-ratio statistic (``evidence``) and odds ratio in either direction (``effect``)."""
    n, n_toxic = col("n"), col("toxic")
    n_clean = n - n_toxic
    total_clean = total - total_toxic
    contingency_cells = (
        (n_toxic, n * total_toxic),
        (n_clean, n * total_clean),
        (total_toxic - n_toxic, (total - n) * total_toxic),
        (total_clean - n_clean, (total - n) * total_clean),
    )
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed * total / marginal_product)
        ).otherwise(0)
        for observed, marginal_product in contingency_cells
    )
    odds_ratio = (
        (n_toxic + 0.5)
        / (total_toxic - n_toxic + 0.5)
        * (total_clean - n_clean + 0.5)
        / (n_clean + 0.5)
    )
    return counts.select(
        "term",
        g_statistic.alias("evidence"),
        greatest(odds_ratio, 1 / odds_ratio).alias("effect"),
        (n_toxic >= _DECISIVE_TERM_THRESHOLD * n).alias("is_decisive"),
    )


def _compute_idf(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Compute the smoothed IDF, ``1 + ln((1 + documents) / (1 + documents with the term))``, over all of ``docs``."""
    tf_vectorizer = TfidfVectorizer(terms, np.ones(len(terms)))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(
                tf_vectorizer.vectors(batch["text"])[0], minlength=len(terms)
            )[: len(terms)]
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select(text_or_empty("text").alias("text")).mapInArrow(
        count_documents, "term bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_frequencies = np.bincount(
        total_counts["term"].to_numpy(), total_counts["n"].to_numpy(), len(terms)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _vectorize_examples(
    examples: DataFrame, vectorizer: TfidfVectorizer, settings: ToxicitySettings
) -> pa.Table:
    """Vectorize the examples, downsample to fit the index, and sort by top-weighted term to tighten block bounds."""

    def vectorize(texts: pa.Array) -> pa.Array:
        terms, weights, sizes = vectorizer.vectors(texts)
        return to_struct_array(
            terms=to_list_array(terms, sizes), weights=to_list_array(weights, sizes)
        )

    vector = apply_text_udf(
        examples.sparkSession, vectorize, "terms array<bigint>, weights array<double>"
    )
    vectors_df = checkpoint_step(with_struct_fields(examples, vector).drop("text"))
    while True:
        n_examples, n_postings = vectors_df.agg(
            count("*"), F.sum(size("terms"))
        ).first()
        if (n_postings or 0) <= settings.max_postings:
            break
        vectors_df = checkpoint_step(
            bounded_sample(
                vectors_df, n_examples * settings.max_postings // n_postings, "doc_id"
            )
        )
    vocabulary_entries = F.filter(
        arrays_zip("weights", "terms"),
        lambda entry: entry["terms"] < len(vectorizer.idf) - 1,
    )
    top_term = array_max(vocabulary_entries)["terms"]
    return (
        vectors_df.withColumn("heaviest", top_term)
        .toArrow()
        .sort_by([("heaviest", "ascending"), ("doc_id", "ascending")])
    )


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt slope and intercept, lightly regularized towards 1 and 0 to handle small or single-class samples.

    Each step minimizes a quadratic bound on the loss (Jaakkola and Jordan, 2000), so it cannot overshoot.
    """
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    prior_mean = np.array([1.0, 0.0])
    coefficients = prior_mean
    for _ in range(200):
        margins = np.maximum(np.abs(design_matrix @ coefficients), 1e-6)
        hessian = design_matrix.T * (
            np.tanh(margins / 2) / (2 * margins)
        ) @ design_matrix + np.eye(2)
        coefficients = np.linalg.solve(
            hessian, design_matrix.T @ (labels - 0.5) + prior_mean
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
