"""An exact Jaccard self-join on word n-grams, using vertical partitioning (based on Rong et al., 2017).

N-grams are ordered by their 64-bit hashes. The hash space is split into equal ranges (fragments), which splits each
document's n-gram set into segments. The overlap of two sets is computed per fragment and summed per pair.

Three lossless pruning steps reduce the number of candidate pairs to verify:

1. Deduplication: documents with identical sets share one representative.
2. Hash-ordered prefix filter: a set is pruned if too few n-grams in its prefix (its probe) appear in other probes.
   This eliminates most of a corpus, and the remaining n-grams of pruned sets are never shuffled.
3. Frequency-ordered prefix and positional filters: two remaining sets must share one of their rarest n-grams, at a
   position early enough to still reach the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from clickgrove.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    segment_sums,
    to_struct_array,
)
from clickgrove.llm.components import find_component_roots, relabel
from clickgrove.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    semi_join_documents,
    checkpoint_step,
    anti_join_documents,
)
from clickgrove.llm.words import ngram_hash_sets, mix64
from clickgrove.session import SHUFFLE_PARTITIONS

FRAGMENT_BITS = 3

# N-grams in at most this many sets are treated as equally rare, to avoid joining their frequencies back to the sets.
_RARE_UP_TO = 8
# Probes extend the minimum prefix length by the set size divided by this value.
_PROBE_MARGIN = 10
_SETS_PER_BLOCK = 512


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if their sets of ``n_words``-grams have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``n_words`` yields one n-gram.
    A null or blank text yields the empty set, which never matches.
    """

    n_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "An n-gram needs a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of n-grams that a set of this size must share with any matching set."""
        numerator, denominator = self.ratio
        return ceil(size * numerator / denominator)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator


class JaccardJoin:
    """Find similar documents in ``docs``, exposed as ``groups``, ``link_counts``, or ``pairs`` with ``members``.

    Texts are compared in full, regardless of length. Each row is a document, even if its id is null or duplicated.
    Only the ``doc_id`` and ``text`` columns are read. Empty input produces empty results.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
    ):
        self._similarity = similarity
        self._rows = checkpoint_step(_summarize_ngram_sets(docs, similarity))
        self._sets = checkpoint_step(_deduplicate_sets(self._rows))
        self._grams = checkpoint_step(
            _with_ngrams(docs, checkpoint_step(self._linkable_sets()), similarity)
        )
        self._entries = checkpoint_step(self._rarest_grams())

    def members(self) -> DataFrame:
        """Return ``DOCUMENT_KEY``, ``n_shingles`` and ``set_id`` for each input row. Identical sets share an id."""
        sets = self._sets.select("fingerprint", "set_id")
        rows = self._rows.select(
            *DOCUMENT_KEY, col("size").alias("n_shingles"), "fingerprint"
        )
        return rows.join(sets, "fingerprint", "left").drop("fingerprint")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets, with their ids ``a < b``, ``overlap`` and ``jaccard``.

        The number of pairs is quadratic in the size of a near-duplicate cluster. ``groups`` does not need them all.
        """
        entries = self._entries.withColumn("group", col("set_id"))
        return self._links(checkpoint_step(self._candidates(entries, entries)))

    def link_counts(self) -> DataFrame:
        """Return ``DOCUMENT_KEY`` and ``n_links``, the number of other matching rows, for each input row.

        Exact duplicates match each other and are counted without generating pairs. Null or blank texts have 0 matches.
        """
        row_counts = self._sets.select(col("set_id").alias("partner"), "n_rows")
        symmetric_pairs = self.pairs().selectExpr(
            "stack(2, a, b, b, a) AS (set_id, partner)"
        )
        near_counts = checkpoint_step(
            symmetric_pairs.join(row_counts, "partner")
            .groupBy("set_id")
            .agg(F.sum("n_rows").alias("n_near"))
        )
        n_links = col("n_rows") - 1 + coalesce("n_near", lit(0))
        by_set = checkpoint_step(
            self._sets.join(near_counts, "set_id", "left").select(
                "fingerprint", n_links.alias("n_links")
            )
        )
        return (
            self._rows.join(by_set, "fingerprint", "left")
            .select(*DOCUMENT_KEY, "n_links")
            .fillna({"n_links": 0})
        )

    def groups(self) -> DataFrame:
        """Return ``DOCUMENT_KEY``, ``n_shingles`` and the connected component for each input row.

        ``component_id`` is the component's smallest ``doc_id`` (null only if all ids are null), and ``component_size``
        is its row count. ``is_first`` flags its first document, ordered by id (nulls last) and then by text hash.

        The first pass compares sets only with each n-gram's pivot set, which connects a near-duplicate cluster in
        linear time. The second pass then only needs to verify candidate pairs that span different components.
        """
        pivot_pairs = checkpoint_step(self._candidates_with_leaders())
        initial_roots = find_component_roots(self._links(pivot_pairs))
        remaining_pairs = self._candidates_across(initial_roots).join(
            pivot_pairs, ["a", "b"], "left_anti"
        )
        cross_edges = relabel(
            relabel(self._links(checkpoint_step(remaining_pairs)), "a", initial_roots),
            "b",
            initial_roots,
        )
        sets = relabel(
            self._sets.withColumn("group", col("set_id")), "group", initial_roots
        )
        sets = checkpoint_step(
            relabel(sets, "group", find_component_roots(cross_edges))
        )
        component_stats = checkpoint_step(
            sets.groupBy("group").agg(
                F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
            )
        )
        components = sets.select("fingerprint", "group").join(component_stats, "group")
        first_doc = coalesce("first", _document_sort_key())
        return self._rows.join(components, "fingerprint", "left").select(
            *DOCUMENT_KEY,
            col("size").alias("n_shingles"),
            first_doc["doc_id"].alias("component_id"),
            coalesce("n_rows", lit(1)).alias("component_size"),
            (first_doc == _document_sort_key()).alias("is_first"),
        )

    def _linkable_sets(self) -> DataFrame:
        """Return the sets whose probes share enough n-grams with other probes to allow a match.

        If two sets match, their lowest-hash common n-grams appear in both probes, up to the smaller probe margin.
        """
        probes = self._rows.select(col("row_no").alias("set_id"), "probe").join(
            self._sets, "set_id", "left_semi"
        )
        by_gram = probes.select("set_id", explode("probe").alias("gram")).groupBy(
            "gram"
        )
        singleton_grams = by_gram.agg(
            count("*").alias("n"), F.max("set_id").alias("set_id")
        ).filter(col("n") == 1)
        sets = self._sets.join(
            singleton_grams.groupBy("set_id").agg(count("*").alias("n_alone")),
            "set_id",
            "left",
        )
        min_match_size = self._similarity.least_overlap(col("size"))
        min_probe_overlap = least(
            floor(min_match_size / _PROBE_MARGIN) + 1, min_match_size
        )
        candidate_sets = sets.filter(
            col("probe_size") - coalesce("n_alone", lit(0)) >= min_probe_overlap
        )
        return candidate_sets.select(
            "set_id", "size", *(col("first")[name].alias(name) for name in DOCUMENT_KEY)
        )

    def _rarest_grams(self) -> DataFrame:
        """Build the prefix index, with one entry per n-gram in each set's rarest-first prefix.

        ``rest`` is the number of n-grams in the set at or after that position.
        """
        postings = self._grams.select("set_id", explode("grams").alias("gram"))
        frequent_grams = checkpoint_step(
            postings.groupBy("gram").count().filter(col("count") > _RARE_UP_TO)
        )
        sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"]
        tails = (
            postings.join(frequent_grams, "gram")
            .groupBy("set_id")
            .agg(sorted_grams.alias("tail"))
        )
        tail = coalesce("tail", array())
        prefix_length = col("size") - self._similarity.least_overlap(col("size")) + 1
        prefix = F.slice(
            concat(array_except("grams", tail), tail), 1, prefix_length.cast("int")
        )
        entries = self._grams.join(tails, "set_id", "left").select(
            "set_id", "size", posexplode(prefix)
        )
        return entries.selectExpr("col AS gram", "set_id", "size", "size - pos AS rest")

    def _candidates_with_leaders(self) -> DataFrame:
        by_gram = self._entries.groupBy("gram").agg(
            _pivot_entry("size", "rest").alias("other"), count("*").alias("n")
        )
        entry_pairs = self._entries.join(
            checkpoint_step(by_gram.filter(col("n") > 1)), "gram"
        )
        return _to_distinct_pairs(
            entry_pairs.filter(
                (col("set_id") != col("other.set_id")) & self._may_link()
            )
        )

    def _candidates_across(self, roots: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs. At least one set in each is outside the pivot's component."""
        entries = checkpoint_step(
            relabel(self._entries.withColumn("group", col("set_id")), "group", roots)
        )
        by_gram = entries.groupBy("gram").agg(
            _pivot_entry("group")["group"].alias("leading"),
            (F.min("group") < F.max("group")).alias("is_mixed"),
        )
        mixed_entries = checkpoint_step(
            entries.join(checkpoint_step(by_gram.filter("is_mixed")), "gram")
        )
        return self._candidates(
            mixed_entries.filter(col("group") != col("leading")), mixed_entries
        )

    def _candidates(self, queries: DataFrame, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs by joining query entries to index entries from other groups.

        Each n-gram's entries are blocked by set size and salt. A query is replicated only to blocks it could match.
        """
        n_salts = ceil(count("*") / _SETS_PER_BLOCK).alias("n_salts")
        block_stats = checkpoint_step(
            entries.groupBy("gram", "size").agg(F.max("rest").alias("rest"), n_salts)
        )
        queries = queries.select(
            "gram", struct("set_id", "size", "rest", "group").alias("other")
        )
        exploded_salt = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
        salted_queries = (
            queries.join(block_stats, "gram")
            .filter(self._may_link())
            .select("gram", "size", exploded_salt, "other")
        )
        blocks = entries.join(block_stats.drop("rest"), ["gram", "size"])
        blocks = blocks.withColumn("salt", pmod(xxhash64("set_id"), "n_salts"))
        entry_pairs = salted_queries.join(blocks, ["gram", "size", "salt"])
        return _to_distinct_pairs(
            entry_pairs.filter((col("group") != col("other.group")) & self._may_link())
        )

    def _may_link(self) -> Column:
        """Check whether an entry and ``other`` could match, using the smaller ``rest`` as an upper bound on overlap."""
        return self._similarity.reached(
            least("rest", "other.rest"), col("size"), col("other.size")
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and return the pairs that meet the threshold."""
        segment_pairs = self._segments(candidates, "a", "b").join(
            self._segments(candidates, "b", "a"), ["a", "b", "fragment"]
        )
        partial_overlap = F.size(array_intersect("segment_a", "segment_b"))
        pair_overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = col("overlap")
        size_a = col("size_a")
        size_b = col("size_b")
        matches = pair_overlaps.filter(
            self._similarity.reached(overlap, size_a, size_b)
        )
        return matches.select(
            "a",
            "b",
            "overlap",
            (overlap / (size_a + size_b - overlap)).alias("jaccard"),
        )

    def _segments(self, candidates: DataFrame, side: str, other_side: str) -> DataFrame:
        """Return the segments for one side of each candidate pair. Salting spreads hot sets across tasks."""
        n_salts = int(candidates.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        salted = candidates.withColumn("salt", pmod(xxhash64(other_side), lit(n_salts)))
        replicated_sets = (
            salted.select(side, "salt")
            .distinct()
            .join(self._grams.withColumnRenamed("set_id", side), side)
        )
        segments = array(*map(_ngrams_in_fragment, range(2**FRAGMENT_BITS)))
        return salted.join(
            replicated_sets.repartition(side, "salt").hint("merge"), [side, "salt"]
        ).select(
            "a",
            "b",
            col("size").alias(f"size_{side}"),
            posexplode(segments).alias("fragment", f"segment_{side}"),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep only the first document of each connected component, preserving all columns.

    If several rows share that document's id and text, an arbitrary one is kept. All null and blank texts are kept.
    """
    groups = checkpoint_step(
        JaccardJoin(docs, similarity).groups().filter(col("component_size") > 1)
    )
    duplicate_keys = checkpoint_step(
        groups.filter("is_first")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    unique_docs = anti_join_documents(
        docs,
        groups.filter(~col("is_first")).select(*DOCUMENT_KEY).union(duplicate_keys),
    )
    if not duplicate_keys.count():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def _summarize_ngram_sets(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the size, 128-bit fingerprint and probe (lowest hashes) of each row's n-gram set."""
    numerator, denominator = similarity.ratio

    def summarize(texts: pa.Array) -> pa.Array:
        grams, sizes = ngram_hash_sets(texts, similarity.n_words)
        offsets = sizes_to_offsets(sizes)
        probe_sizes = np.minimum(
            sizes * (denominator - numerator) // denominator
            + sizes // _PROBE_MARGIN
            + 1,
            sizes,
        )
        low, high = (
            segment_sums(values, offsets).view(np.int64)
            for values in (grams, mix64(grams))
        )
        probes = to_list_array(
            grams[concat_ranges(offsets[:-1], probe_sizes)].view(np.int64), probe_sizes
        )
        return to_struct_array(
            size=sizes, fingerprint=to_struct_array(low=low, high=high), probe=probes
        )

    schema = (
        "size bigint, fingerprint struct<low bigint, high bigint>, probe array<bigint>"
    )
    summaries = docs.select(
        *document_key(),
        apply_text_udf(docs.sparkSession, summarize, schema).alias("summary"),
    )
    return summaries.select(
        *DOCUMENT_KEY, "summary.*", monotonically_increasing_id().alias("row_no")
    )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    by_fingerprint = summaries.filter(col("size") > 0).groupBy(
        "fingerprint", "size", F.size("probe").alias("probe_size")
    )
    return by_fingerprint.agg(
        F.min("row_no").alias("set_id"),
        F.min(_document_sort_key()).alias("first"),
        count("*").alias("n_rows"),
    )


def _with_ngrams(
    docs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``set_id``, ``size`` and all ``grams`` for each set, recomputing the n-grams from its first document."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        grams, sizes = ngram_hash_sets(texts, similarity.n_words)
        return to_list_array(grams.view(np.int64), sizes)

    grams = apply_text_udf(docs.sparkSession, hash_ngrams, "array<bigint>").alias(
        "grams"
    )
    doc_grams = semi_join_documents(docs.select("doc_id", "text"), sets).select(
        struct(*document_key()).alias("key"), grams
    )
    sets = sets.select(struct(*DOCUMENT_KEY).alias("key"), "set_id", "size")
    return doc_grams.dropDuplicates(["key"]).join(sets, "key").drop("key")


def _document_sort_key() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)


def _pivot_entry(*fields: str) -> Column:
    """Select an n-gram's pivot: the entry with the fewest rarer n-grams (the original in a near-duplicate cluster)."""
    return F.min(
        struct((col("size") - col("rest")).alias("n_rarer"), "set_id", *fields)
    )


def _to_distinct_pairs(entry_pairs: DataFrame) -> DataFrame:
    id_cols = ("set_id", "other.set_id")
    return entry_pairs.select(
        least(*id_cols).alias("a"), greatest(*id_cols).alias("b")
    ).distinct()


def _ngrams_in_fragment(fragment: int) -> Column:
    return F.filter(
        "grams", lambda gram: shiftrightunsigned(gram, 64 - FRAGMENT_BITS) == fragment
    )
