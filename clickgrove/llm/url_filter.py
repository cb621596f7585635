"""URL filtering with host and path rules, falling back to gradient-boosted trees when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    try_element_at,
    when,
)

from clickgrove.llm.expressions import ascii_lower, nested_literal, let, text_or_empty
from clickgrove.llm.rows import bounded_sample, checkpoint_step
from clickgrove.operators.joins import broadcast_if_small

_ROWS_PER_TRAINING_TASK = 50_000
# Minimum examples needed to use a top-level domain's block rate. This also bounds the number of rates stored.
_MIN_EXAMPLES_PER_SUFFIX = 50


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. ``verdict`` is 'allow' or 'block'."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BoostingSettings:
    """GBT hyperparameters. Trees are fitted on a hash sample of at most ``max_examples`` distinct labelled URLs."""

    n_trees: int = 12
    max_depth: int = 4
    step_size: float = 0.3
    max_examples: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier.

    ``suffix_counts`` holds the URL count per two-label host suffix. ``trees`` is None unless the training data
    contains both classes.
    """

    suffix_counts: DataFrame
    ending_block_rates: dict[str, float]
    block_rate: float
    trees: GBTClassificationModel | None


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def match_url_rule(url: Column | str, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule."""

    def find_longest_match(host: Column, path: Column) -> Column:
        cases = [
            when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                struct(
                    lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(str(rule)))
        ]
        return coalesce(*cases, lit(None).cast("struct<name string, verdict string>"))

    return let(
        extract_host(url),
        lambda host: let(
            extract_path(url), lambda path: find_longest_match(host, path)
        ),
    )


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Return a URL's lexical features, keyed by name. All are 0 for a null or empty URL."""
    text = text_or_empty(url)
    host = extract_host(url)
    path = extract_path(url)
    query = regexp_extract(text, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(part: Column, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    return {
        "length": length(text),
        "host_length": length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(text, "[0-9]") / greatest(length(text), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": let(text, _entropy),
        "host_entropy": let(host, _entropy),
        "n_parameters": count_matches(query, "[^&]+"),
        "n_escapes": count_matches(text, r"%\p{XDigit}{2}"),
    }


def fit_url_model(
    urls: DataFrame,
    labelled_urls: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> UrlModel:
    """Count host suffixes over all ``urls`` and fit a model on ``labelled_urls`` (``url``, boolean ``blocked``).

    Rows with a null label are ignored, URLs are deduplicated, and conflicting labels resolve to blocked. If only one
    class is present it is always predicted. With no examples, the model blocks nothing.
    """
    suffix_counts = broadcast_if_small(
        checkpoint_step(urls.groupBy(_host_suffix(2).alias("suffix")).count())
    )
    distinct_urls = labelled_urls.filter(isnotnull("blocked")).groupBy(
        text_or_empty("url").alias("url")
    )
    distinct_urls = checkpoint_step(
        distinct_urls.agg(F.max("blocked").cast("double").alias("label"))
    )
    examples = checkpoint_step(
        bounded_sample(distinct_urls, settings.max_examples, "url")
    )
    n_examples, block_rate = examples.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    tld_stats = examples.groupBy(_host_suffix(1)).agg(
        avg("label"), count("*").alias("n")
    )
    tld_block_rates = {
        tld: rate
        for tld, rate, _ in tld_stats.filter(
            col("n") >= _MIN_EXAMPLES_PER_SUFFIX
        ).collect()
    }
    if block_rate in (0, 1):
        return UrlModel(suffix_counts, tld_block_rates, block_rate, None)
    train_df = _with_features(
        examples, UrlModel(suffix_counts, tld_block_rates, block_rate, None)
    )
    train_df = checkpoint_step(
        train_df.orderBy("url")
        .coalesce(n_examples // _ROWS_PER_TRAINING_TASK + 1)
        .select("features", "label")
    )
    estimator = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        seed=settings.seed,
    )
    return UrlModel(suffix_counts, tld_block_rates, block_rate, estimator.fit(train_df))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matched ``rule``, ``verdict`` and ``block_score`` per row.

    A matching rule sets the verdict. Otherwise it is 'block' if the model probability ``block_score`` is at least 0.5.
    A null URL is treated as empty, with no host or path. URLs are never truncated, duplicate rows get the same
    verdict, ids may be null, other columns are ignored, and empty input produces empty output.
    """
    df = pages.select("page_id", "url")
    score = lit(model.block_rate)
    if model.trees is not None:
        df = model.trees.transform(_with_features(df, model))
        score = vector_to_array("probability")[1]
    return df.withColumns(
        {"fit": match_url_rule("url", rules), "block_score": score}
    ).select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        col("fit.name").alias("rule"),
        coalesce(
            "fit.verdict", when(col("block_score") >= 0.5, "block").otherwise("allow")
        ).alias("verdict"),
        "block_score",
    )


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    joined_df = df.withColumn("suffix", _host_suffix(2)).join(
        model.suffix_counts, "suffix", "left"
    )
    tld_block_rate = try_element_at(
        nested_literal(model.ending_block_rates, "map<string, double>"), _host_suffix(1)
    )
    domain_features = log1p(coalesce("count", lit(0))), coalesce(
        tld_block_rate, lit(model.block_rate)
    )
    feature_array = array(
        *(
            feature.cast("double")
            for feature in (*lexical_features("url").values(), *domain_features)
        )
    )
    return joined_df.withColumn("features", array_to_vector(feature_array))


def _host_suffix(n_labels: int) -> Column:
    return substring_index(extract_host("url"), ".", -n_labels)


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's characters, in bits."""

    def accumulate_entropy(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - let(probability, lambda p: when(p > 0, p * log2(p)).otherwise(0.0))

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), accumulate_entropy
    )
