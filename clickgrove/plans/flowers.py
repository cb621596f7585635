"""Training, request validation and traceable inference for the three-class flower classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, posexplode, when

from clickgrove.functions.numbers import all_finite, is_finite
from clickgrove.ml import scoring
from clickgrove.ml.registry import ExportedModels, Model, ModelStore
from clickgrove.ml.training import DEPTH_CAP, ForestSettings, ForestTrainer
from clickgrove.operators import metrics
from clickgrove.operators.relational import melt
from clickgrove.operators.splits import Split, split_holdout
from clickgrove.operators.validation import validate_requests
from clickgrove.sources.scratch import materialize
from clickgrove.sources.small import from_rows
from clickgrove.sources.tables import FLOWER_MEASUREMENTS, read_table
from clickgrove.sources.workspace import Workspace

# Class names for labels 0, 1 and 2.
SPECIES = ("setosa", "versicolor", "virginica")

# Valid range for each request measurement, in centimetres (inclusive).
MEASUREMENT_LIMITS = dict.fromkeys(FLOWER_MEASUREMENTS, (0, 10))

SEED = 39758307
TEST_FRACTION = 0.2
SERVING_SETTINGS = ForestSettings(n_estimators=100, max_depth=5)
BUNDLE_VERSION = "1.0.0"

VALID_TABLE = "flower_valid_requests"
REJECTED_TABLE = "flower_rejected_requests"
RESPONSES_TABLE = "flower_responses"


def flower_train_evaluate(
    spark: SparkSession, data_dir: str, max_depth: int = DEPTH_CAP
) -> DataFrame:
    """Train a forest with default settings, then print and return accuracy and macro F1 on a random holdout set."""
    split = _load_holdout_split(spark, data_dir)
    metadata = _fit_and_evaluate(split, ForestSettings(max_depth=max_depth)).facts
    print(f"accuracy {metadata['accuracy']:.4f}, macro F1 {metadata['f1_macro']:.4f}")
    return from_rows(
        spark,
        [metadata],
        "n_train bigint, n_test bigint, accuracy double, f1_macro double",
    )


def flower_model_bundle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    bundle_path: str | None = None,
) -> DataFrame:
    """Train, save and reload the serving model, then report its metadata and post-reload prediction mismatches."""
    store = _get_model_store(Workspace(spark, work_dir), bundle_path)
    split = _load_holdout_split(spark, data_dir)
    fitted = store.save(_fit_and_evaluate(split, SERVING_SETTINGS))
    loaded = store.load()
    fitted_predictions = scoring.score_classes(split.test, fitted).withColumnRenamed(
        "prediction", "as_fitted"
    )
    summary = {
        **loaded.facts,
        "feature_names": loaded.feature_names,
        "target_names": loaded.class_names,
        "n_reload_mismatches": scoring.score_classes(fitted_predictions, loaded)
        .filter("prediction != as_fitted")
        .count(),
    }
    schema = (
        "version string, feature_names array<string>, target_names array<string>, n_train bigint, n_test bigint, "
        "accuracy double, f1_macro double, n_reload_mismatches bigint"
    )
    return from_rows(spark, [summary], schema)


def flower_predict_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    bundle_path: str | None = None,
) -> DataFrame:
    """Validate raw requests, quarantine invalid ones and score the rest with the saved model bundle.

    If ``bundle_path`` is given, the bundle must exist. Otherwise the workspace model is used, and trained if missing.
    """
    workspace = Workspace(spark, work_dir)
    store = _get_model_store(workspace, bundle_path)
    if bundle_path is None and not store.versions():
        store.save(
            _fit_and_evaluate(_load_holdout_split(spark, data_dir), SERVING_SETTINGS)
        )
    model = store.load()
    valid, _ = _validate_and_store_requests(
        workspace, read_table(spark, data_dir, "flower_requests")
    )
    predictions = scoring.score_classes(
        valid.select("request_id", *FLOWER_MEASUREMENTS), model
    ).drop(*FLOWER_MEASUREMENTS)
    responses = workspace.replace_table(
        RESPONSES_TABLE,
        scoring.add_prediction_metadata(predictions, model.facts["version"]),
    )
    return responses.select(
        *response_columns(model), "model_version", "prediction_id", "predicted_at"
    )


def flower_request_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate request measurements and write valid and rejected requests to separate tables."""
    valid, rejected = _validate_and_store_requests(
        Workspace(spark, work_dir), read_table(spark, data_dir, "flower_requests")
    )
    return valid.unionByName(rejected.drop("body"))


def flower_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the valid samples using a seeded random split."""
    split = _load_holdout_split(spark, data_dir)
    return split.rows.select(
        "sample_id",
        "target",
        "split_name",
        lit(split.n_test).cast("bigint").alias("n_test"),
    )


def flower_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per species for the latest registered flower model."""
    model = load_registered_model(read_table(spark, data_dir, "forest_trees"))
    scored = scoring.score_classes(_load_valid_samples(spark, data_dir), model)
    return metrics.classification_report(
        metrics.confusion_cells(scored), class_names=SPECIES
    )


def flower_species_ranges(
    spark: SparkSession,
    data_dir: str,
    species: Sequence[tuple[int, str]] = tuple(enumerate(SPECIES)),
) -> DataFrame:
    """Compute count, min, max and mean per species and measurement, using the given (target, species) lookup."""
    lookup = from_rows(spark, species, "target int, species string")
    species_measurements = lookup.select(
        "*",
        posexplode(lit(list(FLOWER_MEASUREMENTS))).alias("column_no", "measurement"),
    )
    unpivoted = melt(
        read_table(spark, data_dir, "flower_samples"), ["target"], FLOWER_MEASUREMENTS
    )
    stats = (
        unpivoted.filter(is_finite("value"))
        .groupBy("target", "column_no")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )
    species_stats = species_measurements.join(
        stats, ["target", "column_no"], "left"
    ).fillna(0, ["n_values"])
    return species_stats.select(
        "species", "measurement", "n_values", "min_value", "max_value", "mean_value"
    )


def load_registered_model(forest_trees: DataFrame) -> Model:
    """Load the latest flower model from a registry export, with the species as its class names."""
    return replace(ExportedModels(forest_trees, "flower").load(), class_names=SPECIES)


def response_columns(model: Model) -> list:
    """Return the prediction response columns, including one top-level probability column per species."""
    probabilities = scoring.probability_columns(model.class_names)
    return [
        "request_id",
        "prediction",
        "prediction_label",
        "confidence",
        *probabilities,
    ]


def _load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = read_table(spark, data_dir, "flower_samples")
    return samples.filter(
        all_finite(FLOWER_MEASUREMENTS) & col("target").between(0, len(SPECIES) - 1)
    )


def _load_holdout_split(spark: SparkSession, data_dir: str) -> Split:
    return split_holdout(
        _load_valid_samples(spark, data_dir), "sample_id", TEST_FRACTION, SEED
    )


def _fit_and_evaluate(split: Split, settings: ForestSettings) -> Model:
    trainer = ForestTrainer(
        split.train, ["sample_id"], FLOWER_MEASUREMENTS, "target", SEED, len(SPECIES)
    )
    model = Model(trainer.fit(settings), class_names=SPECIES)
    test_metrics = metrics.multiclass_quality(
        scoring.score_classes(split.test, model)
    ).first()
    metadata = {
        "version": BUNDLE_VERSION,
        "n_train": split.n_train,
        "n_test": split.n_test,
        **test_metrics.asDict(),
    }
    return replace(model, facts=metadata)


def _get_model_store(workspace: Workspace, path: str | None) -> ModelStore:
    return (
        ModelStore(workspace.spark, path)
        if path
        else ModelStore.registered(workspace, "flower")
    )


def _validate_and_store_requests(
    workspace: Workspace, requests: DataFrame
) -> list[DataFrame]:
    """Deduplicate requests and validate them once, then write and return the valid and rejected tables."""
    validated = validate_requests(
        requests.select("request_id", "body").distinct(), MEASUREMENT_LIMITS
    )
    rejected_body = when(~col("is_valid"), col("body")).alias("body")
    validated = materialize(
        validated.select(
            "request_id", *FLOWER_MEASUREMENTS, "is_valid", "reasons", rejected_body
        )
    )
    return workspace.replace_tables(
        {
            VALID_TABLE: validated.filter("is_valid").drop("body"),
            REJECTED_TABLE: validated.filter("NOT is_valid"),
        }
    )
