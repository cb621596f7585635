"""Batch and streaming inference with forests. The model is broadcast, so the input is not shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    current_timestamp,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from clickgrove.functions.numbers import all_finite
from clickgrove.functions.times import iso_utc_text
from clickgrove.ml.forest import Forest, require_broadcast_size, to_lists, to_matrices
from clickgrove.ml.registry import Model
from clickgrove.operators.custom import apply_iterator_udf
from clickgrove.operators.encoding import feature_array

_PROBABILITIES_COLUMN = "_class_shares"


def predicted_class(proba: Column) -> Column:
    """Return 1 if the positive-class probability is strictly above 0.5, otherwise 0."""
    return (proba > 0.5).cast("int")


def score_binary(df: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` and the positive-class ``proba``. Both are null if any feature is null, NaN or infinite."""
    scored = _with_class_probabilities(model.prepare(df), [model.forest])
    proba = col(_PROBABILITIES_COLUMN)[1]
    return scored.withColumns(
        {"prediction": predicted_class(proba), "proba": proba}
    ).drop(_PROBABILITIES_COLUMN)


def score_forests(
    df: DataFrame, forests: Mapping[str | int, Forest], name_column: str
) -> DataFrame:
    """Score binary forests in one pass, returning a row per input row and forest, identified by ``name_column``."""
    scores = [
        struct(
            lit(name).alias(name_column),
            col(_PROBABILITIES_COLUMN)[2 * index + 1].alias("proba"),
        )
        for index, name in enumerate(forests)
    ]
    scored = _with_class_probabilities(
        df.drop("prediction", "proba", name_column), list(forests.values())
    )
    stacked = scored.select("*", inline(array(*scores))).drop(_PROBABILITIES_COLUMN)
    return stacked.withColumn("prediction", predicted_class(col("proba")))


def score_classes(df: DataFrame, model: Model) -> DataFrame:
    """Predict the most probable class, breaking ties by lowest index. The model must have class names.

    Adds ``prediction``, ``prediction_label``, ``confidence`` (the predicted class's probability) and
    ``probabilities`` (a map from class name to probability).
    """
    probabilities = col(_PROBABILITIES_COLUMN)
    class_names = lit(list(model.class_names))
    prediction = (array_position(probabilities, array_max(probabilities)) - 1).cast(
        "int"
    )
    outputs = {
        "prediction": prediction,
        "prediction_label": get(class_names, prediction),
        "confidence": array_max(probabilities),
        "probabilities": map_from_arrays(class_names, probabilities),
    }
    return (
        _with_class_probabilities(model.prepare(df), [model.forest])
        .withColumns(outputs)
        .drop(_PROBABILITIES_COLUMN)
    )


def probability_columns(class_names: Sequence[str]) -> list[Column]:
    """Flatten the ``probabilities`` map into one ``p_<name>`` column per class."""
    return [col("probabilities")[name].alias(f"p_{name}") for name in class_names]


def add_prediction_metadata(predictions: DataFrame, model_version: str) -> DataFrame:
    """Add the model version, a UUID and the scoring timestamp to each prediction for traceability."""
    return predictions.withColumns(
        {
            "model_version": lit(model_version),
            "prediction_id": expr("uuid()"),
            "predicted_at": iso_utc_text(current_timestamp()),
        }
    )


def _with_class_probabilities(df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Add the class probabilities of all ``forests``, concatenated into a single array column."""
    require_broadcast_size(sum(forest.n_nodes for forest in forests))
    features = list(
        dict.fromkeys(name for forest in forests for name in forest.feature_names)
    )
    feature_indices = [
        [features.index(name) for name in forest.feature_names] for forest in forests
    ]
    broadcast_models = df.sparkSession.sparkContext.broadcast(
        list(zip(forests, feature_indices))
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = broadcast_models.value
        for inputs in to_matrices(batches, len(features)):
            yield to_lists(
                np.hstack(
                    [
                        forest.probabilities(inputs[:, indices])
                        for forest, indices in models
                    ]
                )
            )

    scored = apply_iterator_udf(
        df,
        _PROBABILITIES_COLUMN,
        score_batches,
        feature_array(features),
        "array<double>",
    )
    return scored.withColumn(
        _PROBABILITIES_COLUMN, when(all_finite(features), col(_PROBABILITIES_COLUMN))
    )
