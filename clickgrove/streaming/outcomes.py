"""Label predictions with their observed outcomes using a stream-stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

PREDICTION_SCHEMA = (
    "score_id bigint, run_name string, predicted_at timestamp, prediction int"
)
OUTCOME_SCHEMA = "score_id bigint, observed_at timestamp, target int"

OUTCOME_TIMEOUT_MINUTES = 30


def join_outcomes(
    predictions: DataFrame,
    outcomes: DataFrame,
    timeout_minutes: int = OUTCOME_TIMEOUT_MINUTES,
) -> DataFrame:
    """Emit each prediction once: as 'matched' if its outcome occurs within the timeout, else as 'timed_out' on expiry.

    Each stream must be ordered by event time and unique on ``score_id``. The watermark follows the slower stream,
    so either may run ahead, and rows are evicted from state once they can no longer match. A row with a null
    ``score_id`` is a heartbeat that only advances the watermark for an idle or finished producer.
    """
    # Use null-safe equality: with `=` or a filter on the id alone, Spark could drop heartbeats before the watermark.
    predictions_df = _with_watermark(predictions, "predicted_at")
    actuals_df = _with_watermark(outcomes, "observed_at").withColumnsRenamed(
        {"score_id": "outcome_id", "target": "actual"}
    )
    join_condition = expr(
        "score_id <=> outcome_id AND observed_at >= predicted_at "
        f"AND observed_at <= predicted_at + INTERVAL {timeout_minutes:d} MINUTES"
    )
    return predictions_df.join(actuals_df, join_condition, "left").select(
        *predictions.columns,
        when(isnull("outcome_id"), "timed_out").otherwise("matched").alias("status"),
        "observed_at",
        "actual",
        (col("prediction") == col("actual")).alias("is_correct"),
    )


def _with_watermark(stream: DataFrame, time_col: str) -> DataFrame:
    """Add a watermark, then drop heartbeats. The delay is 1 second, as Spark treats a row at the watermark as late."""
    return stream.withWatermark(time_col, "1 second").filter(
        when(isnotnull("score_id"), col(time_col)).isNotNull()
    )
