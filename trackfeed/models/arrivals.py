"""Predict arrival slip: the difference between actual and estimated arrival time."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.functions.times import seconds_between, time_literal
from trackfeed.models.effects import EffectsModel
from trackfeed.models.scores import ModelRun
from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.dedup import keep_last
from trackfeed.operators.joins import salted_join

# Treat a stop's final estimate as the actual arrival if the remaining wait was at most this long.
SETTLED_WAIT_SECONDS = 120

ARRIVAL_SLIP_MODEL = EffectsModel(
    "mean_absolute_error",
    [
        ["wait_minutes"],
        ["wait_minutes", "approach"],
        ["hour"],
        ["line_name"],
        ["station_name"],
    ],
    shrinkage=20,
)


def predict_arrival_slip(
    arrivals: DataFrame, cutoff: date, model_folder: str
) -> ModelRun:
    """Compute ``predicted_slip_seconds`` for each estimate made at or after ``cutoff``.

    Features come only from the estimate being scored. The model is trained on stops whose
    estimates all precede ``cutoff``.
    """
    estimate_cols = ["id", "predicted_at", "expected_arrival"]
    raw_estimates = arrivals.select(
        *estimate_cols, "line_name", "station_name", "current_location"
    )
    estimates = keep_last(
        require_not_null(raw_estimates, estimate_cols), ["id", "predicted_at"]
    )
    final_estimates = keep_last(estimates.select(*estimate_cols), ["id"]).toDF(
        "id", "final_at", "final_arrival"
    )

    is_labelled = (
        seconds_between("final_at", "final_arrival") <= SETTLED_WAIT_SECONDS
    ) & (F.col("predicted_at") < F.col("final_at"))
    slip_seconds = seconds_between("expected_arrival", "final_arrival").cast("double")
    features = salted_join(
        estimates, final_estimates, ["id"], counted_on=arrivals
    ).withColumns(
        {
            "label": F.when(is_labelled, slip_seconds),
            "wait_minutes": F.floor(
                seconds_between(*estimate_cols[1:]).cast("double") / 60
            ),
            "approach": F.substring_index("current_location", " ", 1),
            "hour": F.hour("predicted_at"),
            "for_training": is_labelled & (F.col("final_at") < time_literal(cutoff)),
            "for_scoring": F.col("predicted_at") >= time_literal(cutoff),
        }
    )
    run = ARRIVAL_SLIP_MODEL.train_and_score(features, model_folder)
    predictions = run.predictions.selectExpr(
        "id", "predicted_at", "prediction AS predicted_slip_seconds"
    )
    return replace(run, predictions=predictions)
