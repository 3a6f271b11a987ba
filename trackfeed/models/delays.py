"""Models that predict delay probability and delay duration from status reports.

Both are trained on reports before a cutoff date and evaluated on reports on or after it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfeed.feeds.status import TIMED_COLUMNS, is_delayed, is_disrupted
from trackfeed.functions.text import whole_number
from trackfeed.functions.times import seconds_between, time_bucket, time_literal
from trackfeed.models.causes import extract_cause_phrase
from trackfeed.models.effects import EffectsModel
from trackfeed.models.scores import ModelRun
from trackfeed.operators.cleaning import require_not_null

HORIZON = timedelta(minutes=60)

NEXT_DELAY_MODEL = EffectsModel(
    "mean_squared_error",
    [["delayed"], ["delayed", "troubled"], ["troubled", "hour"], ["troubled", "line"]],
    shrinkage=200,
    lowest=0.0,
    highest=1.0,
)
DELAY_MINUTES_MODEL = EffectsModel(
    "mean_absolute_error",
    [["status"], ["troubled", "cause"], ["troubled", "hour"], ["troubled", "line"]],
    shrinkage=10,
    lowest=0.0,
)


def predict_next_delay(reports: DataFrame, cutoff: date, model_folder: str) -> ModelRun:
    """Predict ``p_delay``, the probability that a route's next report is a delay.

    There is one prediction per route and report time on or after ``cutoff``.
    """
    before_cutoff = F.col("event_time") < time_literal(cutoff)
    features = _labelled_states(reports).withColumns(
        {
            "hour": F.hour("event_time"),
            "for_training": F.col("next_time") < time_literal(cutoff),
            "for_scoring": ~before_cutoff,
        }
    )
    run = NEXT_DELAY_MODEL.train_and_score(features, model_folder)
    predictions = run.predictions.selectExpr(
        "line", "route", "event_time", "prediction AS p_delay"
    )
    return replace(run, predictions=predictions)


def _labelled_states(reports: DataFrame) -> DataFrame:
    """Label each route and time with whether the next state within the horizon is delayed.

    The next state is in the same horizon-sized time bucket or the following one, so each state is
    also replicated to the preceding bucket. No window then spans more than two buckets of a route.
    """
    keys = ["line", "route"]
    states = (
        require_not_null(reports, ["event_time", *keys, "status"])
        .groupBy(*keys, "event_time")
        .agg(
            F.bool_or(is_delayed()).alias("delayed"),
            F.bool_or(is_disrupted()).alias("troubled"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "block").orderBy("event_time")
    within_horizon = (
        seconds_between("event_time", "next.event_time") <= HORIZON.total_seconds()
    )
    return (
        states.withColumn("blocks_back", F.explode(F.lit([0, 1])))
        .withColumn("block", time_bucket("event_time", HORIZON) - F.col("blocks_back"))
        .withColumn(
            "next", F.lead(F.struct("event_time", "delayed")).over(bucket_window)
        )
        .filter("blocks_back = 0")
        .withColumn("next", F.when(within_horizon, F.col("next")))
        .selectExpr(
            *states.columns,
            "next.event_time AS next_time",
            "int(next.delayed) AS label",
        )
    )


def impute_delay_minutes(
    reports: DataFrame, cutoff: date, model_folder: str
) -> ModelRun:
    """Estimate delay durations as ``predicted_minutes``.

    Predictions cover distinct reports that have no parseable delay or are on or after ``cutoff``.
    """
    label = whole_number("delay_time", max_digits=3)
    for_training = label.isNotNull() & (F.col("event_time") < time_literal(cutoff))
    features = (
        require_not_null(reports, ["event_time"])
        .distinct()
        .withColumns(
            {
                "label": label,
                "troubled": is_disrupted(),
                "cause": extract_cause_phrase(F.coalesce("reason", F.lit(""))),
                "hour": F.hour("event_time"),
                "for_training": for_training,
                "for_scoring": ~for_training,
            }
        )
    )
    run = DELAY_MINUTES_MODEL.train_and_score(features, model_folder)
    predictions = run.predictions.selectExpr(
        *TIMED_COLUMNS, "prediction AS predicted_minutes"
    )
    return replace(run, predictions=predictions)
