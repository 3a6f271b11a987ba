"""Stagewise additive regression on categorical features.

Each factor is a group of columns. Its effect for a category is the mean or median residual left by
earlier factors, so fitting takes one aggregation per factor, scoring takes one join per factor, and
the saved model is a few human-readable tables. The first factor alone is the baseline. Later
effects are shrunk towards zero for categories with few examples, to limit overfitting.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.models.scores import ModelRun, report_scores
from trackfeed.operators.joins import fits_broadcast, join_on
from trackfeed.sources.files import store_folder
from trackfeed.storage import materialize, read_text_file, write_note


@dataclass(frozen=True)
class Loss:
    """SQL templates for a loss: group estimator, label transform and its inverse, and row error."""

    typical: str
    to_scale: str
    from_scale: str
    error: str


LOSSES = {
    # Monotonic transforms preserve the median, and a log-like scale makes effects multiplicative.
    "mean_absolute_error": Loss(
        "percentile_approx({}, 0.5)", "asinh({})", "sinh({})", "abs({})"
    ),
    "mean_squared_error": Loss("avg({})", "double({})", "{}", "pow({}, 2)"),
}


@dataclass(frozen=True)
class EffectsModel:
    """Model specification; ``shrinkage`` is the sample size at which an effect gets half weight."""

    metric: str
    factors: Sequence[Sequence[str]]
    shrinkage: float
    lowest: float | None = None
    highest: float | None = None

    def fit(self, train_df: DataFrame, folder: str) -> None:
        """Fit the model to the ``label`` column and save it in ``folder``."""
        loss = LOSSES[self.metric]
        estimate_sql = loss.typical.format("residual")
        df = train_df.withColumn("residual", F.expr(loss.to_scale.format("label")))
        intercept = df.selectExpr(estimate_sql).first()[0] or 0.0
        df = df.withColumn("residual", F.col("residual") - intercept)
        use_broadcast = []
        for stage, columns in enumerate(self.factors):
            weight_sql = f"count(*) / (count(*) + {self.shrinkage if stage else 0})"
            effects = df.groupBy(*columns).agg(
                F.expr(f"{estimate_sql} * {weight_sql} AS effect")
            )
            effects = store_folder(effects, f"{folder}/effects_{stage}")
            use_broadcast.append(fits_broadcast(effects))
            df = _join_effects(df, effects, columns, use_broadcast[stage])
            df = df.withColumn("residual", F.expr("residual - effect")).drop("effect")
        metadata = {
            "intercept": intercept,
            "is_small": use_broadcast,
            "model": asdict(self),
        }
        write_note(train_df.sparkSession, f"{folder}/model.json", json.dumps(metadata))

    def train_and_score(self, df: DataFrame, folder: str) -> ModelRun:
        """Fit on the ``for_training`` rows, then predict and evaluate the ``for_scoring`` rows."""
        df = materialize(df.filter("for_training OR for_scoring"))
        self.fit(df.filter("for_training"), folder)
        scored = predict(df.filter("for_scoring"), folder)
        error = LOSSES[self.metric].error
        errors = (
            F.expr(error.format(f"{name} - label"))
            for name in ("prediction", "baseline")
        )
        scores = report_scores(
            scored.filter("label IS NOT NULL"), self.metric, *errors, folder
        )
        return ModelRun(scored, scores)


def predict(df: DataFrame, folder: str) -> DataFrame:
    """Add ``prediction`` and ``baseline`` from a saved model; unseen categories contribute zero."""
    spark = df.sparkSession
    metadata = _read_model_metadata(spark, folder)
    model = EffectsModel(**metadata["model"])
    terms = [f"double('{metadata['intercept']!r}')"]
    scored = df
    for stage, columns in enumerate(model.factors):
        schema = df.select(*columns, F.lit(0.0).alias("effect")).schema
        effects = spark.read.schema(schema).parquet(f"{folder}/effects_{stage}")
        effects = effects.withColumnRenamed("effect", f"_effect_{stage}")
        scored = _join_effects(scored, effects, columns, metadata["is_small"][stage])
        terms.append(f"coalesce(_effect_{stage}, 0)")
    prediction, baseline = (
        F.expr(LOSSES[model.metric].from_scale.format(" + ".join(selected_terms)))
        for selected_terms in (terms, terms[:2])
    )
    clipped = F.least(F.greatest(prediction, F.lit(model.lowest)), F.lit(model.highest))
    return scored.select(
        *df.columns, clipped.alias("prediction"), baseline.alias("baseline")
    )


def _join_effects(
    df: DataFrame, effects: DataFrame, columns: Sequence[str], use_broadcast: bool
) -> DataFrame:
    """Left-join an effects table, broadcasting it if it was small enough at training time."""
    effects = F.broadcast(effects) if use_broadcast else effects
    return join_on(df, effects, columns, "left", nulls_match=True)


def _read_model_metadata(spark: SparkSession, folder: str) -> dict:
    metadata_json = read_text_file(spark, f"{folder}/model.json")
    if metadata_json is None:
        raise FileNotFoundError(f"{folder} holds no model")
    return json.loads(metadata_json)
