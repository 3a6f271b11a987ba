"""Predict the original status of reports recoded to 'Delay' from their reason text.

The classifier is multinomial naive Bayes with add-one smoothing. It is a table of word counts, so
it trains in one aggregation and scores in one join, regardless of vocabulary size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfeed.feeds.status import DELAY, is_delayed
from trackfeed.functions.columns import with_pushdown_barrier
from trackfeed.functions.times import epoch_seconds, time_literal
from trackfeed.models.scores import ModelRun, report_scores
from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.joins import join_on, lookup_join
from trackfeed.operators.partitioning import shuffle_partition_count
from trackfeed.session import run_concurrently
from trackfeed.sources.files import write_folder
from trackfeed.storage import materialize, read_text_file, write_note

# The baseline counts every run of ASCII letters. The other variant skips capitalised words: when
# those are line and station names, they overfit the model to incidents seen in training.
WORD_PATTERNS = {
    "baseline": r"[A-Za-z]+",
    "nameless": r"(?<!\p{L})(?!\p{Lu}\p{Ll})\p{L}+",
}
VALIDATION_FRACTION = 0.25

# Appended once to every text, so its count per status is the number of examples.
_BIAS_TOKEN = ""


def restore_statuses(
    reports: DataFrame, history: DataFrame, cutoff: date, model_folder: str
) -> ModelRun:
    """Train on delay reports before ``cutoff`` and return a ``predicted_status`` per reason.

    Predictions cover delay reports on or after ``cutoff`` and the 'Delay' rows in ``history``.
    """
    has_reason = F.col("reason") != ""
    examples = materialize(
        require_not_null(reports, ["event_time"])
        .filter(has_reason & is_delayed())
        .distinct()
        .select("reason", "status", "event_time")
        .withColumn("earlier", F.col("event_time") < time_literal(cutoff))
    )
    fit(examples.filter("earlier"), model_folder)

    test_df = examples.filter("NOT earlier")
    recoded_df = history.filter(has_reason & (F.col("status") == DELAY))
    reasons = test_df.select("reason").union(recoded_df.select("reason"))
    predictions = materialize(predict(reasons, model_folder))
    correct_flags = (
        F.expr(f"int({name} <=> status)") for name in ("model", "baseline")
    )
    scored = lookup_join(test_df, predictions, ["reason"])
    scores = report_scores(scored, "accuracy", *correct_flags, model_folder)
    return ModelRun(
        predictions.selectExpr("reason", "model AS predicted_status"), scores
    )


def fit(examples: DataFrame, folder: str) -> None:
    """Train each variant to predict ``status`` from ``reason``; save all and record the best."""
    spark = examples.sparkSession
    run_concurrently(
        spark,
        lambda: write_folder(_fit_weights(examples), f"{folder}/weights"),
        lambda: write_note(spark, f"{folder}/variant", _select_best_variant(examples)),
    )


def predict(reasons: DataFrame, folder: str) -> DataFrame:
    """Predict a status for each distinct ``reason`` with the saved ``model`` and ``baseline``."""
    spark = reasons.sparkSession
    predictions = _predict_by_variant(reasons, spark.read.parquet(f"{folder}/weights"))
    model_col = F.col(read_text_file(spark, f"{folder}/variant")).alias("model")
    return predictions.select("reason", "baseline", model_col)


def _select_best_variant(examples: DataFrame) -> str:
    """Return the most accurate variant on a chronological train/validation split.

    Whether capitalisation indicates a name depends on the author. Ties go to the baseline.
    """
    df = examples.withColumn("second", epoch_seconds("event_time").cast("double"))
    cutoff = next(
        iter(df.approxQuantile("second", [1 - VALIDATION_FRACTION], 0.001)), 0.0
    )
    train_df = df.filter(F.col("second") < cutoff)
    val_df = df.filter(F.col("second") >= cutoff)
    val_counts = val_df.groupBy("reason", "status").count()
    predictions = _predict_by_variant(
        val_counts.select("reason"), _fit_weights(train_df)
    )
    correct = (
        F.expr(f"sum(if({name} <=> status, count, 0)) AS {name}")
        for name in WORD_PATTERNS
    )
    scores = val_counts.join(predictions, "reason").agg(*correct).first()
    return max(WORD_PATTERNS, key=lambda name: scores[name] or 0)


def _fit_weights(examples: DataFrame) -> DataFrame:
    texts = examples.groupBy("reason", "status").count()
    word_counts = materialize(
        _tokenize(texts)
        .groupBy("variant", "word", "status")
        .agg(F.sum("count").alias("uses"))
    )
    is_word = F.col("word") != _BIAS_TOKEN
    per_word = word_counts.groupBy("variant", "word").agg(
        F.count("*").alias("statuses")
    )
    vocab_sizes = per_word.groupBy("variant").agg(
        F.count_if(is_word).alias("vocabulary")
    )
    per_status = word_counts.groupBy("variant", "status").agg(
        F.sum(F.when(is_word, F.col("uses")).otherwise(0)).alias("all_uses")
    )
    df = join_on(word_counts, per_word, ["variant", "word"])
    df = join_on(
        df, join_on(per_status, vocab_sizes, ["variant"]), ["variant", "status"]
    )
    return df.select(
        "variant",
        "word",
        "status",
        F.ln(F.col("uses") + is_word.cast("int")).alias("gain"),
        F.when(is_word, 1 / F.col("statuses")).otherwise(0).alias("word_share"),
        F.expr("ln(greatest(all_uses + vocabulary, 1)) AS cost_per_word"),
    )


def _predict_by_variant(reasons: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each variant's predicted status for every distinct ``reason``.

    A status's score is the total ``gain`` of its matching words, minus ``cost_per_word`` for each
    in-vocabulary word in the text. A word's ``word_share`` sums to 1 across its statuses, so
    summing the shares counts the in-vocabulary words.
    """
    # Key tokens by the text's hash; copying the text to each token would take quadratic space.
    texts = reasons.distinct().withColumn(
        "digest", with_pushdown_barrier(F.unhex(F.sha2("reason", 256)))
    )
    texts = texts.repartition(shuffle_partition_count(texts), "digest")
    known_word_count = F.sum("word_share").over(Window.partitionBy("digest", "variant"))
    argmax_exprs = (
        F.expr(
            f"max(if(variant = '{name}', struct(score, status), NULL)).status AS {name}"
        )
        for name in WORD_PATTERNS
    )
    predictions = (
        lookup_join(_tokenize(texts).drop("reason"), weights, ["variant", "word"])
        .groupBy("digest", "variant", "status", "cost_per_word")
        .agg(F.sum("gain").alias("gain"), F.sum("word_share").alias("word_share"))
        .withColumn(
            "score",
            F.round(F.col("gain") - known_word_count * F.col("cost_per_word"), 6),
        )
        .groupBy("digest")
        .agg(*argmax_exprs)
    )
    return texts.join(predictions, "digest", "left").drop("digest")


def _tokenize(texts: DataFrame) -> DataFrame:
    """Explode ``reason`` into one row per ``variant`` and lower-cased ``word`` occurrence."""
    variants = (
        F.struct(
            F.lit(name).alias("variant"),
            F.regexp_extract_all("reason", F.lit(pattern), 0).alias("words"),
        )
        for name, pattern in WORD_PATTERNS.items()
    )
    return (
        texts.select("*", F.inline(F.array(*variants)))
        .withColumn("word", F.explode(F.array_append("words", _BIAS_TOKEN)))
        .select(*texts.columns, "variant", F.lower("word").alias("word"))
    )
