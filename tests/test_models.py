"""Evaluate each model on held-out data against an independently computed baseline."""

import json
import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, assert_same_rows, duckdb_rows, create_df, collect_tuples
from trackfeed.feeds.status import prepare_sync_feed
from trackfeed.functions.times import time_literal
from trackfeed.models import causes, delays, effects, statuses
from trackfeed.queries import models
from trackfeed.queries.sandbox import read_snapshot_table
from trackfeed.queries.sql_parts import PREPARED_SYNC_FEED, TIMED_REPORT_COLUMNS
from trackfeed.schemas import STATUS_FEED

CUTOFF_SQL = f"TIMESTAMP '{models.CUTOFF}'"
REPORTS_SQL = (
    f"(SELECT DISTINCT * FROM {PREPARED_SYNC_FEED} WHERE event_time IS NOT NULL)"
)

# Each query returns the key, label (if any) and baseline prediction for every row to predict.
NEXT_DELAYS_SQL = f"""
WITH states AS (
    SELECT line, route, event_time, bool_or(status <> 'Good Service') AS delayed FROM {REPORTS_SQL}
    WHERE line IS NOT NULL AND route IS NOT NULL AND status IS NOT NULL GROUP BY ALL
),
labelled AS (
    SELECT *, lead(event_time) OVER of_route AS next_time,
        if(next_time <= event_time + INTERVAL 60 MINUTE, lead(delayed::INT) OVER of_route, NULL)
            AS label
    FROM states WINDOW of_route AS (PARTITION BY line, route ORDER BY event_time)
)
SELECT line, route, event_time, label,
    avg(label) FILTER (next_time < {CUTOFF_SQL}) OVER (PARTITION BY delayed)
FROM labelled QUALIFY event_time >= {CUTOFF_SQL}
"""
DELAY_MINUTES_SQL = f"""
WITH labelled AS (
    SELECT *, if(regexp_full_match(delay_time, '[0-9]{{1,3}}'), delay_time::INT, NULL) AS label,
        if(event_time < {CUTOFF_SQL}, label, NULL) AS known
    FROM {REPORTS_SQL}
)
SELECT {TIMED_REPORT_COLUMNS}, label, coalesce(median(known) OVER (PARTITION BY status), median(known) OVER ())
FROM labelled QUALIFY known IS NULL
"""
ARRIVAL_SLIPS_SQL = f"""
WITH estimates AS (
    SELECT id, predicted_at, max(expected_arrival) AS due, epoch(due - predicted_at) AS wait
    FROM arrivals WHERE id IS NOT NULL AND predicted_at IS NOT NULL AND expected_arrival IS NOT NULL
    GROUP BY 1, 2
),
finals AS (
    SELECT id, max(predicted_at) AS made, arg_max(due, predicted_at) AS arrived
    FROM estimates GROUP BY id
),
labelled AS (
    SELECT *,
        if(epoch(arrived - made) <= 120 AND predicted_at < made, epoch(arrived - due), NULL)
            AS label,
        if(made < {CUTOFF_SQL}, label, NULL) AS known
    FROM estimates JOIN finals USING (id)
)
SELECT id, predicted_at, label,
    coalesce(median(known) OVER (PARTITION BY floor(wait / 60)), median(known) OVER ())
FROM labelled QUALIFY predicted_at >= {CUTOFF_SQL}
"""
DISRUPTIONS_SQL = f"""
SELECT reason, status, event_time < {CUTOFF_SQL} FROM {REPORTS_SQL}
WHERE reason <> '' AND status <> 'Good Service'
"""

REGRESSION_CASES = {
    models.predict_next_delay: (NEXT_DELAYS_SQL, lambda residual: residual**2, (0, 1)),
    models.impute_delay_minutes: (DELAY_MINUTES_SQL, abs, (0, math.inf)),
    models.correct_arrival_estimates: (ARRIVAL_SLIPS_SQL, abs, (-math.inf, math.inf)),
}


@pytest.mark.parametrize("query", REGRESSION_CASES, ids=lambda query: query.__name__)
def test_regression_predicts_all_rows_within_baseline_tolerance(
    spark, data_dir, sample_dir, query
):
    sql, loss_fn, (lower, upper) = REGRESSION_CASES[query]
    expected = duckdb_rows(data_dir, sql)
    result = collect_tuples(query(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], [row[:-2] for row in expected])
    predictions = {row[:-1]: row[-1] for row in result}
    assert all(
        math.isfinite(value) and lower <= value <= upper
        for value in predictions.values()
    )
    if data_dir == sample_dir:
        labelled = [(row[:-2], *row[-2:]) for row in expected if row[-2] is not None]
        model_loss = fmean(
            loss_fn(predictions[key] - label) for key, label, _ in labelled
        )
        assert model_loss <= 1.05 * fmean(
            loss_fn(baseline - label) for _, label, baseline in labelled
        )


def train_naive_bayes(examples):
    def tokenize(text):
        return [word.lower() for word in re.findall("[A-Za-z]+", text)]

    class_counts = Counter(status for _, status in examples)
    token_counts = defaultdict(Counter)
    for reason, status in examples:
        token_counts[status].update(tokenize(reason))
    vocabulary = set().union(*token_counts.values())

    def score(reason, status):
        total = token_counts[status].total() + len(vocabulary)
        likelihoods = (
            (token_counts[status][w] + 1) / total
            for w in tokenize(reason)
            if w in vocabulary
        )
        return math.log(class_counts[status]) + sum(map(math.log, likelihoods))

    return lambda reason: max(class_counts, key=lambda status: score(reason, status))


def test_restored_status_accuracy_is_comparable_to_naive_bayes(
    spark, data_dir, sample_dir
):
    examples = duckdb_rows(data_dir, DISRUPTIONS_SQL)
    training = [
        (reason, status) for reason, status, before_cutoff in examples if before_cutoff
    ]
    held_out = [
        (reason, status)
        for reason, status, before_cutoff in examples
        if not before_cutoff
    ]
    collapsed_sql = (
        "SELECT reason FROM status_history WHERE status = 'Delay' AND reason <> ''"
    )
    result = collect_tuples(models.restore_collapsed_status(spark, data_dir))

    expected_reasons = {
        row[0] for row in held_out + duckdb_rows(data_dir, collapsed_sql)
    }
    assert sorted(reason for reason, _ in result) == sorted(expected_reasons)
    assert {status for _, status in result} <= {status for _, status in training}
    if data_dir == sample_dir:
        model_accuracy, baseline_accuracy = (
            fmean(classify(reason) == status for reason, status in held_out)
            for classify in (dict(result).get, train_naive_bayes(training))
        )
        assert model_accuracy >= baseline_accuracy - 0.02


@pytest.mark.parametrize(
    "recased", ["initcap(reason)", "upper(left(reason, 1)) || lower(substr(reason, 2))"]
)
def test_restored_status_accuracy_is_robust_to_casing(
    spark, sample_dir, tmp_path, recased
):
    feed_df, history_df = (
        read_snapshot_table(spark, sample_dir, name)
        for name in ("sync_feed", "status_history")
    )
    reports_df = prepare_sync_feed(feed_df).withColumn("reason", F.expr(recased))
    scores = statuses.restore_statuses(
        reports_df, history_df, models.CUTOFF, str(tmp_path)
    ).scores
    assert scores.model >= scores.baseline - 0.02 > 0.5


def test_imputation_does_not_leak_held_out_labels(box):
    reports_df = prepare_sync_feed(box.read("sync_feed"))
    before_cutoff = F.col("event_time") < time_literal(models.CUTOFF)
    masked_df = reports_df.withColumn(
        "delay_time", F.when(before_cutoff, F.col("delay_time"))
    )
    original_predictions, masked_predictions = (
        delays.impute_delay_minutes(df, models.CUTOFF, box.path(name)).predictions
        for name, df in {"first": reports_df, "second": masked_df}.items()
    )
    assert_same_rows(
        original_predictions.drop("delay_time").distinct(),
        masked_predictions.drop("delay_time").distinct(),
    )


def test_saved_model_persists_metrics_and_predicts_new_rows(spark, tmp_path):
    examples = [
        ("a", 1.0, True, False),
        ("b", 3.0, True, False),
        ("a", 2.0, False, True),
    ]
    df = create_df(
        spark,
        examples,
        "kind string, label double, for_training boolean, for_scoring boolean",
    )
    model = effects.EffectsModel("mean_squared_error", [["kind"]], shrinkage=0)
    model.train_and_score(df, str(tmp_path))

    scores = json.loads(Path(tmp_path, "scores.json").read_text())
    assert scores == {
        "metric": "mean_squared_error",
        "examples": 1,
        "model": 1,
        "baseline": 1,
    }
    predictions_df = effects.predict(
        create_df(spark, [("b",), ("unseen",)], "kind string"), str(tmp_path)
    )
    assert_same_rows(
        predictions_df.select("kind", "prediction"), [("b", 3.0), ("unseen", 2.0)]
    )


def test_causes_are_grouped_across_lines_locations_and_phrasings(spark):
    # The reason strings are synthetic.
    expected = {
        "Red: trains are late because of a stuck signal near Alder.": "a stuck signal",
        "Blue: no trains because of a stuck signal at Birch. Use buses.": "a stuck signal",
        "Held up by stuck signals": "a stuck signal",
        "The signal at Cedar is stuck": "a stuck signal",
        "Red: trains are late due to geese on the line near Alder.": "geese on the line",
        "Nobody knows why": None,
    }
    rows = [(1, "t", "Red", "Halted", reason, None, "A", NOON) for reason in expected]
    grouped_df = causes.group_causes(create_df(spark, rows, STATUS_FEED))
    assert dict(collect_tuples(grouped_df.select("reason", "cause"))) == expected


def test_few_causes_cover_nearly_all_disruption_reports(spark, sample_dir):
    report_counts = Counter()
    grouped_rows = collect_tuples(models.group_delay_causes(spark, sample_dir))
    for _, cause, count in grouped_rows:
        report_counts[cause] += count
    assert len(report_counts) < len(grouped_rows) / 20
    assert report_counts[None] < 0.02 * report_counts.total()
