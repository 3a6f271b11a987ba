"""Evaluate a model against a simple baseline on held-out data."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.storage import write_note

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scores:
    """Model and baseline ``metric`` values; both are None if there are no held-out ``examples``."""

    metric: str
    examples: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class ModelRun:
    """Predictions and evaluation scores returned by a training job."""

    predictions: DataFrame
    scores: Scores


def report_scores(
    test_df: DataFrame, metric: str, model: Column, baseline: Column, folder: str
) -> Scores:
    """Average the two per-row metrics, log them, and save them to ``folder/scores.json``."""
    scores = Scores(
        metric, *test_df.agg(F.count("*"), F.avg(model), F.avg(baseline)).first()
    )
    write_note(
        test_df.sparkSession, f"{folder}/scores.json", json.dumps(asdict(scores))
    )
    logger.info("%s: %s", folder, scores)
    return scores
