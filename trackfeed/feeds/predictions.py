"""Parse and serialize arrival predictions: many per polled snapshot, one per topic message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.functions.json import (
    is_null_or_whitespace,
    is_json,
    parse_object,
    parse_objects,
)
from trackfeed.functions.times import parse_utc_time, format_utc_time
from trackfeed.operators.messages import to_messages
from trackfeed.schemas import (
    ARRIVALS,
    PREDICTION_JSON,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)

_ID_ONLY_SCHEMA = build_schema(id=STRING)


def has_valid_body() -> Column:
    """Check whether a poll's ``body`` is a JSON array of objects. An empty array is valid."""
    return parse_objects("body", _ID_ONLY_SCHEMA).isNotNull()


def judge_polls(polls: DataFrame) -> DataFrame:
    """Validate each poll body, adding a ``verdict`` and counts of missing and duplicate IDs."""
    verdict = (
        F.when(F.col("elements") > 0, "ok")
        .when(F.isnotnull("_ids"), "empty")
        .when(is_null_or_whitespace("body"), "no_body")
        .when(is_json("body"), "wrong_shape")
        .otherwise("not_json")
    )
    return (
        polls.withColumn("_ids", parse_objects("body", _ID_ONLY_SCHEMA)["id"])
        .selectExpr(
            "*",
            "coalesce(array_size(_ids), 0L) AS elements",
            "coalesce(array_compact(_ids), array()) AS _given",
        )
        .select(
            *polls.columns,
            verdict.alias("verdict"),
            "elements",
            F.expr("elements - size(_given) AS missing_ids"),
            F.expr(
                "bigint(size(_given) - size(array_distinct(_given))) AS repeated_ids"
            ),
        )
    )


def parse_poll_predictions(polls: DataFrame) -> DataFrame:
    """Explode valid polls into one typed row per prediction, with its 1-based snapshot position."""
    exploded = F.posexplode(parse_objects("body", PREDICTION_JSON)).alias(
        "_index", "_prediction"
    )
    return polls.select("poll_id", "polled_at", exploded).select(
        "poll_id", F.expr("_index + 1 AS element_no"), "polled_at", *_typed_fields()
    )


def build_poll_messages(polls: DataFrame) -> DataFrame:
    """Build one message per prediction in each valid poll, keyed by prediction ID."""
    exploded = F.explode(parse_objects("body", PREDICTION_JSON)).alias("prediction")
    predictions = polls.select("poll_id", exploded)
    return to_messages(predictions, "prediction.id", "prediction", carry=["poll_id"])


def encode_arrivals(arrivals: DataFrame) -> DataFrame:
    """Serialize predictions as messages for :func:`decode_messages`, keeping ``predicted_at``."""
    fields = (
        (
            format_utc_time(table_field.name)
            if table_field.dataType == TIMESTAMP_NTZ
            else F.col(table_field.name)
        ).alias(json_field.name)
        for json_field, table_field in zip(PREDICTION_JSON, ARRIVALS, strict=True)
    )
    return to_messages(arrivals, "id", F.struct(*fields), carry=["predicted_at"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deserialize each message value, adding its typed fields and a ``decodable`` flag."""
    parsed = messages.withColumn(
        "_prediction", parse_object("msg_value", PREDICTION_JSON)
    )
    return parsed.select(
        *messages.columns,
        F.isnotnull("_prediction").alias("decodable"),
        *_typed_fields(),
    )


def _typed_fields() -> list[Column]:
    """Map ``_prediction`` fields to typed table columns. Both schemas must have the same order."""
    fields = []
    for json_field, table_field in zip(PREDICTION_JSON, ARRIVALS, strict=True):
        value = F.col(f"_prediction.{json_field.name}")
        typed_value = (
            parse_utc_time(value) if table_field.dataType == TIMESTAMP_NTZ else value
        )
        fields.append(typed_value.alias(table_field.name))
    return fields
