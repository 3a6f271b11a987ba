"""Resolve external services from CLI options and session settings.

Secrets are never passed as CLI options. They come from session settings, which can be loaded
from a properties file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from trackfeed.session import get_settings_by_prefix
from trackfeed.sources.database import SETTINGS_PREFIX, Database
from trackfeed.sources.record_stream import (
    RecordStream,
    create_kinesis_stream,
    recorded_stream,
)
from trackfeed.sources.topics import FolderTopic, KafkaTopic, Topic
from trackfeed.streaming.polling import ArrivalsService

KAFKA_SETTINGS_PREFIX = "spark.trackfeed.kafka."
ARRIVALS_URL_SETTING = "spark.trackfeed.arrivals.secretUrl"


def database(spark: SparkSession) -> Database:
    """Return the database configured in the session settings."""
    db = Database.from_settings(spark)
    if db is None:
        raise ValueError(
            f"set {SETTINGS_PREFIX}url, and user and password under the same prefix"
        )
    return db


def create_arrivals_service(spark: SparkSession) -> ArrivalsService:
    """Create the configured arrivals client. Spark redacts its URL as the key contains "secret"."""
    return ArrivalsService(spark.conf.get(ARRIVALS_URL_SETTING))


def record_stream(spark: SparkSession, address: str) -> RecordStream:
    """Resolve ``kinesis://<name>`` to a Kinesis stream; any other address is a dry-run folder."""
    if address.startswith("kinesis://"):
        return create_kinesis_stream(address.removeprefix("kinesis://"))
    return recorded_stream(spark, "dry-run", address)


def resolve_topic(spark: SparkSession, address: str) -> Topic:
    """Return a Kafka topic for ``kafka://<host:port,...>/<topic>``, else a folder-backed topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(f"{address} does not name both servers and a topic")
    settings = get_settings_by_prefix(spark, KAFKA_SETTINGS_PREFIX)
    return KafkaTopic(
        servers, name, {f"kafka.{key}": value for key, value in settings.items()}
    )
