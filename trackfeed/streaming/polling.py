"""Poll the arrivals service from the executors, with one request per line per trigger.

Responses are written to a landing directory as ``ARRIVAL_POLLS`` rows. The publisher reads them
from there, so a slow topic does not delay polling, and every snapshot can be validated or
replayed later.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.partitioning import shuffle_partition_count
from trackfeed.schemas import ARRIVAL_POLLS, STRING, TIMESTAMP_NTZ, build_schema
from trackfeed.streaming.runs import StreamConfig

_RESPONSE_SCHEMA = build_schema(line_name=STRING, polled_at=TIMESTAMP_NTZ, body=STRING)


@dataclass(frozen=True)
class ArrivalsService:
    """Arrivals API client; ``url`` contains a ``{line}`` placeholder and any access key."""

    url: str = field(repr=False)
    timeout_seconds: float = 5.0
    requests_per_task: int = 16

    def poll(self, lines_df: DataFrame) -> DataFrame:
        """Return one poll record per distinct line name in a single-column DataFrame.

        Requests are sent lazily, when the result is evaluated. A failed request produces a record
        with a null body, which counts toward outage alerts. All polls of a line share a ``run_id``.
        """
        names_df = require_not_null(
            lines_df.toDF("line_name"), ["line_name"]
        ).distinct()
        responses_df = names_df.repartition(
            shuffle_partition_count(names_df)
        ).mapInArrow(self._ask_all, _RESPONSE_SCHEMA)
        id_columns = {
            "poll_id": F.xxhash64("line_name", "polled_at"),
            "run_id": F.xxhash64("line_name"),
        }
        return responses_df.withColumns(id_columns).select(*ARRIVAL_POLLS.names)

    def _ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.requests_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(self._ask, batch["line_name"].to_pylist()))
                yield pa.RecordBatch.from_pylist(
                    responses, to_arrow_schema(_RESPONSE_SCHEMA)
                )

    def _ask(self, line_name: str) -> dict:
        url = self.url.replace("{line}", quote(line_name, safe=""))
        polled_at = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                body = response.read().decode(errors="replace")
        except (OSError, HTTPException):
            body = None
        return {"line_name": line_name, "polled_at": polled_at, "body": body}


def start_polling(
    lines_df: DataFrame,
    service: ArrivalsService,
    landing_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Poll every line once per trigger interval and append the responses to ``landing_path``."""
    ticks_df = lines_df.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return config.start(
        ticks_df,
        lambda *_: service.poll(lines_df).write.mode("append").parquet(landing_path),
    )
