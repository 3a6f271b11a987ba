"""Write-ahead journal for recovering changes that span multiple writes.

A job stages its rows, records the intended change, applies it, and clears the entry. A pending
entry means the previous run was interrupted. The next run then completes the change from the
staged rows instead of recomputing them from partially updated data.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackfeed.storage import (
    resolve_hadoop_path,
    read_text_file,
    get_shared_root,
    generate_unique_name,
    write_note,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingChange:
    """An in-progress change, with its journaled metadata and optional staged rows."""

    spark: SparkSession
    notes: dict[str, Any]
    subject: str | None = None
    folder: str | None = None
    schema: dict[str, Any] | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows."""
        return self.spark.read.schema(StructType.fromJson(self.schema)).parquet(
            self.folder
        )


class Journal:
    """Tracks the pending change, if any, of the single writer identified by ``name``.

    ``subject`` returns the current ID of the target table. A change is only recovered on the table
    it started on, never on one that has since been restored or recreated under the same name.
    """

    def __init__(
        self, spark: SparkSession, name: str, subject: Callable[[], str | None]
    ) -> None:
        self._spark = spark
        self._subject = subject
        self._folder = (
            f"{get_shared_root(spark)}/journal/{quote(name, safe='').replace('%', '+')}"
        )
        self._note = f"{self._folder}/pending.json"
        self._staged_here: str | None = None

    def pending(self) -> PendingChange | None:
        """Return the change left unfinished by an interrupted run, if any."""
        try:
            entry = json.loads(read_text_file(self._spark, self._note) or "null")
        except json.JSONDecodeError:
            # The entry is only written before the first write and after the last one, so a
            # truncated entry never indicates a partially applied change.
            return None
        if not entry:
            return None
        change = PendingChange(self._spark, **entry)
        if change.subject == self._subject():
            return change
        logger.warning("not completing a change to a table that is gone: %s", entry)
        self.finish()
        return None

    def begin(self, df: DataFrame | None = None, **notes: Any) -> PendingChange:
        """Stage ``df`` and record ``notes`` so that the change is recoverable after a restart."""
        entry: dict[str, Any] = {"notes": notes, "subject": self._subject()}
        if df is not None:
            self._staged_here = f"{self._folder}/{generate_unique_name('rows')}"
            df.write.parquet(self._staged_here)
            entry.update(folder=self._staged_here, schema=df.schema.jsonValue())
        write_note(self._spark, self._note, json.dumps(entry))
        return PendingChange(self._spark, **entry)

    def finish(self, keep_rows: bool = False) -> None:
        """Clear the journal entry and delete any rows staged by this instance.

        With ``keep_rows``, deletion is deferred until the application exits.
        """
        write_note(self._spark, self._note, "null")
        if self._staged_here:
            filesystem, path = resolve_hadoop_path(self._spark, self._staged_here)
            if keep_rows:
                filesystem.deleteOnExit(path)
            else:
                filesystem.delete(path, True)
            self._staged_here = None
