"""Checkpoint long-running loads in a ledger so they can resume after an interruption."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sparkwrangle import storage
from sparkwrangle.functions.columns import named
from sparkwrangle.operators.chunks import chunk_number
from sparkwrangle.operators.ordering import number_rows
from sparkwrangle.operators.sizing import ceil_div
from sparkwrangle.session import run_concurrently

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "chunk_no int, attempt int, n_rows bigint, success boolean, error_text string"
)


class ResumableLoad:
    """Load a folder table in chunks, each a parallel write to its own ``chunk_no=<n>`` partition.

    The ledger under ``_ledger`` records each chunk's key range and outcomes. Writing a chunk overwrites its
    partition, discarding any partial output from an interrupted write. The input must not change between attempts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._ledger = f"{path}/_ledger/entries"

    def run(
        self,
        df: DataFrame,
        key: str,
        n_chunks: int,
        *,
        at_once: int = 4,
        verify: Callable[[int, str], None] | None = None,
    ) -> list[int]:
        """Write the pending chunks, up to ``at_once`` concurrently, and return their chunk numbers.

        Chunks are equal-sized ranges of ``key``, a unique, non-null integer or string column. ``verify`` is called
        with each written chunk's number and folder before the chunk is marked complete. Errors are also recorded,
        and abort the attempt once the in-flight chunks have finished.
        """
        ranges = self._key_ranges(df, key, n_chunks)
        done_markers = set(storage.list_names(self._spark, self._ledger, "done-*"))
        pending = [
            chunk_no
            for chunk_no in range(1, len(ranges) + 1)
            if f"done-{chunk_no}.json" not in done_markers
        ]
        if not pending:
            return []

        attempt = storage.count_entries(self._spark, f"{self._ledger}/attempt-*") + 1
        self._record(f"attempt-{attempt}", pending=pending)
        write_jobs = [
            functools.partial(
                self._send,
                df.filter(named(key).between(*ranges[chunk_no - 1])),
                chunk_no,
                attempt,
                verify,
            )
            for chunk_no in pending
        ]
        for start in range(0, len(write_jobs), at_once):
            run_concurrently(self._spark, *write_jobs[start : start + at_once])
        return pending

    def outcomes(self) -> DataFrame:
        """Return ``chunk_no, attempt, n_rows, success, error_text`` from the ledger, including failed attempts."""
        return (
            self._spark.read.schema(_OUTCOME_SCHEMA)
            .json(self._ledger)
            .filter(col("chunk_no").isNotNull())
        )

    def _key_ranges(self, df: DataFrame, key: str, n_chunks: int) -> list[list]:
        """Return each chunk's min and max key. Simple range predicates let a scan skip other chunks' files."""
        plan_path = f"{self._ledger}/plan.json"
        if storage.exists(self._spark, plan_path):
            return storage.read_marker(self._spark, plan_path)["ranges"]
        row_count, non_null_count = df.agg(count("*"), count(named(key))).first()
        if non_null_count < row_count:
            raise ValueError(f"{key} must not be null")
        numbered = number_rows(
            df.select(named(key).alias("key")), ["key"], row_count=row_count
        )
        chunk_no = chunk_number(
            col("row_number"), max(1, ceil_div(row_count, n_chunks))
        )
        ranges = [
            list(row[1:])
            for row in sorted(
                numbered.groupBy(chunk_no).agg(F.min("key"), F.max("key")).collect()
            )
        ]
        if any(
            previous[1] == current[0] for previous, current in zip(ranges, ranges[1:])
        ):
            raise ValueError(f"{key} must be unique")
        self._record("plan", ranges=ranges)
        return ranges

    def _send(
        self,
        chunk: DataFrame,
        chunk_no: int,
        attempt: int,
        verify: Callable[[int, str], None] | None,
    ) -> None:
        folder = f"{self._path}/chunk_no={chunk_no}"
        observation = Observation()
        outcome = {"chunk_no": chunk_no, "attempt": attempt}
        try:
            chunk.observe(observation, count("*").alias("n_rows")).write.mode(
                "overwrite"
            ).parquet(folder)
            if verify:
                verify(chunk_no, folder)
        except Exception as error:
            self._record(
                f"failed-{chunk_no}-{attempt}",
                **outcome,
                success=False,
                error_text=str(error),
            )
            raise
        self._record(
            f"done-{chunk_no}",
            **outcome,
            success=True,
            n_rows=observation.get["n_rows"],
        )
        log.info("chunk %d is done: %d rows", chunk_no, observation.get["n_rows"])

    def _record(self, name: str, **entry: object) -> None:
        storage.write_marker(self._spark, f"{self._ledger}/{name}.json", entry)
