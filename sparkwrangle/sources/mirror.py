"""Incrementally mirror delimited files from a growing list of URLs, parsing each with its own header."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    sha2,
    size,
    when,
)
from pyspark.sql.types import StructType

from sparkwrangle import storage
from sparkwrangle.session import run_concurrently
from sparkwrangle.sources.blocks import TextBlocks
from sparkwrangle.sources.delimited import DelimitedFiles
from sparkwrangle.sources.downloads import Opener, fetch_files, open_url

_SCHEMAS = {
    "requests": "url string, run_no int, success boolean, n_bytes long, error_text string",
    "headers": "url string, column_names array<string>",
    "records": "url string, record_no long, column_names array<string>, values array<string>",
    "quarantine": "url string, record_no long, record string, n_fields int, width int",
}


class ExportMirror:
    """Append-only ``requests``, ``headers``, ``records`` and ``quarantine`` tables stored under one folder.

    Each run writes to its own folder and commits by writing a marker file that points to it. Output from an
    interrupted run is never visible in the tables, and the next run retries its URLs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def _runs(self) -> list[str]:
        markers = storage.list_names(self._spark, f"{self._path}/done", "*.json")
        return [
            storage.read_marker(self._spark, f"{self._path}/done/{marker}")
            for marker in markers
        ]

    def read(self, table: str) -> DataFrame:
        folders = (f"{self._path}/{run_dir}/{table}" for run_dir in self._runs())
        return self._spark.read.schema(_SCHEMAS[table]).parquet(*folders)

    def sync(
        self,
        urls_df: DataFrame,
        *,
        user: str | None = None,
        password: str = "",
        opener: Opener = open_url,
    ) -> int:
        """Fetch and load each distinct ``url`` that isn't loaded yet, and return the run number."""
        run_no = len(self._runs()) + 1
        run_dir = f"runs/{uuid.uuid4().hex}"
        missing_df = (
            urls_df.select("url")
            .distinct()
            .join(self.read("requests").filter("success"), "url", "left_anti")
        )
        pending_df = storage.materialize(missing_df.withColumn("key", sha2("url", 256)))
        request_options = {"user": user, "password": password, "opener": opener}
        with storage.working_folder(self._spark, "downloads") as folder:
            manifest_df = fetch_files(
                pending_df,
                folder,
                "key",
                keep=["url"],
                file_name=lit("export"),
                **request_options,
            )
            files = DelimitedFiles(TextBlocks.from_saved(manifest_df, folder, ["url"]))
            parsed_df = storage.materialize(files.all_records(data_only=False))
        parsed_df = parsed_df.withColumns(
            {"n_fields": size("values"), "width": size("column_names")}
        )
        field_count_matches = col("n_fields") == col("width")
        tables = {
            "requests": manifest_df.withColumn("run_no", lit(run_no)),
            "headers": parsed_df.filter(col("record_no") == 1),
            "records": parsed_df.filter(field_count_matches & col("is_data")),
            "quarantine": parsed_df.filter(~field_count_matches),
        }

        def write_table(table: str) -> None:
            tables[table].to(StructType.fromDDL(_SCHEMAS[table])).write.parquet(
                f"{self._path}/{run_dir}/{table}"
            )

        run_concurrently(
            self._spark, *(functools.partial(write_table, table) for table in tables)
        )
        storage.write_marker(self._spark, f"{self._path}/done/{run_no}.json", run_dir)
        return run_no

    def status(self) -> DataFrame:
        """Return ``n_requests`` per ``url``, plus ``loaded_in, column_names, n_records, n_values`` if it is loaded."""
        loaded_in = F.max(when(col("success"), col("run_no"))).alias("loaded_in")
        requests_df = (
            self.read("requests")
            .groupBy("url")
            .agg(count("*").cast("int").alias("n_requests"), loaded_in)
        )
        n_values = F.sum(size(array_compact("values"))).alias("n_values")
        counts_df = (
            self.read("records")
            .groupBy("url")
            .agg(count("*").alias("n_records"), n_values)
        )
        joined_df = requests_df.join(self.read("headers"), "url", "left").join(
            counts_df, "url", "left"
        )
        defaults = {"column_names": array(), "n_records": lit(0), "n_values": lit(0)}
        is_loaded = col("loaded_in").isNotNull()
        return joined_df.withColumns(
            {
                name: when(is_loaded, coalesce(name, default))
                for name, default in defaults.items()
            }
        )
