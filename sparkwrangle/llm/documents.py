"""Document keys, staging tables and filters shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    monotonically_increasing_id,
    some,
    struct,
    to_json,
    xxhash64,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.llm.bloom import BloomFilter
from sparkwrangle.operators.joins import fits_broadcast, join_lookup
from sparkwrangle.operators.sizing import measure
from sparkwrangle.session import changed_settings
from sparkwrangle.storage import materialize, temporaries_released, temporary_folder

WORD = r"[^\x20\x09-\x0D]+"
# Identifies a document consistently across scans, even when ids are duplicated or null.
DOCUMENT_KEY = ("doc_id", "text_hash")

_FILTER_BITS_PER_KEY = 16
_STAGE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker hold several off-heap copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id, text_hash, *extra_cols, text``, dropping all other input columns."""
    return docs.select(*document_key(), *extra_cols, text_or_empty().alias("text"))


def id_order() -> list[Column]:
    """Return sort keys for ascending ``doc_id`` with nulls last and a deterministic tie-breaker."""
    return [col("doc_id").isNull().alias("unnamed"), *map(col, DOCUMENT_KEY)]


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def stage(df: DataFrame, *, rows_per_group: int | None = None) -> DataFrame:
    """Write a staging table to shared storage, where it survives executor loss, and return a scan of it."""
    with changed_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, rows_per_group=rows_per_group)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and immediately delete the intermediate tables it created."""
    path = temporary_folder(spark, "stage")
    with temporaries_released(spark), changed_settings(spark, _STAGE_SETTINGS):
        result = compute()
        result.write.mode("append").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def stage_with_row_id(df: DataFrame) -> DataFrame:
    """Stage ``df`` with a unique ``row_id``. Once written, the ids are stable across task retries."""
    return stage(df.withColumn("row_id", monotonically_increasing_id()))


def row_struct(docs: DataFrame) -> Column:
    """Pack all input columns into a ``row`` struct to avoid column name collisions."""
    return struct(*map(named, docs.columns)).alias("row")


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), row_struct(docs))


def _anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join against staged, distinct keys. If they are too large to broadcast, join only Bloom filter matches."""
    lookup = keys.select(*DOCUMENT_KEY, lit(True).alias("unwanted"))
    spark, size = docs.sparkSession, measure(lookup)

    def anti_join(df: DataFrame) -> DataFrame:
        joined = join_lookup(
            _pack_rows(df), lookup, DOCUMENT_KEY, null_safe=True, lookup_size=size
        )
        return joined.filter(col("unwanted").isNull()).select("row.*")

    if fits_broadcast(spark, size):
        return anti_join(docs)
    id_hash = xxhash64(col("doc_id").cast("long"))
    may_match = BloomFilter.of(
        lookup, id_hash, _FILTER_BITS_PER_KEY * size.rows
    ).may_hold(spark, id_hash)
    return docs.filter(~may_match).union(anti_join(docs.filter(may_match)))


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in ``keys_to_drop``."""
    return _anti_join_keys(docs, stage(keys_to_drop.select(*DOCUMENT_KEY).distinct()))


def deduplicate_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document key flagged ``kept`` in ``decisions``, which must have one row per input row.

    Only dropped or duplicated keys are looked up, which avoids shuffling the text of other rows. Ties between rows
    with the same key are broken by the non-text columns.
    """
    key_stats = decisions.groupBy(*DOCUMENT_KEY).agg(
        some("kept").alias("kept"), count("*").alias("n_rows")
    )
    lookup = stage(key_stats.filter(~col("kept") | (col("n_rows") > 1)).drop("n_rows"))
    unique = _anti_join_keys(docs, lookup)
    if lookup.filter("kept").isEmpty():
        return unique
    duplicates = join_lookup(
        _pack_rows(docs), lookup.filter("kept"), DOCUMENT_KEY, "inner", null_safe=True
    )
    sort_key = to_json(
        struct(*(col("row")[name] for name in docs.columns if name != "text"))
    )
    return unique.union(
        duplicates.groupBy(*DOCUMENT_KEY)
        .agg(min_by("row", sort_key).alias("row"))
        .select("row.*")
    )
