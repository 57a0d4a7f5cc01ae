"""Splits a table into upload chunks and reports success metrics for each upload."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    rint,
    struct,
    try_divide,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.ordering import number_rows
from sparkwrangle.operators.sizing import DEFAULT_BUDGET, ChunkBudget, measure


def chunk_number(row_number: Column, rows_per_chunk: int) -> Column:
    return call_function("div", row_number - 1, lit(rows_per_chunk)) + 1


def assign_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    budgets: Mapping[str, ChunkBudget] | None = None,
) -> DataFrame:
    """Assign 1-based chunk numbers to consecutive rows. All chunks but the last have the same row count.

    ``budgets`` maps each output column to its byte budget. The default is ``chunk_no`` at 9 MB.
    """
    size = measure(df)
    numbered_df = number_rows(df, order_by, into="_row", row_count=size.rows)
    budgets = budgets or {"chunk_no": DEFAULT_BUDGET}
    chunk_columns = {
        name: chunk_number(col("_row"), budget.rows_per_chunk(size))
        for name, budget in budgets.items()
    }
    return numbered_df.withColumns(chunk_columns).drop("_row")


def _rounded_ratio(scale: int, numerator: Column, denominator: Column) -> Column:
    """Return ``scale * numerator / denominator`` rounded half to even, or null if ``denominator`` is 0.

    While ``scale * numerator`` is below 2**52, the double quotient is a rounding tie if and only if the exact ratio is.
    """
    return rint(try_divide(numerator.cast("double") * scale, denominator))


def _with_shares(chunk_results: DataFrame) -> DataFrame:
    """Replace the ``_upload`` struct, which holds the totals of each chunk's upload, with the report columns."""
    per_mille = _rounded_ratio(
        1000, col("_upload.n_succeeded"), col("_upload.n_chunks")
    )
    return chunk_results.withColumns(
        {
            "success": coalesce("success", lit(False)),
            "share_pct": _rounded_ratio(
                100, col("n_rows"), col("_upload.n_rows")
            ).try_cast("int"),
            "n_chunks": col("_upload.n_chunks").cast("int"),
            "n_succeeded": col("_upload.n_succeeded").cast("int"),
            "success_pct": (per_mille / 10).cast("decimal(4,1)"),
        }
    ).drop("_upload")


def _upload_totals_struct(
    n_rows: Column, n_chunks: Column, n_succeeded: Column
) -> Column:
    totals = struct(
        n_rows.alias("n_rows"),
        n_chunks.alias("n_chunks"),
        n_succeeded.alias("n_succeeded"),
    )
    return totals.alias("_upload")


def load_report(chunk_results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add upload metrics to a table with ``n_rows`` and ``success`` per chunk. The ``by`` columns identify an upload.

    Adds the chunk's ``share_pct`` of its upload's rows, and the upload's ``n_chunks``, ``n_succeeded`` and
    ``success_pct``, which counts chunks rather than rows. A null ``success`` is treated as a failure.
    """
    totals = _upload_totals_struct(F.sum("n_rows"), count("*"), count_if("success"))
    upload_totals = chunk_results.groupBy(*map(named, by)).agg(totals)
    if by:
        return _with_shares(
            join_lookup(chunk_results, upload_totals, by, null_safe=True)
        )
    return _with_shares(chunk_results.withColumn("_upload", upload_totals.scalar()))


def load_report_from_arrays(uploads: DataFrame, chunks_column: str) -> DataFrame:
    """Compute ``load_report`` without a shuffle for uploads that store their chunks in an array; adds ``chunk_no``."""
    other_columns = [named(name) for name in uploads.columns if name != chunks_column]
    chunk_results = named(chunks_column)
    totals = _upload_totals_struct(
        aggregate(
            array_compact(chunk_results["n_rows"]),
            lit(0).cast("long"),
            lambda acc, n_rows: acc + n_rows,
        ),
        array_size(chunk_results),
        array_size(F.filter(chunk_results["success"], lambda success: success)),
    )
    exploded_df = uploads.select("*", totals).select(
        "*", posexplode(chunk_results).alias("_index", "_chunk")
    )
    chunk_no = (col("_index") + 1).alias("chunk_no")
    return _with_shares(
        exploded_df.select(
            *other_columns, chunk_no, "_chunk.n_rows", "_chunk.success", "_upload"
        )
    )
