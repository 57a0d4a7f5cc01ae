"""Applies a Python function to every row, recording errors instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from sparkwrangle.functions.columns import named
from sparkwrangle.operators.rows import check_choice


def _to_python(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Only strings use the much faster NumPy path, as it alters other types' nulls."""
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if pa.types.is_string(column.type)
        else column.to_pylist()
    )


def _try_apply_rows(
    function: Callable[..., Any],
    rows: Iterable[tuple],
    handled_exceptions: tuple[type[Exception], ...],
) -> tuple[list, list]:
    """Return parallel lists of results and error messages. For each row, at least one of the two is None."""
    results, errors = [], []
    for row in rows:
        try:
            results.append(function(*row))
            errors.append(None)
        except handled_exceptions as error:
            results.append(None)
            errors.append(f"Error: {error}")
    return results, errors


def safe_apply(
    df: DataFrame,
    function: Callable[..., Any],
    inputs: Sequence[str],
    result_type: DataType | str,
    *,
    args: Sequence[Any] = (),
    kwargs: Mapping[str, Any] | None = None,
    into: str = "result",
    on_error: str = "record",
) -> DataFrame:
    """Call ``function(*input values, *args, **kwargs)`` per row and add ``success``, the result and ``error_text``.

    A row fails if the function raises or its result can't be converted to ``result_type``. With ``on_error`` set
    to ``raise``, such a row fails the job. Only the input columns are serialized to Python, in Arrow batches. Spark
    may retry a task, so the function should be idempotent.
    """
    check_choice("on_error", on_error, ("record", "raise"))
    if not inputs:
        raise ValueError("inputs must name at least one column")
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(result_type)
    handled_exceptions = (Exception,) if on_error == "record" else ()
    kwargs = dict(kwargs or {})

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*map(_to_python, columns))
        results, errors = _try_apply_rows(
            lambda *values: function(*values, *args, **kwargs), rows, handled_exceptions
        )
        try:
            result_array = pa.array(results, arrow_type)
        except handled_exceptions:
            cast_results, cast_errors = _try_apply_rows(
                lambda result: pa.scalar(result, arrow_type).as_py(),
                zip(results),
                handled_exceptions,
            )
            result_array, errors = pa.array(cast_results, arrow_type), [
                error or cast_error for error, cast_error in zip(errors, cast_errors)
            ]
        return pa.StructArray.from_arrays(
            [result_array, pa.array(errors, pa.string())], ["result", "error"]
        )

    outcome_type = StructType().add("result", result_type).add("error", StringType())
    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for a filter on its output.
    outcome = arrow_udf(apply_to_batch, outcome_type).asNondeterministic()(
        *map(named, inputs)
    )
    return df.withColumn("_outcome", outcome).select(
        *map(named, df.columns),
        col("_outcome.error").isNull().alias("success"),
        col("_outcome.result").alias(into),
        col("_outcome.error").alias("error_text"),
    )
