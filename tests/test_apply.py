"""Tests for applying a user-supplied Python function to each row."""

import pytest
from pyspark.errors import PythonException

from sparkwrangle import operators as ops
from tests.support import assert_rows, frame


@pytest.fixture
def numbers(spark):
    return frame(spark, "x int", [(2,), (0,), (4,)]).coalesce(1)


def test_safe_apply_captures_errors_per_row(numbers):
    result_df = ops.safe_apply(
        numbers,
        lambda x, total, plus: total / x + plus,
        ["x"],
        "double",
        args=[8],
        kwargs={"plus": 1},
    )
    assert_rows(
        result_df,
        [
            (2, True, 5.0, None),
            (0, False, None, "Error: division by zero"),
            (4, True, 3.0, None),
        ],
    )


def test_safe_apply_marks_wrong_return_type_as_failure(numbers):
    result_df = ops.safe_apply(
        numbers, {2: [1], 0: ["text"], 4: None}.get, ["x"], "array<int>"
    )
    assert_rows(
        result_df.drop("error_text"),
        [(2, True, [1]), (0, False, None), (4, True, None)],
    )


def test_safe_apply_fails_job_when_on_error_is_raise(numbers):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        ops.safe_apply(
            numbers, lambda x: 8 / x, ["x"], "double", on_error="raise"
        ).collect()
