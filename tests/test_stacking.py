"""Tests for unioning files with schema drift by column name. All file contents are synthetic."""

import csv
import io
import random
from sparkwrangle.plans.recovery import stack_exports
from tests.support import assert_rows, day
from tests.test_large_text import write_files


def test_stack_exports_unions_mixed_formats_into_typed_table(spark, tmp_path):
    files = {
        "a.csv": "day,cost,note\n2023-01-01,1,x\nday,cost,note\n2023-01-02,2,NA\n2023-01-03,3,y\n",
        "b.csv": "Отчёт\ncost;day;note;город\n1,5;2023-02-01;1,5;Тверь\n2;2023-02-02;;Уфа\nИтого\n".encode(
            "cp1251"
        ),
        "old/c.tsv": '﻿2023-03-01\t7\t"two\nlines"\n'.encode("utf-16-le"),
    }
    landing_dir = write_files(tmp_path / "landing", files)
    output_dir = str(tmp_path / "out")
    result_df = stack_exports(
        spark,
        landing_dir,
        output_dir,
        default_names="day,cost,note",
        decimal_comma=True,
    )
    assert result_df.dtypes[2:] == [
        ("day", "date"),
        ("cost", "double"),
        ("note", "string"),
        ("город", "string"),
    ]
    assert_rows(
        result_df,
        [
            ("a.csv", 2, day("2023-01-01"), 1.0, "x", None),
            ("a.csv", 4, day("2023-01-02"), 2.0, None, None),
            ("a.csv", 5, day("2023-01-03"), 3.0, "y", None),
            ("b.csv", 3, day("2023-02-01"), 1.5, "1,5", "Тверь"),
            ("b.csv", 4, day("2023-02-02"), 2.0, None, "Уфа"),
            ("old/c.tsv", 1, day("2023-03-01"), 7.0, "two\nlines", None),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/quarantine"),
        [
            ("a.csv", 3, "repeated header", ["day", "cost", "note"]),
            ("b.csv", 5, "another width", ["Итого"]),
        ],
    )
