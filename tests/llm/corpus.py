"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None] | tuple[int | None, str | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "row_id",
        "row",
        "key",
        "size",
        "score",
        "kept",
        "count",
        "start",
        "token",
        "recipe",
        "fingerprint",
    ),
    *(
        "spans",
        "word",
        "words",
        "held_out",
        "target",
        "window",
        "unwanted",
        "quality",
        "item_id",
        "a.b",
    ),
)
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "vu",
    "ther",
    "an",
    "is",
    "por",
    "né",
    "ül",
    "da",
    "ble",
    "ch",
    "ing",
)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SCHEMAS = {
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    ),
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
}


def prose(seed: int, n_words: int = 60) -> str:
    """Generate sentences of random lowercase words, each one to four syllables long."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blank and very long texts, ties, duplicate rows, and null, negative or duplicate IDs."""
    return [
        (9001, None, None),
        (9002, "", "a"),
        (9003, " \t\r\n\v\f", "b"),
        (9004, "One", "é"),
        (9005, "Two parts  ÄÖ 😀\x00\x1c字", "Z"),
        (9006, prose(9006, 60_000), "a"),
        (9007, "x" * 30_000, None),
        *[(9008, prose(9008), "b")] * 3,
        (9009, prose(9009), "a"),
        (9009, prose(9010), "a"),
        (None, prose(9011), "b"),
        (None, prose(9012), None),
        (-5, prose(9012), "a"),
    ]


def _build_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from the rows, adding a placeholder column for each conflicting column name."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMAS[table_name].names, row)) for row in rows],
        _SCHEMAS[table_name],
    )
    for column in (*CONFLICTING_COLUMNS, "text"):
        if column not in table.column_names:
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
    return table


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(_build_arrow_table(table_name, rows))


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return create_table_df(spark, "documents", rows)


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every corpus table as Parquet and return the directory. Unspecified tables are written empty."""
    for table_name in _SCHEMAS:
        pq.write_table(
            _build_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
