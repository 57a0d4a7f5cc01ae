"""Union delimited files by column name into one typed table, allowing added, missing and reordered columns.

Only the distinct column names and a few counts per column are collected to the driver. Column positions are resolved
once per block, and records are parsed once into a temporary table that is used for type inference.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    mode,
    posexplode,
    size,
    struct,
    transform,
    translate,
    when,
)

from sparkwrangle.functions.casts import (
    LITERAL_PARSERS,
    compatible_type_mask,
    infer_majority_type,
)
from sparkwrangle.functions.columns import evaluate_once, named
from sparkwrangle.functions.delimited import missing_to_null
from sparkwrangle.sources.blocks import TextBlocks
from sparkwrangle.sources.delimited import DelimitedFiles, usable_names
from sparkwrangle.sources.downloads import list_saved_files
from sparkwrangle.sources.encodings import FALLBACK_ENCODING, detect_encodings
from sparkwrangle.storage import materialize

_COLUMN_KEYS_TYPE = "array<struct<name: string, repeat: int>>"
_DECIMAL_COMMA_PATTERN = r"\A[+-]?[0-9]+,[0-9]+\z"


@dataclass(frozen=True)
class StackedFiles:
    """The result of ``stack_by_name``. Every non-blank record is in either ``rows`` or ``rejects``.

    Each DataFrame starts with the file metadata columns and ``record_no``. ``rows`` adds the typed columns, and
    ``rejects`` adds a ``reason`` and the raw ``cells``. ``strays`` adds the ``column_name`` and ``text`` of each cell
    that is null in ``rows`` because it could not be parsed as its column's type.
    """

    rows: DataFrame
    rejects: DataFrame
    strays: DataFrame


def _column_keys(header: Column, default_names: Sequence[str]) -> Column:
    """Build the keys that match columns across files: each ``name`` and its occurrence index within the header."""

    def make_positional_name(index: Column) -> Column:
        return concat(lit("V"), (index + 1).cast("string"))

    def build_keys(names: Column) -> Column:
        def build_key(name: Column, index: Column) -> Column:
            occurrence = index - size(array_remove(F.slice(names, 1, index), name))
            return struct(name.alias("name"), occurrence.alias("repeat"))

        return transform(names, build_key)

    defaults = array(*map(lit, default_names)).cast("array<string>")
    default_header = transform(
        header, lambda name, index: coalesce(get(defaults, index), name)
    )
    filled_header = transform(
        header,
        lambda name, index: when(name == "", make_positional_name(index)).otherwise(
            name
        ),
    )
    is_headerless = header == transform(
        header, lambda _, index: make_positional_name(index)
    )
    return evaluate_once(
        when(is_headerless, default_header).otherwise(filled_header), build_keys
    )


def _collect_column_keys(
    files: DelimitedFiles, default_names: Sequence[str]
) -> list[tuple[str, int]]:
    """Collect the distinct column keys of all files, sorted by most common position, then by descending frequency."""
    keys_df = files.headers().select(
        posexplode(_column_keys(col("column_names"), default_names))
    )
    key_stats = (
        keys_df.groupBy("col")
        .agg(mode("pos", deterministic=True), -count("*"))
        .collect()
    )
    return [
        tuple(key)
        for key, _, _ in sorted(key_stats, key=lambda row: (*row[1:], row[0]))
    ]


def _align_records(
    files: DelimitedFiles, keys: Sequence[tuple[str, int]], default_names: Sequence[str]
) -> DataFrame:
    """Reorder each record's ``cells`` to match ``keys``. Rejected records get a ``reason`` and are not reordered."""
    target_keys = array(
        *(struct(lit(name), lit(occurrence)) for name, occurrence in keys)
    ).cast(_COLUMN_KEYS_TYPE)

    def build_column_mapping(header: Column) -> Column:
        def find_positions(file_keys: Column) -> Column:
            return transform(
                target_keys, lambda key: array_position(file_keys, key).cast("int") - 1
            )

        positions = evaluate_once(_column_keys(header, default_names), find_positions)
        return struct(
            transform(header, missing_to_null).alias("header"),
            positions.alias("places"),
        )

    values = col("values")
    header = col("column_names.header")
    reason = when(size(values) != size(header), "another width").when(
        values == header, "repeated header"
    )
    cells = when(
        reason.isNull(),
        transform("column_names.places", lambda index: get(values, index)),
    ).otherwise(values)
    records_df = files.all_records(header_as=build_column_mapping)
    return records_df.select(
        *map(named, files.kept),
        "record_no",
        reason.alias("reason"),
        cells.alias("cells"),
    )


def _get_unparsed_cells(
    records_df: DataFrame, metadata_cols: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    parse_failures = (
        struct(lit(name), when(value.isNull(), get("cells", position)))
        for position, (name, value) in enumerate(columns.items())
    )
    cells = array(*parse_failures).cast(
        "array<struct<column_name: string, text: string>>"
    )
    return records_df.select(*map(named, metadata_cols), inline(cells)).filter(
        isnotnull("text")
    )


def stack_by_name(
    files: DelimitedFiles,
    *,
    default_names: Sequence[str] = (),
    decimal_comma: bool = False,
    max_stray_share: float = 0,
) -> StackedFiles:
    """Union all files by column name and infer the narrowest compatible type for each column.

    Columns are matched by exact name, and missing columns are filled with nulls. Headerless files use
    ``default_names`` by position. Unnamed columns become ``V<position>``, and duplicate names (case-insensitive) get
    a numeric suffix. With ``decimal_comma``, ``1,5`` also parses as a number, but is left unchanged in string columns.
    ``max_stray_share`` is the fraction of unparseable values, such as dashes in an amount column, allowed before a
    column falls back to string.

    Records whose field count differs from their file's first record (e.g. totals rows) and repeated headers (e.g. in
    concatenated files) are rejected and excluded from type inference. Empty files produce no rows.
    """
    keys = _collect_column_keys(files, default_names)
    metadata_cols = [*files.kept, "record_no"]
    records_df = materialize(_align_records(files, keys, default_names))
    valid_df = records_df.filter(isnull("reason"))

    def normalize_decimal(text: Column) -> Column:
        normalized = when(
            text.rlike(_DECIMAL_COMMA_PATTERN), translate(text, ",", ".")
        ).otherwise(text)
        return normalized if decimal_comma else text

    def parse_column(position: int, type_name: str) -> Column:
        text = get("cells", position)
        return LITERAL_PARSERS[type_name](
            normalize_decimal(text) if type_name == "double" else text
        )

    cells_df = (
        valid_df.select(posexplode("cells"))
        .dropna()
        .withColumn("col", normalize_decimal(col("col")))
    )
    mask_counts: list[dict[int, int]] = [{} for _ in keys]
    for position, type_mask, n_values in (
        cells_df.groupBy("pos", compatible_type_mask(col("col"))).count().collect()
    ):
        mask_counts[position][type_mask] = n_values
    values = [
        parse_column(position, infer_majority_type(counts, max_stray_share))
        for position, counts in enumerate(mask_counts)
    ]
    columns = dict(
        zip(
            usable_names([*metadata_cols, *(name for name, _ in keys)])[
                len(metadata_cols) :
            ],
            values,
        )
    )
    typed_df = valid_df.select(
        *map(named, metadata_cols),
        *(value.alias(name) for name, value in columns.items()),
    )
    return StackedFiles(
        typed_df,
        records_df.filter(isnotnull("reason")),
        _get_unparsed_cells(valid_df, metadata_cols, columns),
    )


def stack_folder(
    spark: SparkSession,
    folder: str,
    *,
    fallback: str = FALLBACK_ENCODING,
    default_names: Sequence[str] = (),
    decimal_comma: bool = False,
    max_stray_share: float = 0,
) -> StackedFiles:
    """Apply ``stack_by_name`` to the files under a folder, identifying each by its relative ``path``.

    Each file's encoding, separator, title lines and header are detected. Files that are not valid UTF-8 and have no
    UTF-16LE BOM are read with the ``fallback`` encoding.
    """
    manifest_df = detect_encodings(list_saved_files(spark, folder), folder, fallback)
    blocks = TextBlocks.from_saved(
        manifest_df, folder, ["path"], encoding=col("encoding")
    )
    files = DelimitedFiles(blocks, detect="sample")
    inference_options = {
        "decimal_comma": decimal_comma,
        "max_stray_share": max_stray_share,
    }
    return stack_by_name(files, default_names=default_names, **inference_options)
