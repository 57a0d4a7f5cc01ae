"""Jobs that recover records from a directory of malformed export files with inconsistent layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_and,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
)

from sparkwrangle.functions.casts import (
    LITERAL_PARSERS,
    compatible_type_mask,
    narrowest_type,
)
from sparkwrangle.plans.outputs import (
    resolve_output_folder,
    publish_stacked,
    write_findings,
)
from sparkwrangle.session import run_concurrently
from sparkwrangle.sinks.tables import publish
from sparkwrangle.sources import DelimitedFiles, TextBlocks, stack_folder
from sparkwrangle.sources.encodings import FALLBACK_ENCODING
from sparkwrangle.storage import materialize


def _compatible_column_types(records: DataFrame) -> DataFrame:
    """Return ``fits``, a bitmask of the types compatible with all values, for each ``path, position``."""
    values = records.select("path", posexplode("values").alias("position", "value"))
    return values.groupBy("path", "position").agg(
        bit_and(compatible_type_mask(col("value"))).alias("fits")
    )


def _build_file_report(
    files: DelimitedFiles, records: DataFrame, type_masks: DataFrame
) -> DataFrame:
    count_exprs = {
        "n_records": count("*"),
        "n_unclosed_quotes": count_if("has_unclosed_quote"),
        "n_misfits": count_if(size("values") != size("column_names")),
    }
    totals = records.groupBy("path").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    column_types = type_masks.groupBy("path", "position").agg(
        narrowest_type("fits").alias("type")
    )
    ordered_types = sort_array(collect_list(struct("position", "type")))["type"]
    schemas = column_types.groupBy("path").agg(ordered_types.alias("column_types"))
    return (
        files.describe()
        .join(schemas, "path", "left")
        .join(totals, "path", "left")
        .fillna(0, list(count_exprs))
    )


def recover_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read all delimited records in ``data_dir``, tolerating title rows, missing headers and unclosed quotes.

    Returns ``path, separator, column_names, record_no`` and positional columns ``V1`` to ``Vn``, with types inferred
    across all files. The ``files`` table reports each file's title rows, layout, column types and counts. The
    ``damaged`` table lists records with an unclosed quote or a mismatched field count; these are also returned.
    """
    output_path = resolve_output_folder(spark, out_dir, "recover_exports")
    files = DelimitedFiles(
        TextBlocks.from_path(spark, data_dir, encoding=encoding), detect="sample"
    )
    records = publish(files.all_records(), f"{output_path}/records")
    type_masks = materialize(_compatible_column_types(records))
    malformed_records = records.filter(isnotnull("record")).select(
        "path", "record_no", "has_unclosed_quote", "record"
    )
    types, *_ = run_concurrently(
        spark,
        type_masks.groupBy("position").agg(narrowest_type("fits")).collect,
        lambda: publish(
            _build_file_report(files, records, type_masks), f"{output_path}/files"
        ),
        lambda: write_findings(malformed_records, f"{output_path}/damaged"),
    )
    fields = (
        LITERAL_PARSERS[type_name](get("values", i)).alias(f"V{i + 1}")
        for i, type_name in sorted(types)
    )
    return records.select("path", "separator", "column_names", "record_no", *fields)


def stack_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    default_names: str | None = None,
    decimal_comma: bool = False,
    max_stray_share: float = 0.01,
    fallback: str = FALLBACK_ENCODING,
) -> DataFrame:
    """Union the files under ``data_dir``, regardless of layout or encoding, and publish the typed table ``stacked``.

    Columns are matched by name. ``default_names`` gives comma-separated column names for headerless files. Totals
    rows, repeated headers and other records that don't match their file's layout go to ``quarantine``. Up to
    ``max_stray_share`` of a column's values may fail to cast; these are set to null and listed in ``stray_cells``.
    """
    column_names = default_names.split(",") if default_names else ()
    inference_options = {
        "decimal_comma": decimal_comma,
        "max_stray_share": max_stray_share,
    }
    stacked = stack_folder(
        spark,
        data_dir,
        fallback=fallback,
        default_names=column_names,
        **inference_options,
    )
    return publish_stacked(stacked, out_dir, "stacked")
