"""Mixes data sources using weights that vary over training, and sorts the documents into training order.

A source's schedule gives its weight at evenly spaced points from the start of training to the end, with linear
interpolation in between. The schedule's integral determines the source's share of the word budget, and its cumulative
integral gives the number of those words due at any point. Each source's documents are shuffled, and a document is
scheduled at the time (``moment``) when that cumulative word count reaches its midpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    first,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    rank,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.functions.json_records import to_json_text
from sparkwrangle.llm.documents import (
    DOCUMENT_KEY,
    WORD,
    document_key,
    stage,
    stage_with_row_id,
    row_struct,
    text_or_empty,
)
from sparkwrangle.operators.joins import join_lookup

ROWS_PER_SLICE = 1_000_000
_SLICES_PER_TASK = 4
_SORT_COLUMNS = ("moment", "doc_id", "row_hash", "copy", "epoch")


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns of a row. Unlike a plain hash, this distinguishes null values from missing ones."""
    metadata_json = to_json_text(
        struct(*(named(name) for name in docs.columns if name != "text"))
    )
    return xxhash64(text_or_empty(), metadata_json).alias("row_hash")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return a staged table of ``doc_id, text_hash, row_hash, source, size, row_id``, where ``size`` is the word count.

    Null texts have zero words, and long texts are not truncated. Other columns only contribute to the row hash.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    return stage_with_row_id(
        docs.select(
            *document_key(), _row_hash(docs), "source", word_count.alias("size")
        )
    )


def _cumulative_integral(weights: Column) -> Column:
    """Integrate a schedule up to each of its points, using the trapezoidal rule with unit spacing."""

    def append_area(areas: Column, i: Column) -> Column:
        return array_append(
            areas, element_at(areas, -1) + (get(weights, i - 1) + get(weights, i)) / 2
        )

    return aggregate(sequence(lit(1), size(weights) - 1), array(lit(0.0)), append_area)


def _validate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate the weights and return one schedule per source, padded to at least two points."""
    weights = col("weights").cast("array<double>")
    is_valid = (size(weights) > 0) & forall(
        weights, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    if not schedules.filter(~is_valid.eqNullSafe(True)).isEmpty():
        raise ValueError(
            "a schedule needs at least one weight, and all must be finite and not negative"
        )
    padded_weights = when(size(weights) > 1, weights).otherwise(
        concat(weights, weights)
    )
    return schedules.groupBy("source").agg(F.max(padded_weights).alias("weights"))


def compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target word count, returning ``source, rows, source_size, weights, areas, target``.

    Allocates ``budget`` times the total word count in proportion to the sources' mean weights. Each source is capped at
    ``max_repeats`` times its own word count, and the excess is redistributed until no source exceeds its cap.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    sources = join_lookup(
        source_sizes, _validate_schedules(schedules), ["source"], null_safe=True
    )
    sources = stage(sources.withColumn("areas", _cumulative_integral(col("weights"))))
    mean_weight = zeroifnull(element_at("areas", -1) / (size("weights") - 1))
    max_words = col("source_size") * float(max_repeats)

    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (mean_weight > 0) & (mean_weight * words_per_weight >= max_words)
        prev_n_capped = n_capped
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - zeroifnull(F.sum(when(is_capped, max_words))),
            F.sum(when(~is_capped, mean_weight.cast("decimal(30,15)"))).cast("double"),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(mean_weight * words_per_weight, max_words)
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)


def _with_word_offset(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Add each row's word offset in its shuffled source (``before``) and its index among duplicate rows (``copy``).

    Each source is split into slices of similar size, so the running total of a large source is computed in parallel.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = min(
        ROWS_PER_SLICE, n_rows // (_SLICES_PER_TASK * n_partitions) + 1
    )
    df = df.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "row_hash"), 11) / 2**53
    )
    df = df.withColumn("slice", floor(col("draw") * ceil(col("rows") / rows_per_slice)))

    source_window = Window.partitionBy("source").orderBy("slice")
    slice_sizes = df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    offsets = slice_sizes.select(
        "source",
        "slice",
        (F.sum("size").over(source_window) - col("size")).alias("offset"),
    )
    slice_window = Window.partitionBy("source", "slice").orderBy(
        "draw", "row_hash", *DOCUMENT_KEY
    )
    running_total = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return join_lookup(
        df, stage(offsets), ["source", "slice"], "inner", null_safe=True
    ).withColumns(
        {
            "before": col("offset") + running_total - col("size"),
            "copy": row_number().over(slice_window) - rank().over(slice_window),
        }
    )


def _with_schedule_time(samples: DataFrame, target_fraction: Column) -> DataFrame:
    """Add ``moment``, the training time from 0 to 1 at which a source reaches ``target_fraction`` of its target.

    Between two schedule points, the integral grows as ``w0 * t + (w1 - w0) * t**2 / 2``, which is solved for ``t``.
    """
    samples = samples.withColumn("area", target_fraction * element_at("areas", -1))
    samples = samples.withColumn(
        "step", size(F.filter("areas", lambda area: area < col("area"))) - 1
    )
    w0 = get("weights", "step")
    w1 = get("weights", col("step") + 1)
    remaining_area = col("area") - get("areas", "step")
    step_fraction = (
        2
        * remaining_area
        / (w0 + sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, lit(0.0))))
    )
    return samples.withColumn(
        "moment", (col("step") + step_fraction) / (size("weights") - 1)
    )


def plan_curriculum(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build a training plan with one row per sample (a document in one epoch), range-sorted by ``moment``.

    ``doc_sizes`` is the output of ``measure_documents``, and ``schedules`` has ``source, weights``. The result has
    ``doc_id, text_hash, row_hash, copy, source, size, source_size, target, epoch, words, moment``. A source uses all
    its documents before repeating any, and its last sample is limited to the ``words`` needed to reach its target.
    Documents that are never sampled, such as null or blank ones or those whose source has no schedule, get one row at
    the end with zero words and a null ``moment``.

    A null source is treated like any other source. Duplicate rows are separate documents, distinguished by ``copy``.
    The order, including ties, depends only on the rows and the seed. Empty input produces no rows.
    """
    if budget <= 0 or max_repeats <= 0:
        raise ValueError("budget and max_repeats must be positive")
    docs = join_lookup(
        doc_sizes,
        compute_source_targets(doc_sizes, schedules, budget, max_repeats),
        ["source"],
        null_safe=True,
    )
    docs = _with_word_offset(docs, doc_sizes.count(), seed)

    remaining_words = F.round("target").cast("long") - col("before")
    n_epochs = when(
        (col("size") > 0) & (remaining_words > 0),
        ceil(remaining_words / col("source_size")),
    ).otherwise(1)
    samples = docs.withColumn(
        "epoch", explode(sequence(lit(0), n_epochs.cast("int") - 1))
    )
    epoch_offset = col("epoch") * col("source_size")
    samples = samples.withColumn(
        "words", greatest(least("size", remaining_words - epoch_offset), lit(0))
    )
    midpoint = epoch_offset + col("before") + col("words") / 2
    samples = _with_schedule_time(
        samples, when(col("words") > 0, midpoint / F.round("target"))
    )
    doc_columns = [
        *DOCUMENT_KEY,
        "row_hash",
        "copy",
        "source",
        "size",
        "source_size",
        "target",
    ]
    return _sort_for_training(
        stage(samples.select(*doc_columns, "epoch", "words", "moment"))
    )


def _sort_for_training(samples: DataFrame) -> DataFrame:
    return samples.orderBy(*map(asc_nulls_last, _SORT_COLUMNS))


def build_training_stream(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` in plan order, once per sample, with ``epoch``, ``words`` and ``moment`` added.

    These columns overwrite input columns of the same name. Texts are not truncated; consumers should stop after
    ``words`` words. Each row keeps its other columns, even if another row has the same ID, text and source.
    """
    # A single-column key lets the deduplication and the join share one shuffle.
    join_key = concat_ws(" ", "text_hash", "row_hash").alias("key")
    keyed_docs = docs.select(
        *document_key(),
        _row_hash(docs),
        row_struct(docs.drop("epoch", "words", "moment")),
    )
    unique_docs = keyed_docs.groupBy(join_key).agg(first("row").alias("row"))
    samples = (
        plan.filter(col("words") > 0)
        .select("*", join_key)
        .join(unique_docs.hint("merge"), "key")
    )
    return _sort_for_training(samples).select("row.*", "epoch", "words", "moment")
