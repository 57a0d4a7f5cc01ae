"""Mines hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Anchors are clustered by direction and partitioned, in cluster order, into blocks of bounded size; a large cluster spans
several blocks. Candidates are packed into pages, which are grouped into stripes. Each task holds one block in memory
and streams through one stripe (see ``shared_lists``), so memory use is independent of both table sizes and only a few
results per anchor and stripe are merged. The search is exact: clustering only affects how early a scan can terminate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from sparkwrangle.llm.batches import Columns, map_batches, run_starts
from sparkwrangle.llm.documents import stage
from sparkwrangle.llm.shared_lists import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    ScoreBands,
    Points,
    SharedListSearch,
    as_matrix,
    fit_centroids,
    nearest_centroids,
    pack_matrix,
    unpack_matrix,
)
from sparkwrangle.operators.sizing import ceil_div

# Maximum number of vector components used to fit the centroids. Anchors are sampled by a hash of their id.
SAMPLE_COMPONENTS = 2**20
ANCHORS_PER_CLUSTER = 32
MAX_CLUSTERS = 512
# Task sizing: the number of vector components per anchor block and per candidate stripe.
BLOCK_COMPONENTS = 2**23
STRIPE_COMPONENTS = 2**26
# Above this many cells (block-stripe pairs), each task processes several.
MAX_TASKS = 2**17
# Approximate memory overhead of one anchor's results, measured in vector components.
_RESULT_COMPONENTS = 32


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return ``id, label, vector, is_anchor`` for valid rows, deduplicated by id. Labels of any type are hashed."""
    components = col("embedding").cast("array<double>")
    # NaN sorts above infinity, and the min and max of an empty vector are null.
    is_finite = coalesce(
        (array_min(components) > -np.inf) & (array_max(components) < np.inf), lit(True)
    )
    has_no_nulls = F.size(array_compact("embedding")) == array_size("embedding")
    valid = vectors.filter(
        isnotnull("vec_id") & isnotnull("label") & has_no_nulls & is_finite
    )
    row = struct("label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor"))
    deduped = (
        valid.groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(row).alias("row"))
        .select("id", "row.*")
    )
    vector = transform(components, lambda component: floor(scale * component))
    return deduped.select(
        "id", xxhash64("label").alias("label"), vector.alias("vector"), "is_anchor"
    )


def _pack_page(batch: pa.RecordBatch) -> Columns:
    """Collapse a batch into one row holding a packed page of all its rows, plus its anchors unpacked."""
    anchors = (
        batch.filter(batch["is_anchor"]).drop_columns(["is_anchor"]).to_struct_array()
    )
    ids, labels, anchors = (
        pa.ListArray.from_arrays([0, len(c)], c)
        for c in (batch["id"], batch["label"], anchors)
    )
    return [ids, labels, [pack_matrix(as_matrix(batch["vector"]))], anchors]


def _cluster_anchors(anchors: DataFrame, n_anchors: int, width: int) -> DataFrame:
    """Fit centroids on a sample and assign each anchor to its nearest ``cluster``."""
    sample_size = max(1, SAMPLE_COMPONENTS // width)
    oversampled = anchors.filter(
        xxhash64("id") / 2.0**64 + 0.5 <= (2 * sample_size + 32) / n_anchors
    )
    sample = (
        oversampled.orderBy(xxhash64("id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = fit_centroids(
        as_matrix(sample), min(ceil_div(n_anchors, ANCHORS_PER_CLUSTER), MAX_CLUSTERS)
    )

    def assign(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.columns,
            nearest_centroids(as_matrix(batch["vector"]), centroids),
        ]

    return stage(
        map_batches(
            anchors,
            partial(map, assign),
            "id long, label long, vector array<long>, cluster int",
        )
    )


def _block_number(clustered: DataFrame, n_blocks: int) -> Column:
    """Assign anchors to evenly sized blocks, ordered by cluster and then by id hash."""
    cluster_counts = dict(clustered.groupBy("cluster").count().collect())
    sizes = np.array(
        [cluster_counts.get(cluster, 0) for cluster in range(max(cluster_counts) + 1)]
    )
    start, size = (
        get(lit(values), col("cluster")) for values in (np.cumsum(sizes) - sizes, sizes)
    )
    return floor(
        (start + pmod(xxhash64("id"), size)) / ceil_div(int(sizes.sum()), n_blocks)
    )


def _split_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the ``turn`` sort key changes, yielding ``(turn, slice)`` pairs."""
    for batch in batches:
        turns = batch["turn"].to_numpy()
        for start, end in pairwise([*run_starts(turns), len(turns)]):
            yield turns[start], batch.slice(start, end - start)


def _init_search(anchors: pa.RecordBatch, k: int, same_label: bool) -> SharedListSearch:
    points = Points(
        anchors["id"].to_numpy(),
        anchors["label"].to_numpy(),
        as_matrix(anchors["vector"]),
    )
    bounds = (column.to_numpy() for column in anchors["bands"].flatten().flatten())
    bands = ScoreBands(pc.list_value_length(anchors["bands"]).to_numpy(), *bounds)
    return SharedListSearch(points, anchors["cluster"].to_numpy(), bands, k, same_label)


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int, same_label: bool
) -> Iterator[Columns]:
    """Search each cell. Cell ``n`` has anchors at ``turn = 2n`` and pages at ``2n + 1``; either may be missing."""
    search, anchor_turn = None, None
    for turn, slices in groupby(_split_by_turn(batches), itemgetter(0)):
        if turn % 2 == 0:
            search = _init_search(
                pa.concat_batches([rows for _, rows in slices]), k, same_label
            )
            anchor_turn = turn
        elif turn - 1 == anchor_turn:
            for _, pages in slices:
                for ids, labels, matrix in zip(
                    pages["ids"], pages["labels"], pages["matrix"]
                ):
                    search.walk(
                        Points(
                            ids.values.to_numpy(),
                            labels.values.to_numpy(),
                            unpack_matrix(matrix.as_py()),
                        )
                    )
            yield search.results()


class _Index:
    """Search index made up of staged candidate pages for all rows and staged cluster assignments for the anchors."""

    def __init__(self, rows: DataFrame):
        anchor_type = "struct<id: long, label: long, vector: array<long>>"
        schema = f"ids array<long>, labels array<long>, matrix binary, anchors array<{anchor_type}>"
        stats, size = Observation(), F.size("vector")
        metrics = {
            "anchors": count_if("is_anchor"),
            "components": F.sum(size + 1),
            "width": F.max(size),
        }
        observed = rows.observe(
            stats, *(zeroifnull(metric).alias(name) for name, metric in metrics.items())
        )
        packed = stage(
            map_batches(observed, partial(map, _pack_page), schema), rows_per_group=8
        )
        self._pages = packed.drop("anchors")
        self._anchors = packed.select(inline("anchors"))
        self.has_anchors = not self._anchors.isEmpty()
        if not self.has_anchors:
            return

        n_anchors = stats.get["anchors"]
        width = stats.get["width"] + _RESULT_COMPONENTS
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = ceil_div(n_anchors * width, BLOCK_COMPONENTS)
        self._n_stripes = max(
            ceil_div(stats.get["components"], STRIPE_COMPONENTS),
            ceil_div(n_cores, self._n_blocks),
        )
        clustered = _cluster_anchors(self._anchors, n_anchors, width)
        self._anchors = clustered.withColumn(
            "block", _block_number(clustered, self._n_blocks)
        )

    def search(self, bands: DataFrame | None, k: int, same_label: bool) -> DataFrame:
        """Return ``anchor_id, band, rank, id, score`` for the top ``k`` rows per anchor and score band.

        ``bands`` has the columns ``id, bands``. If it is None, a single band covers all scores.
        """
        if bands is None:
            full_range = struct(
                lit(LOWEST_SCORE).alias("low"), lit(HIGHEST_SCORE).alias("high")
            )
            anchors = self._anchors.withColumn("bands", array(full_range))
        else:
            anchors = self._anchors.join(bands.hint("merge"), "id")

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(count - 1)))

        stripe = pmod(xxhash64(col("ids")[0]), lit(self._n_stripes))
        pages = self._pages.withColumn("stripe", stripe).withColumn(
            "block", explode_range(self._n_blocks)
        )
        combined = anchors.withColumn(
            "stripe", explode_range(self._n_stripes)
        ).unionByName(pages, allowMissingColumns=True)
        n_tasks = min(self._n_blocks * self._n_stripes, MAX_TASKS)
        cells = (
            combined.withColumn("cell", col("block") * self._n_stripes + col("stripe"))
            .repartitionById(n_tasks, (col("cell") % n_tasks).cast("int"))
            .withColumn("turn", 2 * col("cell") + isnotnull("matrix").cast("int"))
            .sortWithinPartitions("turn")
        )
        search_partition = partial(_search_cells, k=k, same_label=same_label)
        matches = map_batches(
            cells, search_partition, "anchor_id long, band int, id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "id")
        )
        return stage(matches.withColumn("rank", rank).filter(col("rank") <= k))


def _negative_score_bands(
    positives: DataFrame, min_percent: int, max_percent: int
) -> DataFrame:
    """Return ``id, bands``: per positive in rank order, the integer range within the given percentages of its score."""

    def compute_bound(percent: int, round_fn: Column) -> Column:
        bound = round_fn(col("score").cast("decimal(19,0)") * percent / 100)
        return least(greatest(bound, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE)).cast(
            "long"
        )

    band = struct(
        compute_bound(min_percent, ceil).alias("low"),
        compute_bound(max_percent, floor).alias("high"),
    )
    sorted_bands = sort_array(collect_list(struct("rank", band.alias("band"))))["band"]
    return positives.groupBy(col("anchor_id").alias("id")).agg(
        sorted_bands.alias("bands")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Mine hard negatives from a table of ``vec_id, embedding, label``.

    The output columns are ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its integer inner product with the
    anchor, so scores are reproducible across machines. Rows are ranked by descending score, then by ascending id. An
    anchor's positives are the top ``n_positives`` other rows with the same label. For each positive, the negatives are
    the top ``n_negatives`` rows with a different label that score from ``min_percent`` to ``max_percent`` of its score.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. The rest are
    deduplicated by id, keeping the greatest by label and then by vector. Short or empty vectors are zero-padded, and
    components and scores are clamped to the int64 range. Positives without negatives are omitted. Other columns are
    ignored, and input that is empty or has no anchors returns no rows.
    """
    if min(n_positives, n_negatives, scale) < 1:
        raise ValueError("n_positives, n_negatives and scale must be positive")
    index = _Index(_quantise_vectors(vectors, is_anchor, scale))
    if index.has_anchors:
        positives = index.search(None, n_positives, same_label=True)
        negatives = index.search(
            _negative_score_bands(positives, min_percent, max_percent),
            n_negatives,
            same_label=False,
        )
    else:
        schema = "anchor_id long, band int, id long, score long, rank int"
        positives = negatives = vectors.sparkSession.createDataFrame([], schema)

    pairs = positives.selectExpr(
        "anchor_id", "rank - 1 AS band", "id AS positive_id", "score AS positive_score"
    )
    return negatives.join(pairs.hint("merge"), ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
