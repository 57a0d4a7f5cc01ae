"""Exact inner-product search for a block of clustered anchors, one page of candidates at a time (Abuzaid et al., 2019).

A cluster's members lie within a cone around their mean direction. A candidate's angle to that cone gives an upper bound
on its score with every member, so the whole cluster can share one candidate list sorted by this bound. The members scan
the list together, and each terminates early once the next bound shows that no remaining candidate can enter its top k.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkwrangle.llm.batches import ranges, run_starts

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
_FIRST_STEP = 64
_SCORES_PER_STEP = 2**19
# Margin added to every cone, in radians. The rounding error of a float64 arccos is less than a tenth of this.
_ANGLE_MARGIN = 1e-5
_KMEANS_STEPS = 5


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padding shorter lists with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialise the matrix using the smallest integer type that fits its values."""
    dtype = np.min_scalar_type(
        min(int(matrix.min(initial=-1)), ~int(matrix.max(initial=0)))
    )
    buffer = io.BytesIO()
    np.save(buffer, matrix.astype(dtype))
    return buffer.getvalue()


def unpack_matrix(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed))


def _dot_products(
    left: np.ndarray, right: np.ndarray, dtype: type = float
) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return (
        left[:, :n_dims].astype(dtype, copy=False)
        @ right[:, :n_dims].astype(dtype, copy=False).T
    )


def _norms_and_unit_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's L2 norm and unit vector. A zero row stays zero, so it is orthogonal to every vector."""
    norms = np.linalg.norm(matrix, axis=1)
    return norms, matrix / np.where(norms > 0, norms, 1)[:, None]


def _angles_to_axis(unit_vectors: np.ndarray, axis: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_dot_products(unit_vectors, axis)[:, 0], -1, 1))


def nearest_centroids(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _dot_products(matrix, centroids, np.float32).argmax(axis=1)


def fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit unit centroids with spherical k-means. Farthest-first initialisation keeps the cones narrow."""
    _, unit_vectors = _norms_and_unit_vectors(sample)
    seeds = []
    max_similarity = np.where(unit_vectors.any(axis=1), -1.0, 1.0)
    for _ in range(min(n_clusters, len(sample))):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seeds[-1]]
        )
    centroids = unit_vectors[seeds]
    for _ in range(_KMEANS_STEPS):
        np.add.at(centroids, nearest_centroids(unit_vectors, centroids), unit_vectors)
        _, centroids = _norms_and_unit_vectors(centroids)
    return centroids


class Points(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class ScoreBands(NamedTuple):
    """The number of score ranges requested per anchor, and their inclusive bounds, flattened in anchor order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SharedListSearch:
    """Tracks the top ``k`` candidates by score for every band of every anchor, breaking ties by the smaller id.

    If ``same_label`` is set, candidates are the other rows with the anchor's label; otherwise, rows with other labels.
    """

    def __init__(
        self,
        anchors: Points,
        clusters: np.ndarray,
        bands: ScoreBands,
        k: int,
        same_label: bool,
    ):
        self._anchors = anchors
        self._bands = bands
        self._k = k
        self._same_label = same_label
        self._first_band = np.cumsum(bands.counts) - bands.counts
        self._scores, self._ids = (
            np.zeros((len(bands.lows), k), np.int64) for _ in range(2)
        )
        self._filled = np.zeros(len(bands.lows), np.int64)
        # Minimum score needed to enter each band: its lower bound, or its k-th best score once it is full.
        self._floors = bands.lows.copy()
        self.n_scored = 0

        self._lengths, unit_vectors = _norms_and_unit_vectors(anchors.vectors)
        cluster_order = np.argsort(clusters, kind="stable")
        self._cones = []
        for members in np.split(cluster_order, run_starts(clusters[cluster_order])[1:]):
            _, axis = _norms_and_unit_vectors(
                unit_vectors[members].sum(axis=0, keepdims=True)
            )
            self._cones.append(
                (
                    members,
                    axis,
                    _angles_to_axis(unit_vectors[members], axis).max() + _ANGLE_MARGIN,
                )
            )

    def walk(self, page: Points) -> None:
        """Sort the page by upper bound for each cluster, then score it in growing batches until all members are pruned."""
        norms, unit_vectors = _norms_and_unit_vectors(page.vectors)
        for members, axis, half_angle in self._cones:
            upper_bounds = norms * np.cos(
                np.maximum(_angles_to_axis(unit_vectors, axis) - half_angle, 0)
            )
            candidate_order = np.argsort(-upper_bounds)
            start = 0
            batch_size = _FIRST_STEP
            while start < len(candidate_order):
                max_scores = np.maximum(
                    self._lengths[members] * upper_bounds[candidate_order[start]],
                    LOWEST_SCORE,
                )
                members = members[
                    max_scores + np.abs(max_scores) * 1e-9
                    >= self._lowest_floors(members)
                ]
                if not len(members):
                    break
                batch_size = max(
                    1, min(2 * batch_size, _SCORES_PER_STEP // len(members))
                )
                indices = candidate_order[start : start + batch_size]
                self._score(
                    members,
                    Points(*(column[indices] for column in page)),
                    norms[indices].max(),
                )
                start += batch_size

    def results(self) -> list[np.ndarray]:
        """Return the anchor id, band index, candidate id and score of every result."""
        bands, ranks = np.nonzero(np.arange(self._k) < self._filled[:, None])
        anchors = np.repeat(np.arange(len(self._first_band)), self._bands.counts)[bands]
        band_indices = bands - self._first_band[anchors]
        return [
            self._anchors.ids[anchors],
            band_indices,
            self._ids[bands, ranks],
            self._scores[bands, ranks],
        ]

    def _bands_of(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._bands.counts[anchors]
        return ranges(self._first_band[anchors], counts), counts

    def _lowest_floors(self, members: np.ndarray) -> np.ndarray:
        bands, counts = self._bands_of(members)
        return np.minimum.reduceat(self._floors[bands], np.cumsum(counts) - counts)

    def _score(
        self, members: np.ndarray, candidates: Points, max_candidate_norm: float
    ) -> None:
        vectors = self._anchors.vectors[members]
        # Integer sums are exact in float64 below 2**53. Beyond that, fall back to arbitrary-precision Python integers.
        if self._lengths[members].max() * max_candidate_norm < 2**52:
            scores = _dot_products(vectors, candidates.vectors).astype(np.int64)
        else:
            scores = (
                _dot_products(vectors, candidates.vectors, object)
                .clip(LOWEST_SCORE, HIGHEST_SCORE)
                .astype(np.int64)
            )

        rows, columns = np.nonzero(scores >= self._lowest_floors(members)[:, None])
        anchors = members[rows]
        ids = candidates.ids[columns]
        labels_match = self._anchors.labels[anchors] == candidates.labels[columns]
        eligible = (labels_match == self._same_label) & (
            ids != self._anchors.ids[anchors]
        )
        bands, counts = self._bands_of(anchors[eligible])
        self._offer(
            bands,
            np.repeat(scores[rows, columns][eligible], counts),
            np.repeat(ids[eligible], counts),
        )

    def _offer(self, bands: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        min_scores = self._floors[bands]
        wins_tie = (self._filled[bands] < self._k) | (ids < self._ids[bands, -1])
        qualifies = (scores <= self._bands.highs[bands]) & (
            (scores > min_scores) | (scores == min_scores) & wins_tie
        )
        updated_bands = np.unique(bands[qualifies])
        rows, ranks = np.nonzero(np.arange(self._k) < self._filled[updated_bands, None])
        existing_bands = updated_bands[rows]
        bands = np.concatenate([existing_bands, bands[qualifies]])
        scores = np.concatenate(
            [self._scores[existing_bands, ranks], scores[qualifies]]
        )
        ids = np.concatenate([self._ids[existing_bands, ranks], ids[qualifies]])

        order = np.lexsort((ids, ~scores, bands))
        starts = run_starts(bands[order])
        self._filled[updated_bands] = sizes = np.minimum(
            np.diff(starts, append=len(order)), self._k
        )
        top_k = order[ranges(starts, sizes)]
        ranks = ranges(np.zeros_like(starts), sizes)
        self._scores[bands[top_k], ranks], self._ids[bands[top_k], ranks] = (
            scores[top_k],
            ids[top_k],
        )
        full_bands = updated_bands[sizes == self._k]
        self._floors[full_bands] = self._scores[full_bands, -1]
