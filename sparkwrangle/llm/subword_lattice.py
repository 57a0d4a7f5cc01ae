"""A unigram model over a fixed subword vocabulary, and the lattice of all word segmentations (Kudo, 2018)."""

from __future__ import annotations

import math
import operator
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from sparkwrangle.llm.batches import flatten_bytes, run_starts

_SPACE = ord(" ")
# Number of input bytes whose lattice edges are held in memory at a time.
WINDOW_BYTES = 2**15


@dataclass(frozen=True)
class SubwordModel:
    """A byte trie of subword pieces and their natural-log probabilities. The last probability is for end-of-text.

    A leading space marks a word-initial piece. ``branches`` holds ``256 * state + byte`` in ascending order;
    branch ``i`` leads to state ``targets[i]`` and completes piece ``completed[i]``, or none if that is -1.
    """

    branches: np.ndarray
    targets: np.ndarray
    completed: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> SubwordModel:
        """Build a model by normalising log scores.

        End-of-text and single bytes without a score get the minimum score, so that any text can be segmented.
        """
        min_score = min(scores.values(), default=0.0)
        valid_scores = {
            piece: score
            for piece, score in scores.items()
            if piece and b" " not in piece[1:]
        }
        pieces = {bytes([byte]): min_score for byte in range(256)} | valid_scores
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        states, piece_ids = (
            {item: i for i, item in enumerate(items)} for items in (prefixes, pieces)
        )
        trie = sorted(
            (256 * states[key[:-1]] + key[-1], states[key], piece_ids.get(key, -1))
            for key in prefixes[1:]
        )
        log_scores = np.array([*pieces.values(), min_score])
        return cls(
            *np.array(trie, np.int64).T.copy(),
            log_scores - np.logaddexp.reduce(log_scores),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> SubwordModel:
        """Load the vocabulary from a SentencePiece model file, which is read only where the application is submitted.

        A unigram model's scores are log probabilities. A BPE model's scores are merge ranks, which are converted to
        probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls.from_scores(
            {
                processor.id_to_piece(i).replace("▁", " ").encode(): s
                for i, s in zip(ids, scores)
            }
        )

    def updated(self, counts: np.ndarray) -> SubwordModel:
        """Return a model re-estimated from ``counts``, with this one as a prior worth one pseudocount per piece."""
        smoothed = counts + len(counts) * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(smoothed / smoothed.sum()))


def _find_edges(
    model: SubwordModel, data: np.ndarray, low: int, high: int
) -> np.ndarray:
    """Return the start offsets, end offsets and ids of all pieces that start in ``[low, high)``."""
    edges = []
    starts = np.arange(low, high)
    states = np.zeros(high - low, np.int64)
    while len(starts):
        branch_keys = 256 * states + data[starts + len(edges)]
        branch = np.minimum(
            np.searchsorted(model.branches, branch_keys), len(model.branches) - 1
        )
        exists = model.branches[branch] == branch_keys
        starts, branch = starts[exists], branch[exists]
        states = model.targets[branch]
        pieces = model.completed[branch]
        edges.append(
            np.stack([starts, starts + len(edges) + 1, pieces])[:, pieces >= 0]
        )
    return np.concatenate(edges, axis=1)


def _find_cut_points(edges: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return the byte boundaries in ``[low, high]`` that no edge spans."""
    n_opened, n_closed = (
        np.bincount(offsets - low)[: high - low + 1]
        for offsets in (edges[0] + 1, edges[1])
    )
    return low + np.flatnonzero(np.cumsum(n_opened - n_closed) == 0)


class _LongSegment:
    """A segment longer than a window, such as a long run of one character, processed one window at a time.

    The carried state holds one value per byte of the longest piece, with a shared log scale factored out.
    """

    def __init__(self, model: SubwordModel, data: np.ndarray, start: int):
        self._model = model
        self._data = data
        self._longest = 1
        low = max_end = start
        while True:
            high = min(low + WINDOW_BYTES, len(data) - 1)
            edges = _find_edges(model, data, low, high)
            self._longest = max(self._longest, int((edges[1] - edges[0]).max()))
            if ends := [
                cut
                for cut in _find_cut_points(edges, low, high).tolist()
                if cut >= max(max_end, start + 1)
            ]:
                break
            low, max_end = high, max(max_end, int(edges[1].max()))
        self.cuts = np.array([start, ends[0]])
        self._windows = list(pairwise([*range(start, ends[0], WINDOW_BYTES), ends[0]]))

    def _weights(self, low: int, high: int, *, forward: bool) -> np.ndarray:
        """Return, for each byte in traversal order, the probabilities of the pieces it completes, by piece length."""
        starts, ends, pieces = _find_edges(
            self._model,
            self._data,
            max(low - self._longest * forward, self.cuts[0]),
            high,
        )
        rows = ends - 1 - low if forward else high - 1 - starts
        weights = np.zeros((high - low, self._longest))
        in_window = (rows >= 0) & (rows < high - low)
        weights[rows[in_window], (ends - starts - 1)[in_window]] = np.exp(
            self._model.log_probs[pieces[in_window]]
        )
        return weights

    def _sweep(self, *, forward: bool) -> np.ndarray:
        """Run a forward or backward pass, returning the log total path weight at each distance from its origin."""
        totals, recent, log_scale = [np.zeros(1)], deque([1.0], self._longest), 0.0
        for low, high in self._windows if forward else reversed(self._windows):
            log_totals = []
            for weights in self._weights(low, high, forward=forward).tolist():
                recent.appendleft(total := sum(map(operator.mul, weights, recent)))
                log_totals.append(log_scale + math.log(total) if total else -math.inf)
                if total < 1e-50:
                    scale = max(recent)
                    recent = deque([value / scale for value in recent], self._longest)
                    log_scale += math.log(scale)
            totals.append(np.array(log_totals))
        return np.concatenate(totals)

    def log_marginals(self) -> np.ndarray:
        return self._sweep(forward=True)[-1:]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        forward = self._sweep(forward=True)
        backward = self._sweep(forward=False)
        (first, last), counts = self.cuts, np.zeros(len(self._model.log_probs))
        for window in self._windows:
            starts, ends, pieces = _find_edges(self._model, self._data, *window)
            log_posteriors = (
                forward[starts - first]
                + self._model.log_probs[pieces]
                + backward[last - ends]
                - forward[-1]
            )
            counts += np.bincount(pieces, np.exp(log_posteriors), len(counts))
        return counts * frequencies[0]


class _ShortSegments:
    """Segments between consecutive cut points, processed together in one vectorised step per byte of the longest."""

    def __init__(self, model: SubwordModel, edges: np.ndarray, cuts: np.ndarray):
        starts, ends, self._piece = edges[:, edges[0] < cuts[-1]]
        self.cuts, self._weight, self._n_pieces = (
            cuts,
            model.log_probs[self._piece],
            len(model.log_probs),
        )
        segment_ids = np.arange(len(cuts) - 1)
        self._first = cuts[:-1] - cuts[0] + segment_ids
        self._last = cuts[1:] - cuts[0] + segment_ids
        self._stretch = np.repeat(segment_ids, np.diff(cuts))[starts - cuts[0]]
        self._source, self._target = (
            starts - cuts[0] + self._stretch,
            ends - cuts[0] + self._stretch,
        )

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Compute the log total weight of all paths from a segment's origin to each node, in order of distance."""
        n_nodes = self._last[-1] + 1
        distance = np.abs(targets - origins[self._stretch])
        order = np.argsort(distance * n_nodes + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self._weight[order]
        group_starts = run_starts(targets)
        nodes = targets[group_starts]
        bounds = np.append(group_starts, len(order))
        totals = np.zeros(n_nodes)
        for low, high in pairwise(
            [*run_starts(distance[order][group_starts]).tolist(), len(group_starts)]
        ):
            edges = slice(bounds[low], bounds[high])
            incoming = totals[sources[edges]] + weights[edges]
            totals[nodes[low:high]] = np.logaddexp.reduceat(
                incoming, group_starts[low:high] - group_starts[low]
            )
        return totals

    def log_marginals(self) -> np.ndarray:
        return self._sweep(self._source, self._target, self._first)[self._last]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        forward = self._sweep(self._source, self._target, self._first)
        backward = self._sweep(self._target, self._source, self._last)
        log_posteriors = (
            forward[self._source]
            + self._weight
            + backward[self._target]
            - forward[self._last][self._stretch]
        )
        return np.bincount(
            self._piece,
            np.exp(log_posteriors) * frequencies[self._stretch],
            self._n_pieces,
        )


class Lattice:
    """Segmentation lattice for a batch of words, with one node per byte boundary and one edge per piece occurrence.

    A *cut point* is a boundary that no piece spans. Every path passes through it, so the segments between cut points
    are processed independently.
    """

    def __init__(self, model: SubwordModel, words: pa.Array):
        data, offsets = flatten_bytes(words)
        self._model = model
        self._data = np.insert(data, offsets, _SPACE)
        self._offsets = offsets + np.arange(len(offsets))

    def _parts(self) -> Iterator[tuple[_ShortSegments | _LongSegment, np.ndarray]]:
        """Yield the segments in order, one window at a time, with the word index of each segment."""
        low = 0
        while low < len(self._data) - 1:
            high = min(low + WINDOW_BYTES, len(self._data) - 1)
            edges = _find_edges(self._model, self._data, low, high)
            if len(cuts := _find_cut_points(edges, low, high)) > 1:
                segments = _ShortSegments(self._model, edges, cuts)
            else:
                segments = _LongSegment(self._model, self._data, low)
            yield segments, np.searchsorted(
                self._offsets, segments.cuts[:-1], "right"
            ) - 1
            low = int(segments.cuts[-1])

    def log_marginals(self) -> np.ndarray:
        """Return each word's natural-log probability, summed over all segmentations with the forward algorithm."""
        totals = np.zeros(len(self._offsets) - 1)
        for segments, word_indices in self._parts():
            np.add.at(totals, word_indices, segments.log_marginals())
        return totals

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``frequencies``."""
        return sum(
            segments.expected_counts(frequencies[word_indices])
            for segments, word_indices in self._parts()
        )
