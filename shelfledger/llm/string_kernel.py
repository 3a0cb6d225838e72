"""A support vector machine (SVM) with a string kernel.

Uses the gap-weighted subsequence kernel of Lodhi et al. (JMLR, 2002), approximated with
landmarks by the Nyström method (Williams and Seeger, 2001).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODE_POINT_BITS = 21
_CHARS_PER_BATCH = 4096


@dataclass(frozen=True)
class SubsequenceKernel:
    """String similarity based on shared three-character subsequences, contiguous or not.

    Each occurrence may skip up to ``max_gaps`` characters and is weighted by ``decay`` per skip.
    Start and end markers count as characters. The cosine similarity is raised to ``power``, which
    sharpens the kernel enough to distinguish a word from benign words with similar spelling.
    """

    decay: float = 0.75
    max_gaps: int = 2
    power: int = 4

    def features(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Yield indexes, subsequence codes and normalised weights, batched by string length."""
        indexes_by_length = defaultdict(list)
        for index, string in enumerate(strings):
            indexes_by_length[len(string) + 2].append(index)
        for length, indexes in indexes_by_length.items():
            positions = np.concatenate(
                [
                    np.arange(max(0, length - last))[:, None] + (0, middle, last)
                    for middle, last in combinations(range(1, self.max_gaps + 3), 2)
                ]
            )
            weights = (self.decay ** (positions[:, 2] - positions[:, 0] - 2)).astype(
                np.float32
            )
            batch_size = _CHARS_PER_BATCH // length + 1
            for start in range(0, len(indexes), batch_size):
                batch_indexes = indexes[start : start + batch_size]
                delimited = "".join(
                    f"\x02{strings[index]}\x03" for index in batch_indexes
                )
                code_points = np.frombuffer(
                    delimited.encode("utf-32-le"), "<u4"
                ).reshape(-1, length)
                codes = np.zeros((len(batch_indexes), len(positions)), np.int64)
                for char_positions in positions.T:
                    codes = codes << _CODE_POINT_BITS | code_points[:, char_positions]
                yield batch_indexes, codes, weights / _norms(codes, weights)[:, None]


def _norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, after summing the weights of repeated subsequences."""
    order = np.argsort(codes, axis=1)
    is_run_start = (
        np.diff(np.take_along_axis(codes, order, axis=1), axis=1, prepend=-1) != 0
    )
    run_starts = np.flatnonzero(is_run_start)
    totals = np.add.reduceat(weights[order].ravel(), run_starts)
    return np.sqrt(np.bincount(run_starts // codes.shape[1], totals**2)).astype(
        np.float32
    )


@dataclass(frozen=True)
class Landmarks:
    """Non-empty reference strings used to approximate the kernel."""

    kernel: SubsequenceKernel
    strings: tuple[str, ...]

    def similarities(self, strings: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between non-empty ``strings`` and the landmarks."""
        vocabulary, table = self._table
        kernel_matrix = np.empty((len(strings), len(self.strings)), np.float32)
        for indexes, codes, weights in self.kernel.features(strings):
            rows = pc.index_in(codes.ravel(), value_set=vocabulary).fill_null(
                len(vocabulary)
            )
            rows = rows.to_numpy().reshape(codes.shape)
            kernel_matrix[indexes] = (
                _weighted_row_sums(table, rows, weights) ** self.kernel.power
            )
        return kernel_matrix

    @cached_property
    def whitening(self) -> np.ndarray:
        """Projection of similarities to Nyström features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.strings).astype(float)
        )
        above_tolerance = eigenvalues > 1e-5
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)

    @cached_property
    def _table(self) -> tuple[pa.Array, np.ndarray]:
        """Subsequence vocabulary and per-landmark weights, plus a final zero row for unknowns."""
        batches = list(self.kernel.features(self.strings))
        vocabulary = np.unique(
            np.concatenate([codes.ravel() for _, codes, _ in batches])
        )
        table = np.zeros((len(vocabulary) + 1, len(self.strings)), np.float32)
        for indexes, codes, weights in batches:
            np.add.at(
                table,
                (np.searchsorted(vocabulary, codes), np.array(indexes)[:, None]),
                weights,
            )
        return pa.array(vocabulary), table


def _weighted_row_sums(
    table: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each string's weighted sum of table ``rows``, in batches of a few hundred rows."""
    sums = np.empty((len(rows), table.shape[1]), np.float32)
    batch_size = 512 // rows.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = (weights[batch, None] @ table.take(rows[batch], axis=0))[:, 0]
    return sums


@dataclass(frozen=True)
class StringMachine:
    """A trained SVM with one weight per landmark and a bias."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        strings: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "StringMachine":
        """Minimise the squared hinge loss with Newton's method (Keerthi and DeCoste, 2005).

        ``labels`` are 1 or -1. The bias is fixed at -1, so strings unlike any landmark are negative.
        """
        bias = -1.0
        features = landmarks.similarities(strings) @ landmarks.whitening
        coef = np.zeros(features.shape[1], np.float32)

        def loss(candidate: np.ndarray) -> float:
            hinge_losses = np.maximum(0, 1 - labels * (features @ candidate + bias))
            return float(candidate @ candidate + sample_weights @ hinge_losses**2)

        for _ in range(100):
            is_active = labels * (features @ coef + bias) <= 1
            weighted = features[is_active].T * sample_weights[is_active].astype(
                np.float32
            )
            hessian = weighted @ features[is_active] + np.eye(len(coef))
            newton_coef = np.linalg.solve(
                hessian, weighted @ (labels[is_active] - bias).astype(np.float32)
            )
            candidates = [
                coef + 0.5**halvings * (newton_coef - coef) for halvings in range(6)
            ]
            best_coef = min(
                (candidate.astype(np.float32) for candidate in candidates), key=loss
            )
            if loss(best_coef) > (1 - 1e-4) * loss(coef):
                break
            coef = best_coef
        return cls(landmarks, landmarks.whitening @ coef, bias)

    def margins(self, strings: Sequence[str], batch_size: int = 16_384) -> np.ndarray:
        """Return the decision value of each non-empty string; above 0 means the positive class."""
        margins = np.empty(len(strings), np.float32)
        for start in range(0, len(strings), batch_size):
            batch = slice(start, start + batch_size)
            margins[batch] = (
                self.landmarks.similarities(strings[batch]) @ self.weights + self.bias
            )
        return margins
