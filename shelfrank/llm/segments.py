"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background_score: float
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positions`` must be ascending, with positive ``scores``. All other positions have the negative
    ``background_score``. A new candidate is merged with all candidates back to the last one that
    starts at a lower cumulative score, provided the new one also ends at a higher cumulative score.
    Each candidate stores that predecessor's index in ``lower`` to avoid repeated searches.
    """
    candidates: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        total_before = total + background_score * (position - prev_position - 1)
        first = position
        total = total_before + score
        prev_position = position
        while True:
            predecessor = len(candidates) - 1
            while (
                predecessor >= 0
                and candidates[predecessor].total_before >= total_before
            ):
                predecessor = candidates[predecessor].lower
            if predecessor < 0 or candidates[predecessor].total_after >= total:
                break
            first = candidates[predecessor].first
            total_before = candidates[predecessor].total_before
            del candidates[predecessor:]
        candidates.append(_Candidate(first, position, total_before, total, predecessor))
    return [
        Segment(
            candidate.first,
            candidate.last,
            candidate.total_after - candidate.total_before,
        )
        for candidate in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores (Karlin and Altschul, 1990 and 1993).

    In a sequence of length n, the expected number of segments scoring at least s (the E-value) is
    ``rate * n * exp(-decay * s)``. The maximum score therefore follows a Gumbel distribution, and
    longer texts need higher scores to be significant.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_positions: int, n_segments: int, total_score: float, lowest: float
    ) -> ExtremeValueDistribution:
        """Estimate ``rate`` and ``decay`` from null-model segments that all score at least ``lowest``.

        One pseudo-observation with decay 1, the value for true log-odds, keeps the fit defined when
        there are no segments.
        """
        decay = (n_segments + 1) / (total_score - lowest * n_segments + 1)
        return cls(
            (n_segments + 1) / (n_positions + 1) * math.exp(min(decay, 1.0) * lowest),
            min(decay, 1.0),
        )

    def surprise(self, score: float, length: int) -> float:
        """Return the normalised score, i.e. the negative log of the E-value."""
        return self.decay * score - math.log(self.rate * length)

    def p_value(self, score: float, length: int) -> float:
        return -math.expm1(-math.exp(-self.surprise(score, length)))

    def evidence(self, scores: Iterable[float], length: int) -> float:
        """Return the negative log probability of the sum statistic of the top r segments, maximised over r."""
        normalised_scores = sorted(
            (self.surprise(score, length) for score in scores), reverse=True
        )
        max_evidence = total = 0.0
        for count, normalised_score in enumerate(
            (value for value in normalised_scores if value > 0), 1
        ):
            total += normalised_score
            log_correction = (
                (count - 1) * math.log(total)
                - math.lgamma(count + 1)
                - math.lgamma(count)
            )
            max_evidence = max(max_evidence, total - max(log_correction, 0.0))
        return max_evidence
