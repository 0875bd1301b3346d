"""Proportional allocation of a total, as capped fractional shares or integer seats."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other shares."""
    shares = [0.0] * len(weights)
    exact_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for i in sorted(exact_weights, key=lambda i: Fraction(caps[i]) / exact_weights[i]):
        share = min(Fraction(caps[i]), remaining * exact_weights[i] / remaining_weight)
        shares[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - exact_weights[i],
        )
    return shares


def apportion_sainte_lague(votes: np.ndarray, num_seats: int) -> np.ndarray:
    """Apportion ``num_seats`` by the Sainte-Laguë method (divisors 1, 3, 5 and so on).

    Ties go to the lower party index, and parties with no votes get no seats. Rounding the shares
    of a total reduced by about half a seat per party gives a lower bound on each allocation, and
    a total increased by the same margin gives an upper bound. Only the quotients between these
    bounds are ranked, so the cost is independent of ``num_seats``.
    """
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    margin = len(votes) / 2 + 1
    min_seats, max_seats = (
        np.floor(votes / votes.sum() * max(size, 0) + 0.5).astype(np.int64)
        for size in (num_seats - margin, num_seats + margin)
    )
    party = np.repeat(np.arange(len(votes)), max_seats - min_seats)
    seats_before = (
        min_seats[party] + np.arange(len(party)) - np.searchsorted(party, party)
    )
    ranking = np.argsort(-votes[party] / (2 * seats_before + 1), kind="stable")
    return min_seats + np.bincount(
        party[ranking[: num_seats - min_seats.sum()]], minlength=len(votes)
    )
