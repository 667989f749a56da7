"""Maximal scoring segments of a sequence of scores, in linear time."""

from __future__ import annotations

import numpy as np


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, start, end), in order.

    The first is the contiguous segment with the greatest sum; the others are
    found in the same way in what lies left and right of it, as long as a sum
    is above zero. Segments never touch a stretch that would lower them.

    Each new positive score opens a segment. It is joined with the nearest
    earlier one that starts from a lower running total, as long as that raises
    the sum. ``before`` leads from a segment straight to that earlier one, so no
    segment is looked at more than a fixed number of times.
    """
    totals = np.concatenate(([0.0], np.cumsum(scores)))
    places = np.flatnonzero(np.asarray(scores) > 0)
    found: list[tuple[float, float, int, int, int]] = []  # totals at both ends, start, end, before
    for place, low, high in zip(places.tolist(), totals[places].tolist(), totals[places + 1].tolist()):
        start, before = place, len(found) - 1
        while True:
            while before >= 0 and found[before][0] >= low:
                before = found[before][4]
            if before < 0 or found[before][1] >= high:
                break
            low, _, start, _, further = found[before]
            del found[before:]
            before = further
        found.append((low, high, start, place + 1, before))
    return [(high - low, start, end) for low, high, start, end, _ in found]
