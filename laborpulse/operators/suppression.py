"""Withholding cells of a table of counts, so that its totals don't give away the small ones.

Someone who knows all totals can still change withheld counts in a circle: one
more here, one less there, and so on, back to the first.  A withheld count has
several possible values exactly if such a circle runs through it, where only
counts above 0 can shrink.
"""

from __future__ import annotations

import numpy as np


def _reach(grows: np.ndarray, shrinks: np.ndarray) -> np.ndarray:
    """From each column to each other: whether one can shrink and the other grow, step by step, along some rows."""
    reach = (shrinks.T.astype(np.int64) @ grows) > 0
    np.fill_diagonal(reach, True)
    while True:
        further = (reach.astype(np.int64) @ reach) > 0
        if (further == reach).all():
            return reach
        reach = further


def uncertain(counts: np.ndarray, withheld: np.ndarray, cells: np.ndarray) -> bool:
    """Whether each of the ``cells`` (all withheld and above 0) has several possible values."""
    shrinks = withheld & (counts > 0)
    for i in np.flatnonzero(cells.any(axis=1)):
        others = np.arange(len(counts)) != i
        reach = _reach(withheld[others], shrinks[others])
        for j in np.flatnonzero(cells[i]):
            own = np.arange(counts.shape[1]) != j
            # The cell grows and another of its row shrinks, or the other way round; other rows make up for it.
            if not (reach[j] & shrinks[i] & own).any() and not (reach[:, j] & withheld[i] & own).any():
                return False
    return True


def withheld_cells(counts: np.ndarray, k: int) -> np.ndarray:
    """Which cells to withhold: counts from 1 to ``k`` - 1, and as many others as it takes, none of them needlessly.

    ``counts`` has two or more rows and columns, none of them all 0.
    """
    small = (counts > 0) & (counts < k)
    withheld = small.copy()
    for i, j in zip(*np.nonzero(small)):
        cell = np.zeros_like(small)
        cell[i, j] = True
        if uncertain(counts, withheld, cell):
            continue
        # With a second row and column the cell forms a rectangle, around which counts can change.
        there = counts > 0
        works = (there[i][None, :] & there[:, j][:, None]) | there
        works[i], works[:, j] = False, False
        new = 1.0 * ~withheld + ~withheld[i][None, :] + ~withheld[:, j][:, None]
        size = counts + counts[i][None, :] + counts[:, j][:, None]
        cost = np.where(works, new + size / (size.max() + 1.0), np.inf)
        row, column = np.unravel_index(cost.argmin(), cost.shape)
        withheld[[i, row, row], [column, j, column]] = True
    # Later choices may have made earlier ones unnecessary; the largest counts are shown again first.
    extra = np.argwhere(withheld & ~small)
    for i, j in extra[np.argsort(-counts[tuple(extra.T)], kind="stable")]:
        withheld[i, j] = False
        if not uncertain(counts, withheld, small):
            withheld[i, j] = True
    return withheld
