"""The cheapest way to turn a damaged sequence of roles into a dialogue, found by a shortest path.

Reading a conversation row by row, a path is in one of four states: nothing
yet, after a system message, after a user, after an assistant.  The weight of
a path is one whole number.  Its high digits are the cost; below them, one
digit for each edit spells the edits' letters, and digits not yet used are
zero.  So the smallest number is the cheapest path and, of equally cheap ones,
the first in the alphabet, and minima of numbers decide everything.
"""

from __future__ import annotations

#: Digits of the letters, in the order of the alphabet; 0 is no letter.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant message that stands where the state allows it.
SPOKEN = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: After so many rows the letters are written down and only the paths' order is kept, so numbers stay short.
BLOCK = 32
_WIDTH = 2 * BLOCK + 2
_LOW = 3 * _WIDTH  # bits of the letters; two more bits hold the order of the paths at the last cut


class RepairSearch:
    """Finds the cheapest edits while rows arrive one by one."""

    def __init__(self):
        # For each state: weight, letters since the last cut, and the linked list of letters before it.
        self._paths: dict[int, tuple[int, int, tuple | None]] = {START: (0, 0, None)}
        self._rows = 0

    def _step(self, out: dict, path: tuple, state: int, edit: int, more: int = 0) -> None:
        weight, n, before = path
        weight += ((COST[edit] + more) << (_LOW + 2)) + (edit << (_LOW - 3 * (n + 1)))
        if state not in out or weight < out[state][0]:
            out[state] = (weight, n + 1, before)

    def _inserted(self) -> dict[int, tuple]:
        """The paths, also with one message inserted; two in a row always cost more than doing without both."""
        out = dict(self._paths)
        for state, path in self._paths.items():
            self._step(out, path, SPOKEN[state], INSERT)
        return out

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        """Read a row: the first letter of its role, whether it has to be deleted, and whether it breaks off."""
        if self._rows == BLOCK:
            self._cut()
        self._rows += 1
        out: dict[int, tuple] = {}
        more = TRUNCATED_COST if truncated else 0
        own = INITIALS.get(initial)
        for state, path in self._inserted().items():
            self._step(out, path, state, DELETE)
            if not must_go:
                spoken = SPOKEN[state]
                self._step(out, path, spoken, REROLE, more)
                if own == spoken or (own == SYSTEM and state == START):
                    self._step(out, path, own, KEEP, more)
        self._paths = out

    @staticmethod
    def _spell(path: tuple) -> str:
        weight, n, _ = path
        return "".join(LETTERS[(weight >> (_LOW - 3 * (k + 1))) & 7] for k in range(n))

    def _cut(self) -> None:
        # Each path has just read a row, so none of the letter sequences begins another, and their order is final.
        tail = (1 << (_LOW + 2)) - 1
        order = sorted(self._paths, key=lambda s: self._paths[s][0] & tail)
        self._paths = {s: ((self._paths[s][0] >> (_LOW + 2) << (_LOW + 2)) + (order.index(s) << _LOW), 0,
                           (self._paths[s][2], self._spell(self._paths[s]))) for s in order}
        self._rows = 0

    def result(self) -> tuple[int, str]:
        """The least cost and the letters of its edits, for a dialogue that is empty or ends with an assistant."""
        paths = self._inserted()
        best = min(paths[s] for s in (START, ASSISTANT) if s in paths)
        parts, before = [self._spell(best)], best[2]
        while before:
            before, part = before
            parts.append(part)
        return best[0] >> (_LOW + 2), "".join(reversed(parts))
