"""A binary context-tree-weighting model of bytes, worked out one part of the tree at a time.

Parts are given as sorted keys.  A key holds the bytes before a place, the
nearest in the highest position, and last the byte at that place.  So keys that
share a context stand together at every depth.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
#: The byte that stands before the first byte of a text and ends it; UTF-8 never has it.
EDGE = 0xFF
#: How often a context must occur to have a node of its own.
LEAST = 2
#: Depth at which the tree is cut into branches that are worked out apart.
CUT = 2
_LOG_2 = np.log(2)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


class TreePart:
    """The nodes at ``depths`` for keys with ``length`` bytes of context, seen ``n`` times each.

    At each context, longer ones that occur less than ``LEAST`` times share one
    leaf.  A byte is spelled by eight binary decisions, leading bit first.  Each
    has a Krichevsky-Trofimov estimate at each node; weighting mixes those of
    all depths by how well they explain the counts.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, length: int, depths: range):
        self.keys, self.n, self.length = keys, n.astype(np.float64), length
        self.levels = []
        for depth in depths:
            (context, often), (shorter, there) = self._contexts(depth), self._contexts(max(depth - 1, 0))
            rows = np.flatnonzero(there)
            node = np.where(often, 2 * context + 1, 2 * shorter)
            self.levels.append((rows, node[rows], often[rows] & (depth < DEPTH)))

    def _contexts(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Each key's context of that length, and whether it has a node of its own."""
        context = self.keys >> (8 * (self.length + 1 - depth))
        first = np.flatnonzero(np.diff(context, prepend=-1))
        total = np.repeat(np.add.reduceat(self.n, first), np.diff(np.append(first, len(context))))
        return context, (total >= LEAST) | (depth == 0)

    def decisions(self, bit: int) -> np.ndarray:
        """A number for each key's context at the cut and its byte's bits before ``bit``."""
        return (self.keys >> (8 * (self.length + 1 - CUT)) << 8) | (1 << bit) | ((self.keys & 255) >> (8 - bit))

    def weigh(self, bit: int, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Weigh one binary decision at all nodes, longest contexts first.

        ``below`` has for each key the log weight of what lies under this part.
        Returns a key of each node at the least depth with its log weight, and
        for each depth the keys there, the share that ends there and the
        estimate for a one.
        """
        value = self.keys & 255
        ones = self.n * (value >> (7 - bit) & 1)
        groups = [np.unique((node << bit) | (value[rows] >> (8 - bit)), return_index=True, return_inverse=True)[1:]
                  for rows, node, _ in self.levels]
        mixes, lower, weight = [], None, None
        for (rows, _, inner), (first, group) in zip(reversed(self.levels), reversed(groups)):
            one, both = np.bincount(group, ones[rows]), np.bincount(group, self.n[rows])
            alone = _log_gamma(both - one + 0.5) + _log_gamma(one + 0.5) - _log_gamma(both + 1) - np.log(np.pi)
            under = below[rows[first]] if lower is None else np.bincount(
                group[np.searchsorted(rows, lower)], weight, minlength=len(first))
            inner = inner[first]
            weight = np.where(inner, np.logaddexp(alone, under) - _LOG_2, alone)
            stop = np.where(inner, np.exp(alone - _LOG_2 - weight), 1.0)
            mixes.append((rows, stop[group], ((one + 0.5) / (both + 1))[group]))
            lower = rows[first]
        return lower, weight, mixes[::-1]

    def mix(self, bit: int, below: np.ndarray, chance: np.ndarray, left: np.ndarray) -> None:
        """Add this part's share to each key's ``chance`` of a one; ``left`` is the share of what lies below."""
        for rows, stop, one in self.weigh(bit, below)[2]:
            chance[rows] += left[rows] * stop * one
            left[rows] *= 1 - stop


def branch_weights(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What whole branches weigh at the cut: decisions and log weights."""
    part = TreePart(keys, n, DEPTH, range(CUT + 1, DEPTH + 1))
    found, weights = [], []
    for bit in range(8):
        rows, weight, _ = part.weigh(bit, np.zeros(len(keys)))
        decision, group = np.unique(part.decisions(bit)[rows], return_inverse=True)
        found.append(decision)
        weights.append(np.bincount(group, weight, minlength=len(decision)))
    return np.concatenate(found), np.concatenate(weights)


def trunk_chances(keys: np.ndarray, n: np.ndarray, decisions: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """All decisions at the cut, sorted, with the chance of a one that shorter contexts give and the share left to branches."""
    if not len(keys):
        return keys, np.empty(0), np.empty(0)
    part = TreePart(keys, n, CUT, range(CUT + 1))
    order = np.argsort(decisions)
    known, weights = np.append(decisions[order], np.iinfo(np.int64).max), np.append(weights[order], 0.0)
    found = []
    for bit in range(8):
        own, chance, left = part.decisions(bit), np.zeros(len(keys)), np.ones(len(keys))
        at = np.searchsorted(known, own)
        part.mix(bit, np.where(known[at] == own, weights[at], 0.0), chance, left)
        own, first = np.unique(own, return_index=True)
        found.append((own, chance[first], left[first]))
    own, chance, left = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(own)
    return own[order], chance[order], left[order]


def branch_scores(keys: np.ndarray, n: np.ndarray, trunk: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 of the chance of each key's byte after its context, for keys of whole branches."""
    part = TreePart(keys, n, DEPTH, range(CUT + 1, DEPTH + 1))
    score = np.zeros(len(keys))
    for bit in range(8):
        at = np.searchsorted(trunk[0], part.decisions(bit))
        chance, left = trunk[1][at], trunk[2][at]
        part.mix(bit, np.zeros(len(keys)), chance, left)
        chance = np.clip(chance, 1e-12, 1 - 1e-12)
        score += np.log10(np.where(keys >> (7 - bit) & 1, chance, 1 - chance))
    return score
