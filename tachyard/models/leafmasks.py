"""Classes of very many rows by a boosted-tree model.

Each tree's leaves are bits, from left to right. A value above a node's threshold rules
out the leaves on the node's left, so each feature gives a mask of the leaves that its
value leaves open: one for every interval between the thresholds that the model has for
it. Features with few thresholds share a table, which has the masks of all their intervals
already combined. The lowest bit that is set in the masks of all features is the leaf that a row falls
in (Lucchese et al., "QuickScorer", 2015). No row is led from node to node, and the work
on a block of rows is a few operations on whole arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tachyard.models.treeshap import TreeArrays

MOST_LEAVES = 64
#: So many rows at a time keep their masks in the processor's cache.
BLOCK = 512
#: Features share a table of masks while it has no more lines, so that it stays there too.
MOST_LINES = 512
#: Multiplied with a single bit, this gives each of the 64 places its own upper six bits.
_DE_BRUIJN = np.uint64(0x03F79D71B4CB0A89)
_PLACES = ((np.uint64(1) << np.arange(64, dtype=np.uint64)) * _DE_BRUIJN >> np.uint64(58)).astype(np.int64)


@dataclass
class LeafMasks:
    """``masks`` has the features that the trees use, in groups: their thresholds, and a
    line of masks, one per tree, for each combination of their intervals. ``values`` are
    what the leaves add."""

    masks: list[tuple[list[tuple[int, np.ndarray]], np.ndarray]]
    values: np.ndarray

    @classmethod
    def of(cls, trees: list[TreeArrays]) -> LeafMasks | None:
        """None if a tree has more leaves than a mask has bits."""
        values, nodes = np.zeros((len(trees), MOST_LEAVES)), []
        for i, t in enumerate(trees):
            leaves: list[int] = []

            def visit(j: int) -> None:
                if t.left[j] < 0:
                    leaves.append(j)
                    return
                first = len(leaves)
                visit(int(t.left[j]))
                nodes.append((int(t.feature[j]), t.threshold[j], i, ~(2 ** len(leaves) - 2 ** first) % 2 ** 64))
                visit(int(t.right[j]))

            visit(0)
            if len(leaves) > MOST_LEAVES:
                return None
            values[i, _PLACES[:len(leaves)]] = t.value[leaves] * t.weight
        masks: list[tuple[list[tuple[int, np.ndarray]], np.ndarray]] = []
        used = {feature: np.unique([n[1] for n in nodes if n[0] == feature]) for feature in {n[0] for n in nodes}}
        for feature, thresholds in sorted(used.items(), key=lambda f: (len(f[1]), f[0])):
            own = [n[1:] for n in nodes if n[0] == feature]
            open_leaves = np.full((len(thresholds) + 1, len(trees)), 2 ** 64 - 1, np.uint64)
            for threshold, tree, mask in own:
                open_leaves[np.searchsorted(thresholds, threshold) + 1:, tree] &= np.uint64(mask)
            if masks and len(masks[-1][1]) * len(open_leaves) <= MOST_LINES:
                group, lines = masks.pop()
                masks.append(([*group, (feature, thresholds)], (lines[:, None] & open_leaves).reshape(-1, len(trees))))
            else:
                masks.append(([(feature, thresholds)], open_leaves))
        return cls(masks, values.ravel())

    def margins(self, columns: list[np.ndarray]) -> np.ndarray:
        """The weighted sum of the trees for each row of the features ``columns``."""
        rows, trees = len(columns[0]), len(self.values) // MOST_LEAVES
        out, first = np.empty(rows), np.arange(trees) * MOST_LEAVES
        intervals = []
        for group, _ in self.masks:
            at = np.zeros(rows, np.int64)
            for feature, thresholds in group:
                at = at * (len(thresholds) + 1) + np.searchsorted(thresholds, columns[feature])
            intervals.append(at)
        for start in range(0, rows, BLOCK):
            end = min(start + BLOCK, rows)
            leaves = np.full((end - start, trees), 2 ** 64 - 1, np.uint64)
            for at, (_, open_leaves) in zip(intervals, self.masks):
                leaves &= open_leaves.take(at[start:end], axis=0)
            leaves &= ~leaves + np.uint64(1)
            leaves *= _DE_BRUIJN
            leaves >>= np.uint64(58)
            out[start:end] = self.values.take(leaves.view(np.int64) + first).sum(axis=1)
        return out
