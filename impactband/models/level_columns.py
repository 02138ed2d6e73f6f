"""Columnar storage for binned rows, so that a split or a search reads only the rows with entries in its columns."""

from typing import NamedTuple

import numpy as np

from impactband.models.levels import BIN_BITS, LevelRows, spans
from impactband.models.trees import Trees, argsort_with_run_starts


class LevelColumns(NamedTuple):
    """An inverted index on sorted (column, bin) ``codes``: ``codes[i]`` maps to ``rows[starts[i]:starts[i + 1]]``."""

    n_rows: int
    n_columns: int
    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, data: LevelRows) -> "LevelColumns":
        codes, row_starts = data.codes()
        order, is_run_start = argsort_with_run_starts(codes)
        rows = np.arange(data.n_rows, dtype=np.min_scalar_type(data.n_rows)).repeat(
            np.diff(row_starts)
        )[order]
        starts = np.append(np.flatnonzero(is_run_start), len(rows)).astype(
            np.min_scalar_type(len(rows))
        )
        unique_codes = codes[order[is_run_start]].astype(
            np.min_scalar_type(data.n_columns << BIN_BITS)
        )
        return cls(data.n_rows, data.n_columns, unique_codes, starts, rows)

    def leaves(self, trees: Trees, tree_ids: np.ndarray) -> np.ndarray:
        """Return leaf IDs of shape (n_trees, n_rows). Roots must come first; ``tree_ids`` maps nodes to roots."""
        parents = np.flatnonzero(trees.columns >= 0)
        columns = trees.columns[parents]
        children = trees.children[parents].tolist()
        bounds = self.starts[
            [self._places(columns, trees.levels[parents]), self._places(columns + 1)]
        ].T.tolist()
        # A left child inherits its parent's slot, so only the rows routed to the right child need updating.
        node_to_slot = list(range(trees.n_nodes))
        slot_to_node = np.arange(trees.n_nodes)
        slots = np.arange(tree_ids.max() + 1, dtype=np.min_scalar_type(trees.n_nodes))[
            :, None
        ].repeat(self.n_rows, 1)
        for parent, child, (start, end) in zip(parents.tolist(), children, bounds):
            tree_slots = slots[tree_ids[parent]]
            rows = self.rows[start:end]
            tree_slots.put(
                rows.compress(tree_slots.take(rows) == node_to_slot[parent]), child + 1
            )
            node_to_slot[child], slot_to_node[node_to_slot[parent]] = (
                node_to_slot[parent],
                child,
            )
        return slot_to_node.take(slots)

    def cells(
        self, columns: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct codes in ``columns`` (default: all), and each stored entry's code index and row."""
        if columns is None:
            positions = np.arange(len(self.codes))
            rows = self.rows
        else:
            lower, upper = (
                self._places(np.unique(columns) + offset) for offset in (0, 1)
            )
            starts = self.starts[lower].astype(np.intp)
            positions = spans(lower, upper - lower)
            rows = self.rows[spans(starts, self.starts[upper] - starts)]
        code_indices = np.arange(len(positions)).repeat(
            self.starts[positions + 1] - self.starts[positions]
        )
        return (
            self.codes[positions].astype(np.int64),
            code_indices,
            rows.astype(np.intp),
        )

    def _places(self, columns: np.ndarray, bins: np.ndarray | int = 0) -> np.ndarray:
        return np.searchsorted(
            self.codes, ((columns << BIN_BITS) + bins).astype(self.codes.dtype)
        )
