"""Decision trees stored as a flat node table, and the classifiers that score papers using only that table.

A paper goes to a node's ``left_node`` if its feature value is at most ``threshold``, otherwise to ``right_node``.
Every root has node ID 0. The high bits of a node ID identify its *part*. Part 0 holds the top of every tree and is
broadcast. Every other part holds complete subtrees and is read only by the task that scores the papers routed to it.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_divide,
)

from impactband.models.base import BatchClassifier, Classifier
from impactband.models.levels import LevelRows, Levels
from impactband.models.matrix import SparseRows, softmax
from impactband.models.packed_rows import PackedRows
from impactband.models.trees import (
    LOOKUP_BATCH_SIZE,
    Trees,
    group_sums,
    factorize_keys,
    iter_indices_by_value,
)
from impactband.models.waves import PACKED_SCHEMA, run_in_waves
from impactband.runtime import checkpoint_to_table, scratch_folder, ship_package
from impactband.settings import SEED

PART_BITS = 32
NODE_COLUMNS = "node bigint, feature_index int, threshold double, left_node bigint, right_node bigint, n_papers bigint"

_TREES_AT_ONCE = 64

# Each scoring task loads consecutive parts totalling about this many nodes.
_TASK_NODES = 600_000


def node_columns(
    trees: Trees, levels: Levels, node_ids: np.ndarray, n_papers: np.ndarray
) -> dict[str, pa.Array]:
    """Build the :data:`NODE_COLUMNS` arrays for ``trees`` using the given ``node_ids``."""
    is_leaf = trees.columns < 0
    features, thresholds, swap_children = levels.thresholds(
        np.maximum(trees.columns, 0), trees.levels
    )
    left, right = (
        node_ids.take(trees.children + side, mode="clip")
        for side in (swap_children, ~swap_children)
    )
    return {
        "node": pa.array(node_ids, pa.int64()),
        "feature_index": pa.array(features, pa.int32(), mask=is_leaf),
        "threshold": pa.array(thresholds, mask=is_leaf),
        "left_node": pa.array(left, pa.int64(), mask=is_leaf),
        "right_node": pa.array(right, pa.int64(), mask=is_leaf),
        "n_papers": pa.array(n_papers.astype(np.int64)),
    }


class Part(NamedTuple):
    """Nodes sorted by key. ``amounts`` has one row per class. Children in other parts appear as zero-valued leaves."""

    keys: np.ndarray
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "Part":
        """Build a part from a table with ``tree``, the :data:`NODE_COLUMNS` and ``amounts``."""
        tree_ids = nodes["tree"].to_numpy().astype(np.int64)

        def get_node_keys(column: str) -> np.ndarray:
            """Map node IDs to keys. Part 0 IDs repeat across trees, so they get negative keys encoding the tree ID."""
            node_ids = (
                nodes[column].fill_null(nodes["node"]).to_numpy().astype(np.int64)
            )
            return np.where(
                node_ids >> PART_BITS, node_ids, ~(tree_ids << PART_BITS | node_ids)
            )

        keys, inverse = np.unique(
            [get_node_keys(c) for c in ("node", "left_node", "right_node")],
            return_inverse=True,
        )
        node_indices, *children = inverse.reshape(3, -1)

        def align_to_keys(values: np.ndarray, fill_value: int = 0) -> np.ndarray:
            by_key = np.full((*values.shape[:-1], len(keys)), fill_value, values.dtype)
            by_key[..., node_indices] = values
            return by_key

        return cls(
            keys,
            np.sort(node_indices[nodes["node"].to_numpy() == 0]),
            align_to_keys(nodes["feature_index"].fill_null(-1).to_numpy(), -1),
            align_to_keys(nodes["threshold"].to_numpy()),
            align_to_keys(np.array(children)),
            align_to_keys(
                nodes["amounts"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(node_indices), -1)
                .T
            ),
        )

    @classmethod
    def of_trees(
        cls, trees: Trees, keys: np.ndarray, amounts: np.ndarray, n_roots: int = 0
    ) -> "Part":
        """Build a part from trees that split on bins, given one key per node and one row of ``amounts`` per class."""
        order = np.argsort(keys)
        inverse = np.argsort(order).astype(np.int32)
        children = inverse.take(
            trees.children[order] + np.arange(2)[:, None], mode="clip"
        )
        columns = np.int32(trees.columns[order])
        bins = trees.levels[order]
        return cls(
            keys[order],
            inverse[:n_roots],
            columns,
            bins - 1,
            children,
            amounts[:, order] * (columns < 0),
        )

    @classmethod
    def joined(cls, parts: list["Part"]) -> "Part":
        """Concatenate ``parts``, which must be in ascending order and exclude part 0."""
        offsets = np.cumsum([0, *(len(part.keys) for part in parts)], dtype=np.int32)
        shifted = [
            part._replace(children=part.children + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*map(np.hstack, zip(*shifted)))

    def levelled(self, levels: Levels) -> "Part":
        """Convert the nodes to split on the bins of ``levels``, whose edges must include the node thresholds."""
        splits = np.flatnonzero(self.features >= 0)
        columns = self.features.copy()
        min_bins = np.ones(len(self.keys), np.uint8)
        columns[splits], min_bins[splits] = levels.splits_at(
            self.features[splits], self.thresholds[splits]
        )
        children = np.where(
            self.thresholds < 0, self.children[::-1], self.children
        ).astype(np.int32)
        return Part(
            self.keys,
            self.roots,
            columns,
            min_bins - 1,
            children,
            self.amounts * (columns < 0),
        )

    def roots_to(self, parts: range) -> np.ndarray:
        """Return the roots of the trees in part 0 that have a leaf in any of ``parts``."""
        roots = self.roots
        frontier = self.roots
        matched_roots = []
        while len(frontier):
            part_ids = np.maximum(self.keys[frontier], 0) >> PART_BITS
            is_leaf = self.features[frontier] < 0
            matched_roots.append(
                roots[is_leaf & (part_ids >= parts.start) & (part_ids < parts.stop)]
            )
            roots = np.tile(roots[~is_leaf], 2)
            frontier = self.children[:, frontier[~is_leaf]].ravel()
        return np.unique(np.concatenate(matched_roots))

    def descend(
        self, data: LevelRows | PackedRows, rows: np.ndarray, node_indices: np.ndarray
    ) -> np.ndarray:
        """Traverse from ``node_indices`` and return the index of the leaf that each of ``rows`` reaches."""
        node_indices = node_indices.copy()
        for start in range(0, len(node_indices), LOOKUP_BATCH_SIZE):
            active = start + np.flatnonzero(
                self.features[node_indices[start : start + LOOKUP_BATCH_SIZE]] >= 0
            )
            while len(active):
                current = node_indices[active].astype(np.intp)
                goes_right = (
                    data.level_at(rows[active], self.features[current])
                    > self.thresholds[current]
                )
                node_indices[active] = current = self.children[
                    goes_right.astype(np.intp), current
                ]
                active = active[self.features[current] >= 0]
        return node_indices

    def leaves(
        self, data: LevelRows | PackedRows, roots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and leaf index for every (row, root) pair."""
        rows = np.arange(data.n_rows, dtype=np.int32).repeat(len(roots))
        return rows, self.descend(data, rows, np.tile(roots, data.n_rows))


def _to_raw_value_rows(features: SparseRows) -> LevelRows:
    """Convert ``features`` to :class:`LevelRows` that hold raw values instead of bin indices."""
    keys = features.row_numbers() * np.int64(features.width) + features.indices
    order = np.argsort(keys, kind="stable")
    return LevelRows(len(features), features.width, keys[order], features.values[order])


@dataclass(frozen=True, eq=False)
class SummedLeavesClassifier(BatchClassifier):
    """Predicts band probabilities as the softmax of a paper's summed leaf values. All leaves must be in part 0."""

    nodes: Part

    def scores(self, features: SparseRows) -> np.ndarray:
        data = _to_raw_value_rows(features)
        margins = np.zeros((len(self.bands), len(features)))
        for start in range(0, len(self.nodes.roots), _TREES_AT_ONCE):
            rows, leaves = self.nodes.leaves(
                data, self.nodes.roots[start : start + _TREES_AT_ONCE]
            )
            margins += group_sums(rows, self.nodes.amounts[:, leaves], len(features))
        return softmax(margins)


@dataclass(frozen=True, eq=False)
class AveragedLeavesClassifier(Classifier):
    """Predicts band probabilities as the mean of a paper's leaf values.

    Only part 0 of ``nodes`` and the distinct thresholds (bounded by the number of bins) are collected to the driver.
    """

    nodes: DataFrame

    def add_scores(self, rows: DataFrame, output_col: str) -> DataFrame:
        thresholds = (
            self.nodes.select("feature_index", "threshold")
            .dropna()
            .distinct()
            .toArrow()
        )
        permutation = np.random.default_rng(SEED).permutation(self.width)
        levels = Levels.cut_at(
            permutation, *(column.to_numpy() for column in thresholds.columns)
        )
        top_part = Part.of(
            self.nodes.filter(col("node") < 2**PART_BITS).toArrow()
        ).levelled(levels)
        levels_bc = rows.sparkSession.sparkContext.broadcast(levels)

        def pack_part(nodes: pa.Table) -> pa.Table:
            batch = _serialize_part(
                nodes["part"][0].as_py(), Part.of(nodes).levelled(levels_bc.value)
            )
            return pa.Table.from_batches([batch])

        def read_parts(parts: range) -> DataFrame:
            nodes_df = self.nodes.filter(
                col("node").between(
                    parts.start << PART_BITS, (parts.stop << PART_BITS) - 1
                )
            )
            required_cols = (
                "tree",
                "node",
                "feature_index",
                "threshold",
                "left_node",
                "right_node",
                "amounts",
            )
            keyed_df = nodes_df.select(
                shiftright("node", PART_BITS).cast("int").alias("part"), *required_cols
            )
            return keyed_df.groupBy("part").applyInArrow(pack_part, PACKED_SCHEMA)

        return DistributedTrees(
            self.columns, self.width, levels, top_part, read_parts, self.nodes.count()
        ).score(rows, output_col)


class DistributedTrees(NamedTuple):
    """Trees over ``columns`` binned by ``levels``. ``read_parts`` returns the serialized subtrees below ``tops``."""

    columns: np.ndarray
    width: int
    levels: Levels
    tops: Part
    read_parts: Callable[[range], DataFrame]
    n_nodes: int

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with each row's leaf values summed per class and normalized to sum to 1."""
        spark = rows.sparkSession
        n_parts = int(self.tops.keys.max(initial=0) >> PART_BITS) + 1
        per_task = max(
            1,
            min(
                n_parts // spark.sparkContext.defaultParallelism,
                n_parts * _TASK_NODES // self.n_nodes,
            ),
        )
        ship_package(spark)
        indexed_df = checkpoint_to_table(
            rows.withColumn("_row", monotonically_increasing_id())
        )
        top_part_bc = spark.sparkContext.broadcast(self.tops)
        bin_rows = partial(_bin_and_pack_rows, self.levels, self.columns, self.width)

        def sum_wave(tasks: range) -> RDD:
            parts = range(tasks.start * per_task, tasks.stop * per_task)
            routed_df = binned_df.mapInArrow(
                partial(
                    _route_rows_to_tasks,
                    top_part_bc,
                    self.tops.roots_to(parts),
                    parts,
                    per_task,
                ),
                PACKED_SCHEMA,
            )
            nodes_df = self.read_parts(range(max(1, parts.start), parts.stop))
            union_df = nodes_df.withColumn("is_parcel", lit(False)).union(
                routed_df.withColumn("is_parcel", lit(True))
            )
            partitioned_df = union_df.repartitionById(
                len(tasks), floor((col("part") - parts.start) / per_task).cast("int")
            )
            return partitioned_df.sortWithinPartitions(
                "is_parcel", "part"
            ).rdd.mapPartitions(_sum_leaves)

        with scratch_folder(spark) as scratch_dir:
            binned_df = checkpoint_to_table(
                indexed_df.select("_row", "features").mapInArrow(
                    bin_rows, PACKED_SCHEMA
                ),
                scratch_dir,
            )
            sums_df = run_in_waves(spark, math.ceil(n_parts / per_task), sum_wave)
        class_cols = [f"class{i}" for i in range(len(self.tops.amounts))]
        schema = ", ".join(["_row long", *(f"{name} double" for name in class_cols)])
        sums_df = sums_df.mapInArrow(partial(_deserialize_batches, class_cols), schema)
        probabilities = array(
            *(
                try_divide(F.sum(name), sum(map(F.sum, class_cols)))
                for name in class_cols
            )
        )
        return indexed_df.join(
            sums_df.groupBy("_row").agg(probabilities.alias(output_col)), "_row"
        ).drop("_row")


def _serialize_part(part: int, content: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": np.int32([part]), "content": [pickle.dumps(content)]}
    )


def _bin_and_pack_rows(
    levels: Levels, columns: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = PackedRows.of(
            levels.apply(
                SparseRows.from_arrow(batch["features"], width).select(columns)
            )
        )
        yield _serialize_part(0, (data, batch["_row"].to_numpy()))


def _route_rows_to_tasks(
    shared: Broadcast,
    roots: np.ndarray,
    parts: range,
    per_task: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each row to the tasks whose parts it reaches, once per task even if several trees lead there."""
    top_part = shared.value
    for content in (content for batch in batches for content in batch["content"]):
        data, row_ids = pickle.loads(content.as_buffer())
        rows, leaves = top_part.leaves(data, roots)
        for task_id, indices in iter_indices_by_value(
            np.int32(np.maximum(top_part.keys, 0) >> PART_BITS)[leaves] // per_task
        ):
            if task_id * per_task in parts:
                (unique_rows, local_rows), task_leaves = (
                    factorize_keys(rows[indices]),
                    leaves[indices],
                )
                top_sums = group_sums(
                    local_rows, top_part.amounts[:, task_leaves], len(unique_rows)
                )
                is_subtree_root = top_part.keys[task_leaves] >= 0
                pending = (
                    np.int32(local_rows[is_subtree_root]),
                    top_part.keys[task_leaves[is_subtree_root]],
                )
                yield _serialize_part(
                    task_id * per_task,
                    (data.take(unique_rows), row_ids[unique_rows], top_sums, *pending),
                )


def _sum_leaves(arrivals: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
    """Sum the leaf values for each row in a partition. Tree parts must precede the row batches routed to them."""
    parts = []
    for part_id, content, is_row_batch in arrivals:
        if not is_row_batch:
            parts.append(pickle.loads(content))
            continue
        data, row_ids, sums, rows, keys = pickle.loads(content)
        if len(rows):
            (part,) = parts = parts if len(parts) == 1 else [Part.joined(parts)]
            leaves = part.descend(data, rows, np.searchsorted(part.keys, keys))
            sums = sums + group_sums(rows, part.amounts[:, leaves], data.n_rows)
        yield part_id, pickle.dumps((row_ids, *sums))


def _deserialize_batches(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield pa.record_batch(
                [*pickle.loads(content.as_buffer())], ["_row", *names]
            )
