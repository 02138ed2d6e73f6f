"""Partition a corpus into size-balanced shards, clustered by metadata columns using a k-d tree.

Nodes are split at the exact byte-weighted median of their widest dimension until each holds one shard's worth of bytes.
Each tree level takes one distributed sort of narrow rows. The text is shuffled only once, to write the shard files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    nanvl,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from impactband.llm.columns import content_key, unique_column_name, text_or_empty
from impactband.llm.joins import join_lookup
from impactband.llm.ordering import with_exclusive_prefix_sum
from impactband.runtime import checkpoint_to_table, create_local_df, scratch_folder
from impactband.sources import storage

TARGET_BYTES = 2**30
FILE_BYTES = 256 * 2**20

_SPLIT_SCHEMA = "node int, dimension int, last_left struct<at double, copies binary, member long>, right int"
_TREE_FILE = "_tree.json"


class KdSplit(NamedTuple):
    """A split of the node whose first shard is ``node``.

    Rows up to and including ``last_left`` along ``dimension`` stay in ``node``; the rest go to node ``right``.
    """

    node: int
    dimension: int
    last_left: dict
    right: int


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as splits per level. With only ``n_shards - 1`` splits, each level can be broadcast."""

    levels: list[list[KdSplit]]

    def route(self, df: DataFrame, point_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the first shard of the node that contains each row's ``point_col``."""
        split_col = unique_column_name(df, "cut")
        df = df.withColumn(output_col, lit(0))
        for level in self.levels:
            splits = create_local_df(df.sparkSession, level, _SPLIT_SCHEMA).select(
                struct("*").alias(split_col)
            )
            in_right_child = _point_sort_key(
                col(point_col), col(f"{split_col}.dimension")
            ) > col(f"{split_col}.last_left")
            df = df.join(
                broadcast(splits), col(output_col) == col(f"{split_col}.node"), "left"
            )
            df = df.withColumn(
                output_col,
                when(in_right_child, col(f"{split_col}.right")).otherwise(
                    col(output_col)
                ),
            ).drop(split_col)
        return df


def document_size() -> Column:
    """Return the document size in bytes: the UTF-8 length of its text plus one separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    tolerance: float = 0.02,
) -> None:
    """Publish ``docs`` as Parquet under ``path``, in ``n_shards`` shards or, if unset, about ``target_bytes`` each.

    Numeric ``dimensions`` keep their order, with null and NaN treated as 0; other types are hashed. Dimension ranges
    are normalised by their corpus-wide ranges. Duplicate texts map to one point, at their minimum coordinates, and
    share a shard unless their total size exceeds ``tolerance`` of a shard, in which case they may be split by id.
    Identical rows always share a shard. With fewer points than shards, some shards are empty. All columns are
    written, except any named ``shard`` or ``slot``.
    """
    if not dimensions or (n_shards is not None and n_shards < 1):
        raise ValueError("sharding needs at least one dimension and at least one shard")
    spark = docs.sparkSession
    coordinates = array(*(_coordinate(docs, name) for name in dimensions))
    with scratch_folder(spark) as scratch, storage.new_version(spark, path) as version:
        doc_metadata = docs.select(
            content_key().alias("key"),
            "doc_id",
            coordinates.alias("own"),
            document_size().alias("size"),
        )
        doc_metadata = checkpoint_to_table(doc_metadata, scratch)
        total_bytes = doc_metadata.agg(F.sum("size")).first()[0] or 0
        n_shards = n_shards or max(1, -(-total_bytes // target_bytes))

        group_stats = struct(
            F.min("own").alias("at"),
            (F.sum("size") > tolerance * total_bytes / n_shards).alias("heavy"),
        )
        duplicate_groups = (
            doc_metadata.groupBy("key")
            .agg(group_stats.alias("value"), count("*").alias("n"))
            .filter("n > 1")
        )
        duplicate_groups = checkpoint_to_table(duplicate_groups, scratch)
        points = _with_point(
            doc_metadata, "point", col("key"), col("own"), duplicate_groups
        )
        points = checkpoint_to_table(
            points.groupBy("point").agg(F.sum("size").alias("size")), scratch
        )
        tree = _build_kd_tree(points, len(dimensions), n_shards, total_bytes)

        point_col = unique_column_name(docs, "point")
        routed = tree.route(
            _with_point(docs, point_col, content_key(), coordinates, duplicate_groups),
            point_col,
            "shard",
        )
        ordered = _partition_into_files(
            routed, col(point_col)["copies"], n_shards, total_bytes
        ).drop(point_col, "slot")
        ordered.write.partitionBy("shard").parquet(version.folder, compression="zstd")
        splits = [
            {
                "node": split.node,
                "right": split.right,
                "dimension": dimensions[split.dimension],
                "at": split.last_left["at"],
            }
            for level in tree.levels
            for split in level
        ]
        manifest = {
            "n_shards": n_shards,
            "cuts": splits,
            "schema": ordered.schema.jsonValue(),
        }
        storage.write_json(spark, f"{version.folder}/{_TREE_FILE}", manifest)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read documents with their ``shard`` and ``slot``, a 0-based position in the shard's fixed pseudorandom order."""
    version_dir = storage.get_current_version_dir(spark, path, "shard")
    schema = StructType.fromJson(
        storage.read_json(spark, f"{version_dir}/{_TREE_FILE}")["schema"]
    )
    stored = spark.read.schema(schema).parquet(version_dir)
    file_col = unique_column_name(stored, "file")
    offset_col = unique_column_name(stored, "start")
    file_metadata = stored.metadataColumn("_metadata")
    df = stored.withColumns(
        {file_col: file_metadata["file_name"], "slot": file_metadata["row_index"]}
    )

    # The window runs over one row per file. Within a shard, file names sort in hash range order.
    file_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(file_col)
    ) - col("count")
    join_key = concat_ws("/", "shard", file_col)
    file_offsets = checkpoint_to_table(
        df.groupBy("shard", file_col)
        .count()
        .select(join_key.alias("key"), file_offset.alias("value"))
    )
    with_offsets = join_lookup(
        df, offset_col, join_key, file_offsets, col("slot"), value_bytes=length("key")
    )
    return with_offsets.withColumn("slot", col(offset_col) + col("slot")).drop(
        file_col, offset_col
    )


def _partition_into_files(
    routed: DataFrame, content_hash: Column, n_shards: int, total_bytes: int
) -> DataFrame:
    """Partition each shard into equal hash ranges, sorted by hash. This balances the files without sampling."""
    n_tasks = max(
        total_bytes // FILE_BYTES,
        int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    files_per_shard = -(-n_tasks // n_shards)
    sort_hash = shiftrightunsigned(xxhash64("doc_id", content_hash), 32)
    partition_id = col("shard") * files_per_shard + shiftright(
        sort_hash * files_per_shard, 32
    ).cast("int")
    return routed.repartitionById(
        n_shards * files_per_shard, partition_id
    ).sortWithinPartitions("shard", sort_hash, "doc_id", content_hash)


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    if isinstance(docs.schema[col_name].dataType, NumericType):
        value = nanvl(coalesce(col(col_name).cast("double"), lit(0.0)), lit(0.0))
        return greatest(lit(-1e300), least(value, lit(1e300)))
    return xxhash64(col_name).cast("double")


def _with_point(
    df: DataFrame,
    output_col: str,
    content_hash: Column,
    coordinates: Column,
    duplicate_groups: DataFrame,
) -> DataFrame:
    """Add each row's k-d tree point: its coordinates plus tiebreakers for rows with equal coordinates."""
    group_col = unique_column_name(df, "group")
    tiebreaker = when(col(group_col)["heavy"], xxhash64("doc_id")).otherwise(0)
    point = struct(
        coalesce(col(group_col)["at"], coordinates).alias("at"),
        content_hash.alias("copies"),
        tiebreaker.alias("member"),
    )
    with_group = join_lookup(
        df,
        group_col,
        content_hash,
        duplicate_groups,
        col("doc_id"),
        value_bytes=8 * F.size("value.at"),
    )
    return with_group.withColumn(output_col, point).drop(group_col)


def _point_sort_key(point: Column, dimension: Column) -> Column:
    coordinate = get(point["at"], dimension)
    return struct(
        coordinate.alias("at"),
        point["copies"].alias("copies"),
        point["member"].alias("member"),
    )


def _build_kd_tree(
    points: DataFrame, n_dimensions: int, n_shards: int, total_bytes: int
) -> KdTree:
    """Build the tree level by level. Splits target corpus-wide byte offsets, so errors do not accumulate."""
    spark = points.sparkSession
    ranges = array(
        *(
            F.max(coordinate) - F.min(coordinate)
            for coordinate in (col("point.at")[i] for i in range(n_dimensions))
        )
    )
    tree, end_shards, global_ranges = KdTree([]), {0: n_shards}, None
    while total_bytes and any(end - node > 1 for node, end in end_shards.items()):
        routed = tree.route(points, "point", "node")
        splits, preceding_leaf_bytes = [], 0
        for node, size, node_ranges in sorted(
            routed.groupBy("node").agg(F.sum("size"), ranges).collect()
        ):
            global_ranges = global_ranges or node_ranges
            if (right := (node + end_shards.get(node, node)) // 2) > node:
                relative_ranges = [
                    node_range / global_range if global_range else 0.0
                    for node_range, global_range in zip(node_ranges, global_ranges)
                ]
                splits.append(
                    (
                        node,
                        relative_ranges.index(max(relative_ranges)),
                        right,
                        total_bytes * right / n_shards - preceding_leaf_bytes,
                    )
                )
            else:
                preceding_leaf_bytes += size
        splits = create_local_df(
            spark, splits, "node int, dimension int, right int, goal double"
        )
        level = _find_weighted_median_splits(routed.join(broadcast(splits), "node"))
        end_shards = {split.right: end_shards[split.node] for split in level} | {
            split.node: split.right for split in level
        }
        tree = KdTree([*tree.levels, level])
    return tree


def _find_weighted_median_splits(points: DataFrame) -> list[KdSplit]:
    """Split each node after the point where cumulative bytes, including earlier nodes, are closest to its ``goal``."""
    sort_key = _point_sort_key(col("point"), col("dimension")).alias("position")
    keyed_points = points.select(
        "node", "dimension", "right", "goal", "size", sort_key
    ).select("*", "position.*")
    with scratch_folder(points.sparkSession) as scratch:
        sort_cols = ["node", "at", "copies", "member"]
        prefix_sums = with_exclusive_prefix_sum(
            keyed_points.drop("position"), "before", sort_cols, col("size"), scratch
        )
        split_error = struct(F.abs(col("before") + col("size") - col("goal")), "before")
        best_splits = prefix_sums.groupBy("node", "dimension", "right").agg(
            min_by(struct(*sort_cols[1:]), split_error).alias("last")
        )
        return [
            KdSplit(row.node, row.dimension, row.last.asDict(), row.right)
            for row in sorted(best_splits.collect())
        ]
