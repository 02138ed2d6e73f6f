"""One-hot encoding for a categorical column, with rare values grouped into a single bucket."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
)

from impactband.features.base import (
    Block,
    Encoder,
    TrainingSets,
    sparse_features_struct,
)
from impactband.operators import keyed
from impactband.operators.ranking import with_row_number
from impactband.runtime import cached, checkpoint_to_table, create_local_df

MISSING = "__missing__"
RARE = "__rare__"


@dataclass(frozen=True)
class CategoryBlock(Block):
    """One-hot features for values seen in at least ``min_count`` training papers. Nulls map to ``missing``."""

    column: str
    group: str = "categorical"
    min_count: int = 5
    missing: str = MISSING

    def value(self) -> Column:
        """Return the category as a string, with nulls replaced by ``missing``."""
        return coalesce(col(self.column).cast("string"), lit(self.missing))

    def fit(self, training: TrainingSets) -> dict[int, "Categories"]:
        categories_df = training.rows.select("fold", self.value().alias("category"))
        is_common = col("n") >= self.min_count
        with cached(training.totals(categories_df, "category", n=count("*"))) as counts:
            stats_rows = (
                counts.groupBy("set")
                .agg(struct(count_if(is_common), bool_or(~is_common)))
                .collect()
            )
            stats_by_set = dict.fromkeys(training.sizes, (0, False)) | dict(stats_rows)
            can_broadcast = (
                max(n_common for n_common, _ in stats_by_set.values())
                <= keyed.BROADCAST_ROWS
            )
            assign_indices = (
                _assign_indices_on_driver
                if can_broadcast
                else _assign_indices_distributed
            )
            lookups = assign_indices(
                counts.filter(is_common).drop("n"), list(stats_by_set)
            )
        return {
            set_id: Categories(self, lookups[set_id], *stats)
            for set_id, stats in stats_by_set.items()
        }

    def restore(self, state: Mapping[str, Any], keys: DataFrame) -> "Categories":
        common = keys.filter(col("position") < state["n_common"])
        return Categories(
            self, common.select("category", col("position").alias("slot")), **state
        )


def _assign_indices_on_driver(
    common: DataFrame, sets: list[int]
) -> dict[int, DataFrame]:
    table = common.toArrow().sort_by("category")
    lookups = {}
    for set_id in sets:
        categories = table.filter(pc.field("set") == set_id)["category"]
        indices = np.arange(len(categories), dtype=np.int32)
        lookups[set_id] = common.sparkSession.createDataFrame(
            pa.table({"category": categories, "slot": indices})
        )
    return lookups


def _assign_indices_distributed(
    common: DataFrame, sets: list[int]
) -> dict[int, DataFrame]:
    indexed_df = checkpoint_to_table(
        with_row_number(common, ["set"], ["category"], "slot").withColumn(
            "slot", col("slot").cast("int")
        )
    )
    return {
        set_id: indexed_df.filter(col("set") == set_id).select("category", "slot")
        for set_id in sets
    }


@dataclass(frozen=True)
class Categories(Encoder):
    """One-hot encoder for ``n_common`` categories, indexed in code point order, then an optional rare bucket.

    Values unseen in training map to the rare bucket. If training had no rare values, they encode as all zeros.
    """

    block: CategoryBlock
    slots: DataFrame
    n_common: int
    pooled: bool

    @property
    def width(self) -> int:
        return self.n_common + self.pooled

    def prepare(self, df: DataFrame, source: str) -> DataFrame:
        lookup_df = self.slots.toDF("_category", source)
        keyed_df = df.withColumn("_category", self.block.value())
        joined_df = keyed.join_lookup(
            keyed_df, lookup_df, ["_category"], self.n_common, salt_by=df.columns[:1]
        )
        index = coalesce(source, lit(self.n_common if self.pooled else None))
        return joined_df.select(*df.columns, index.alias(source))

    def entries(self, source: Column, offset: int) -> Column:
        n_entries = source.isNotNull().cast("int")
        return sparse_features_struct(
            array_repeat(source + offset, n_entries), array_repeat(lit(1.0), n_entries)
        )

    def category(self, index: Column) -> Column:
        """Return the label for a row's category index: its own value, or ``RARE`` for the rare bucket."""
        return when(index < self.n_common, self.block.value()).when(
            index == self.n_common, RARE
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        rare_df = create_local_df(
            spark, [(RARE, self.n_common)] * self.pooled, self.slots.schema
        )
        name = concat(lit(f"{self.block.column}_"), "category")
        return self.slots.union(rare_df).select(
            col("slot").alias("position"), name.alias("name"), "category"
        )

    def state(self) -> dict[str, Any]:
        return {"n_common": self.n_common, "pooled": self.pooled}
