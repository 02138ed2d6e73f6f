"""Median imputation and standardisation for an integer column."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from impactband.errors import InvalidData
from impactband.features.base import (
    Block,
    Encoder,
    TrainingSets,
    sparse_features_struct,
)
from impactband.operators import statistics
from impactband.runtime import create_local_df


@dataclass(frozen=True)
class NumberBlock(Block):
    """A numeric feature imputed with the training median. ``log`` then applies ``ln(1 + max(x, 0))`` to reduce skew."""

    column: str
    log: bool = False

    group: ClassVar[str] = "numeric"
    can_be_negative: ClassVar[bool] = True

    def value(self, median: float) -> Column:
        """Return the imputed, optionally log-transformed value before standardisation."""
        imputed = coalesce(col(self.column).cast("double"), lit(median))
        return log1p(greatest(imputed, lit(0.0))) if self.log else imputed

    def fit(self, training: TrainingSets) -> dict[int, "Scaling"]:
        non_null_df = training.rows.select(
            "fold", col(self.column).alias("value")
        ).dropna()
        counts = statistics.with_cumulative_counts(
            training.totals(non_null_df, "value", n=count("*")), ["set"]
        )
        medians = dict(counts.groupBy("set").agg(statistics.median()).collect())
        if len(medians) < len(training.sizes):
            raise InvalidData(f"no training paper has a value for {self.column}")

        def mean_and_stddev(set_id: int) -> Column:
            value = when(col("fold") != set_id, self.value(medians[set_id]))
            return array(
                avg(value),
                when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(1.0),
            )

        stats_row = training.rows.agg(*map(mean_and_stddev, medians)).first()
        return {
            set_id: Scaling(self, medians[set_id], *stats)
            for set_id, stats in zip(medians, stats_row)
        }

    def restore(self, state: Mapping[str, Any], keys: DataFrame) -> "Scaling":
        return Scaling(self, **state)


@dataclass(frozen=True)
class Scaling(Encoder):
    """Scaler holding the training median, mean and population standard deviation (1 for a constant column)."""

    block: NumberBlock
    median: float
    mean: float
    deviation: float

    width: ClassVar[int] = 1

    def standardised(self) -> Column:
        """Return the z-score based on the training mean and standard deviation."""
        return (self.block.value(self.median) - self.mean) / self.deviation

    def prepare(self, df: DataFrame, source: str) -> DataFrame:
        return df.withColumn(source, self.standardised())

    def entries(self, source: Column, offset: int) -> Column:
        return sparse_features_struct(array(lit(offset)), array(source))

    def keys(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, [(0, self.block.column)], "position int, name string"
        )

    def state(self) -> dict[str, Any]:
        return {"median": self.median, "mean": self.mean, "deviation": self.deviation}
