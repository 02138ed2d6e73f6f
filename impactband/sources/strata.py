"""Output storage for a stratified pull, tracking completed strata so an interrupted pull can resume."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from impactband import schemas
from impactband.functions.text import last_segment
from impactband.runtime import create_local_df
from impactband.sources import storage

_ROW_SCHEMA = (
    StructType(list(schemas.PAPERS))
    .add("subfield_id", "string")
    .add("written_by", "integer")
)


def stratum_partition_column(year_col: str = "year") -> Column:
    """Build the ``stratum`` partition column, which produces directories such as ``stratum=2019_1702``."""
    return concat_ws("_", year_col, last_segment(col("subfield_id"))).alias("stratum")


@dataclass(frozen=True)
class StratumStore:
    """Stores one version per pull run, containing papers partitioned by stratum and a manifest of those strata.

    A stratum is complete once it appears in a published manifest, even if it has no rows. Output from
    a crashed run is never published, so it is neither read nor treated as complete.
    """

    spark: SparkSession
    path: str

    def _parts(self, subdir: str) -> list[str]:
        return [
            f"{version.folder}/{subdir}"
            for version in storage.iter_published_versions(self.spark, self.path)
        ]

    def finished(self, schema: StructType) -> DataFrame:
        """Return the completed strata, reading only the columns in ``schema``."""
        paths = self._parts("strata")
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def pending(self, strata_df: DataFrame) -> DataFrame:
        """Return the strata in ``strata_df`` that are not yet complete."""
        return strata_df.join(
            self.finished(strata_df.schema), strata_df.columns, "left_anti"
        )

    def add(self, strata_df: DataFrame, papers_df: DataFrame) -> None:
        """Write the papers for the given strata in one pass and mark the strata as complete."""
        with storage.new_version(self.spark, self.path) as version:
            df = papers_df.withColumn("written_by", lit(version.number)).select(
                *_ROW_SCHEMA.names, stratum_partition_column()
            )
            storage.write_parquet(df, f"{version.folder}/rows", ["stratum"])
            storage.write_parquet(strata_df, f"{version.folder}/strata")

    def rows(self) -> DataFrame:
        """Return the papers of all completed strata, with ``subfield_id`` and the run number in ``written_by``."""
        paths = self._parts("rows")
        if not paths:
            return create_local_df(self.spark, [], _ROW_SCHEMA)
        return self.spark.read.schema(_ROW_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
