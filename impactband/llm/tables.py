"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from impactband.runtime import spread
from impactband.sources.tables import resolve_input_path, require_columns, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, including any extra columns, and repartition it if it is too small to use all cores."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(resolve_input_path(spark, path))
    require_columns(df.columns, REQUIRED_COLUMNS[name], path)
    return spread(df, REQUIRED_COLUMNS[name][0])
