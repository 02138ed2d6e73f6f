"""Helpers for running operators as pipeline stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from impactband.llm.arrays import BATCH_BYTES

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already configures a limit.

    With Spark's much larger default, executors retain large off-heap buffers between stages.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        # Leave headroom: Spark closes a batch only after adding the row that exceeds the limit.
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES * 7 // 8)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator``, keeping only the columns of ``docs`` and recomputing ``n_chars`` if present.

    Pass-through columns are temporarily aliased so the operator's output columns cannot overwrite them.
    """
    aliases = [
        name if name in _OPERATOR_INPUT_COLUMNS else f"_passed{i}"
        for i, name in enumerate(docs.columns)
    ]
    result = operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result
