"""Count document tokens in one narrow transformation, with no shuffle and only counts returned to the JVM."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from impactband.llm.arrays import BATCH_BYTES, Lists, slice_by_bytes
from impactband.llm.columns import nondeterministic_arrow_udf, text_or_empty
from impactband.llm.tokenizer import Tokenizer


def token_count(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the token count of the full text, matching the tokenizer library's count, or 0 for null."""

    @nondeterministic_arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.encoder()
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_bytes(Lists.from_bytes(texts).lengths, BATCH_BYTES):
            counts[batch_slice] = encoder.lengths(texts[batch_slice])
        return pa.array(counts)

    return count_tokens(coalesce(text, lit("")))


def with_token_counts(
    docs: DataFrame, tokenizer: Tokenizer, max_tokens: int
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > max_tokens``) columns.

    Null and empty texts have zero bytes and zero tokens. Other columns are preserved.
    """
    sizes = {
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "n_tokens": token_count(col("text"), tokenizer),
    }
    return docs.withColumns(sizes).withColumn(
        "over_limit", col("n_tokens") > max_tokens
    )
