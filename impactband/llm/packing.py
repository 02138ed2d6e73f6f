"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark counts chunks by length, :mod:`impactband.llm.packing_plan` builds one corpus-wide packing plan from those
counts, and Spark assigns each chunk to a slot in the plan based on its rank by length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from impactband.llm.arrays import (
    Lists,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from impactband.llm.columns import unique_column_name, text_or_empty
from impactband.llm.ordering import with_exclusive_prefix_sum
from impactband.llm.packing_plan import PackingPattern, plan_sequences
from impactband.llm.tokenizer import Tokenizer
from impactband.runtime import checkpoint_to_table, create_local_df, scratch_folder

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, n_pieces long, first_sequence long, first_offset long, each long"


def chunk_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. The output columns are ``doc_id``, ``piece``
    (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).
    A null or empty text yields one chunk containing only ``end_id``. Duplicate rows are chunked independently.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        partial(_encode_and_chunk, tokenizer, capacity, end_id), _CHUNK_SCHEMA
    )


def assign_chunks_to_sequences(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows with ``doc_id``, ``piece`` and ``length``.

    Other columns are preserved and go through one shuffle. Range partitioning by length and document avoids skew
    even when most chunks have the same length. Chunks of equal length are assigned in document order.
    """
    spark = chunks_df.sparkSession
    rank_col = unique_column_name(chunks_df, "rank")
    slot_col = unique_column_name(chunks_df, "slot")
    with scratch_folder(spark) as scratch:
        checkpointed_df = checkpoint_to_table(chunks_df, scratch)
        counts = np.zeros(capacity + 1, np.int64)
        valid_length = when(col("length").between(1, capacity), col("length"))
        for length, n_chunks in checkpointed_df.groupBy(valid_length).count().collect():
            if length is None:
                raise ValueError(
                    f"{n_chunks} pieces have no length from 1 to {capacity}"
                )
            counts[length] = n_chunks
        ranked_df = with_exclusive_prefix_sum(
            checkpointed_df, rank_col, ["length", "doc_id", "piece"], lit(1)
        )

    slots_df = _build_slot_table(spark, plan_sequences(counts)).select(
        struct("*").alias(slot_col)
    )
    slot = col(slot_col)
    index_in_slot = col(rank_col) - slot["first_rank"]
    join_condition = (
        (col("length") == slot["length"])
        & (index_in_slot >= 0)
        & (index_in_slot < slot["n_pieces"])
    )
    position_columns = {
        "sequence_id": slot["first_sequence"]
        + call_function("div", index_in_slot, slot["each"]),
        "offset": slot["first_offset"] + index_in_slot % slot["each"] * slot["length"],
    }
    return (
        ranked_df.join(broadcast(slots_df), join_condition)
        .withColumns(position_columns)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode_and_chunk(
    tokenizer: Tokenizer, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids = tokenizer.encoder().ids(batch["text"]).appended(end_id)
        n_chunks = -(-ids.lengths // capacity)
        doc_index = np.repeat(np.arange(batch.num_rows), n_chunks)
        chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        end = (
            ids.lengths[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": Lists(ids.values, lengths_to_offsets(end - start)).to_bytes(),
            }
        )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Return one row per run of equal lengths in a pattern, with the range of chunk ranks assigned to it."""
    runs, first_sequence = [], 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            chunks_per_sequence = len(list(run))
            runs.append(
                (
                    length,
                    chunks_per_sequence * repeats,
                    first_sequence,
                    offset,
                    chunks_per_sequence,
                )
            )
            offset += chunks_per_sequence * length
        first_sequence += repeats
    slots, first_rank = [], 0
    for length, n_chunks, *placement in sorted(runs):
        slots.append((length, first_rank, n_chunks, *placement))
        first_rank += n_chunks
    return create_local_df(spark, slots, _SLOT_SCHEMA)
