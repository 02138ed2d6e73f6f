"""Read and write a corpus as compact token id files, sorted by ascending ``doc_id``.

Token ids are mapped to their corpus frequency rank, so the 256 most frequent take one byte each, and the ranks are
encoded with :mod:`impactband.llm.varbyte`. An output folder contains:

- ``format.json``: the tokenizer name, the end-of-document id, and ``ids_by_rank``, the rank-to-id lookup table;
- ``tokens-NNNNNNN.bin``: contiguous ranges of documents, stored as independently decodable blocks;
- a manifest with each file's document, token and byte counts.

Blocks are little-endian. The header has four 32-bit fields: document count, token count, data size in bytes, and the
CRC-32 of the body. The body has one index entry per document (id, non-null flag, token count), followed by the
control bytes and the data bytes.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from impactband.llm import files, varbyte
from impactband.llm.arrays import Lists, lengths_to_offsets, split_batches
from impactband.llm.columns import text_or_empty
from impactband.llm.tokenizer import Tokenizer
from impactband.runtime import checkpoint_to_table, scratch_folder, ship_package
from impactband.sources import storage

BLOCK_BYTES = 2 * 2**20

_HEADER = struct.Struct("<IIII")
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_FORMAT_FILE = "format.json"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: Tokenizer, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and publish the token ids as a new output version at ``path``.

    Texts are encoded once into a scratch table, which is used to count token frequencies and then range-partitioned
    and sorted into files. A null or empty text encodes to just ``end_id``. Null ``doc_id`` values sort first, and
    ties are broken by a hash of the tokens.
    """
    spark = docs.sparkSession
    id_type = "<u2" if max(tokenizer.n_ids, end_id + 1) <= 2**16 else "<u4"
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    encoded_df = texts_df.mapInArrow(
        partial(_encode, tokenizer, end_id, id_type), "doc_id long, ids binary"
    )

    with scratch_folder(spark) as scratch, storage.new_version(spark, path) as version:
        checkpoint_df = checkpoint_to_table(
            encoded_df.withColumn("tie", xxhash64("ids")), scratch
        )
        partial_counts_df = checkpoint_df.select("ids").mapInArrow(
            partial(_count_ids, id_type), "id long, n long"
        )
        frequencies = (
            partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
        )
        ids_by_rank = frequencies.sort_by([("n", "descending"), ("id", "ascending")])[
            "id"
        ].to_numpy()

        sorted_df = checkpoint_df.repartitionByRange(
            "doc_id", "tie"
        ).sortWithinPartitions("doc_id", "tie")
        writer = partial(
            _write_range, storage.full_uri(spark, version.folder), ids_by_rank, id_type
        )
        entries = sorted_df.drop("tie").mapInArrow(
            writer, "file string, n_documents long, n_tokens long, n_bytes long"
        )
        files.write_manifest(entries, version.folder)
        metadata = {
            "tokenizer": tokenizer.name,
            "end_id": end_id,
            "ids_by_rank": ids_by_rank.tolist(),
        }
        storage.write_json(spark, f"{version.folder}/{_FORMAT_FILE}", metadata)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt or truncated file fails the job.
    """
    ship_package(spark)
    manifest, folder = files.read_manifest(spark, path, "token file")
    ids_by_rank = np.array(
        storage.read_json(spark, f"{folder}/{_FORMAT_FILE}")["ids_by_rank"], "<u4"
    )
    # An unpartitioned window is safe here because there is only one row per file.
    file_offsets_df = manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )
    reader = partial(_read_files, storage.full_uri(spark, folder), ids_by_rank)
    return files.repartition_by_file(file_offsets_df).mapInArrow(
        reader, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode(
    tokenizer: Tokenizer, end_id: int, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        values, offsets = tokenizer.encoder().ids(batch["text"]).appended(end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": Lists(values.astype(id_type), offsets).to_bytes(),
            }
        )


def _count_ids(
    id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        counts = np.bincount(Lists.from_bytes(batch["ids"], id_type).values)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _write_range(
    folder: str,
    ids_by_rank: np.ndarray,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = split_batches(batches, "ids", BLOCK_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    ranks_by_id = np.zeros(ids_by_rank.max() + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    entry = {
        "file": f"tokens-{TaskContext.get().partitionId():07d}.bin",
        "n_documents": 0,
        "n_tokens": 0,
        "n_bytes": 0,
    }
    with files.committed_file(f"{folder}/{entry['file']}") as stream:
        for block in chain([first_block], blocks):
            ids = Lists.from_bytes(block["ids"], id_type)
            entry["n_bytes"] += stream.write(
                _pack_block(
                    block["doc_id"], Lists(ranks_by_id[ids.values], ids.offsets)
                )
            )
            entry["n_documents"] += block.num_rows
            entry["n_tokens"] += len(ids.values)
    yield pa.RecordBatch.from_pylist([entry])


def _pack_block(doc_ids: pa.Array, ranks: Lists) -> bytes:
    index = np.empty(len(doc_ids), _INDEX_DTYPE)
    index["doc_id"], index["has_id"], index["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        ranks.lengths,
    )
    control, data = varbyte.encode(ranks.values)
    body = b"".join(part.tobytes() for part in (index, control, data))
    return (
        _HEADER.pack(len(index), len(ranks.values), len(data), zlib.crc32(body)) + body
    )


def _unpack_blocks(uri: str, n_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document index and decoded token ranks for each block in a file."""
    with files.open_file(uri) as stream:
        while n_bytes > 0:
            if len(header := stream.read(_HEADER.size)) < _HEADER.size:
                raise ValueError(f"{uri} is shorter than its manifest says")
            n_documents, n_tokens, n_data_bytes, checksum = _HEADER.unpack(header)
            section_ends = np.cumsum(
                [n_documents * _INDEX_DTYPE.itemsize, -(-n_tokens // 4), n_data_bytes]
            )
            body = stream.read(min(int(section_ends[-1]), n_bytes))
            if len(body) < section_ends[-1] or zlib.crc32(body) != checksum:
                raise ValueError(f"{uri} has a damaged block")
            index, control, data = np.split(
                np.frombuffer(body, np.uint8), section_ends[:2]
            )
            yield index.view(_INDEX_DTYPE), varbyte.decode(control, data, n_tokens)
            n_bytes -= len(header) + len(body)


def _read_files(
    folder: str, ids_by_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        for index, ranks in _unpack_blocks(
            f"{folder}/{entry['file']}", entry["n_bytes"]
        ):
            ids = Lists(ids_by_rank[ranks], lengths_to_offsets(index["n_tokens"]))
            doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_bytes(),
                }
            )
            start += len(ranks)
