"""Read and write web pages as byte-for-byte reproducible WARC archives.

Records are sorted by page id and sharded by exact cumulative size rather than sampled range boundaries. One task
writes each shard, rolling over to a new file whenever the next record would exceed the compressed size limit. The
output is therefore independent of row order, partitioning, retries and wall-clock time. Files are renamed into place
once complete, and an output is committed when its manifest is published.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from impactband.llm import files, warc_records
from impactband.llm.arrays import BATCH_BYTES, split_batches
from impactband.llm.columns import text_or_empty
from impactband.llm.joins import join_lookup
from impactband.llm.ordering import with_exclusive_prefix_sum
from impactband.runtime import checkpoint_to_table, scratch_folder, ship_package
from impactband.sources import storage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HEADER_BYTES = 512

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string"
_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, refers_to_record string, refers_to long,
    payload binary, payload_bytes long, payload_digest string, file string, offset long, length long"""


@dataclass(frozen=True)
class WarcLayout:
    """Sharding, file size and timestamp settings for WARC archives.

    Shards hold about ``shard_bytes`` uncompressed; if that would give fewer than ``min_shards``, the shard size is
    reduced, to a minimum of 1 MiB. Files hold at most ``file_bytes`` compressed, unless a single record is larger.
    Payloads below ``min_revisit_bytes`` are never deduplicated. Pages have no capture time, so all records use ``date``.
    """

    shard_bytes: int = 4 * 2**30
    min_shards: int = 32
    file_bytes: int = 10**9
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame, path: str, layout: WarcLayout = WarcLayout()
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row and publish a new output version at ``path``.

    Identical payloads are deduplicated: the page with the largest id becomes a response record and the others become
    revisit records referring to it. Among exact duplicate rows, only one is the response. Null html becomes an empty
    payload, a null id is omitted from the header and sorts first, a null or empty URL becomes ``about:blank``, and
    invalid URI characters are percent-encoded.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    df = df.withColumns(
        {"sha1": unhex(sha1("payload")), "n_bytes": length("payload").cast("long")}
    )
    df = df.withColumn("place", _page_sort_key())

    with scratch_folder(spark) as scratch, storage.new_version(spark, path) as version:
        metadata_df = checkpoint_to_table(df.drop("payload"), scratch)
        by_digest = metadata_df.filter(
            col("n_bytes") >= layout.min_revisit_bytes
        ).groupBy(col("sha1").alias("key"))
        originals_df = by_digest.agg(
            F.max(struct("place", "page_id", "url")).alias("value"),
            count("*").alias("n"),
        )
        originals_df = checkpoint_to_table(originals_df.filter("n > 1"), scratch)

        value_bytes = octet_length(concat_ws("", "value.place", "value.url"))
        records_df = join_lookup(
            df,
            "original",
            col("sha1"),
            originals_df,
            col("place"),
            value_bytes=value_bytes,
        )
        boundaries = _compute_shard_boundaries(metadata_df, layout, scratch)
        deduped_payload = when(
            col("original.place") != col("place"), lit(b"")
        ).otherwise(col("payload"))
        records_df = records_df.withColumns(
            {
                "payload": deduped_payload,
                "shard": _assign_shard(boundaries, col("place")),
            }
        )
        sorted_df = records_df.repartitionById(
            len(boundaries) + 1, "shard"
        ).sortWithinPartitions("place")
        writer = partial(_write_shards, storage.full_uri(spark, version.folder), layout)
        files.write_manifest(
            sorted_df.mapInArrow(writer, _MANIFEST_SCHEMA), version.folder
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per page record in the manifest's files, validating lengths, digests and record counts.

    Revisit records have a null ``payload`` but report the length and unprefixed digest of the referenced payload.
    """
    ship_package(spark)
    manifest, folder = files.read_manifest(spark, path, "archive")
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    reader = partial(
        _read_files, storage.full_uri(spark, folder), to_arrow_schema(schema)
    )
    return files.repartition_by_file(manifest).mapInArrow(reader, schema)


def _page_sort_key() -> Column:
    """Return a hex sort key that preserves page id order and is equal only for exact duplicate rows."""
    unsigned_id = lpad(F.hex(col("page_id").bitwiseXOR(lit(-(2**63)))), 16, "0")
    return concat(
        coalesce(unsigned_id, lit("-" * 16)), md5(to_json(struct("url", "sha1")))
    )


def _compute_shard_boundaries(
    metadata_df: DataFrame, layout: WarcLayout, scratch: storage.ScratchDir
) -> np.ndarray:
    """Return the sort keys that start a new shard, where the cumulative size crosses a multiple of the shard size."""
    size = col("n_bytes") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(size)).first()[0] or 0
    shard_bytes = min(
        layout.shard_bytes, max(2**20, total_bytes // layout.min_shards + 1)
    )
    offsets_df = with_exclusive_prefix_sum(
        metadata_df.select("place", "n_bytes"), "before", ["place"], size, scratch
    )
    boundaries_df = offsets_df.filter(col("before") % shard_bytes + size > shard_bytes)
    return np.unique(
        np.array([row.place for row in boundaries_df.select("place").collect()], "S")
    )


def _assign_shard(boundaries: np.ndarray, sort_key: Column) -> Column:
    @arrow_udf("int")
    def find_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, np.array(sort_keys.to_pylist(), "S"), side="right"
            ),
            pa.int32(),
        )

    return find_shard(sort_key)


def _build_page_members(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Yield a gzip member for each row, given rows ordered by sort key. A sequence number distinguishes duplicates."""
    for sort_key, duplicates in groupby(rows, itemgetter("place")):
        for duplicate_index, row in enumerate(duplicates):
            original = row["original"]
            is_revisit = original is not None and (original["place"], 0) != (
                sort_key,
                duplicate_index,
            )
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": warc_records.record_id(
                    f"{sort_key}/{duplicate_index}"
                ),
                "WARC-Date": date,
                "WARC-Target-URI": _target_uri(row["url"]),
                "WARC-Payload-Digest": warc_records.format_digest(row["sha1"]),
                "Page-ID": row["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            if is_revisit:
                fields |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": warc_records.record_id(f"{original['place']}/0"),
                    "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
                    "WARC-Refers-To-Date": date,
                    "Refers-To-Page-ID": original["page_id"],
                }
            http_headers = {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": row["n_bytes"],
            }
            block = warc_records.build_header(b"HTTP/1.1 200 OK", http_headers) + (
                b"" if is_revisit else row["payload"]
            )
            yield warc_records.build_gzip_member(fields, block)


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _build_warcinfo_member(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_records.record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.build_gzip_member(
        fields, b"software: impactband\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_shards(
    folder: str, layout: WarcLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        members = _build_page_members(shard_rows, layout.date)
        member, file_index = next(members), 0
        while member is not None:
            filename = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
            warcinfo = _build_warcinfo_member(filename, layout.date)
            checksum, n_records = hashlib.sha256(warcinfo), 0
            with files.committed_file(f"{folder}/{filename}") as stream:
                n_bytes = stream.write(warcinfo)
                while member is not None and (
                    not n_records or n_bytes + len(member) <= layout.file_bytes
                ):
                    checksum.update(member)
                    n_bytes += stream.write(member)
                    n_records += 1
                    member = next(members, None)
            entry = {
                "file": filename,
                "n_records": n_records,
                "n_bytes": n_bytes,
                "sha256": checksum.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([entry])
            file_index += 1


def _record_to_page_row(record: warc_records.Record, filename: str) -> dict:
    fields = record.fields
    _, http_headers, payload = warc_records.split_header(record.block)
    is_response = fields["warc-type"] == "response"
    if (
        is_response
        and warc_records.compute_digest(payload) != fields["warc-payload-digest"]
    ):
        raise ValueError(
            f"the payload at byte {record.offset} of {filename} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[key]) if key in fields else None
        for key in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": refers_to,
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "file": filename,
        "offset": record.offset,
        "length": record.length,
    }


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        filename = entry["file"]
        rows = []
        buffered_bytes = 0
        n_records = 0
        with files.open_file(f"{folder}/{filename}") as stream:
            for record in warc_records.read_records(stream, filename):
                if record.fields["warc-type"] != "warcinfo":
                    rows.append(_record_to_page_row(record, filename))
                    buffered_bytes += len(record.block) + _HEADER_BYTES
                    n_records += 1
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{filename} has {n_records} records, but its manifest says {entry['n_records']}"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)
