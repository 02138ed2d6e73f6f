"""Test WARC archives for lossless round trips, format compliance and deterministic output."""

import base64
import gzip
import hashlib
import io
import random
import re

import pyarrow.parquet as pq
import pytest

from impactband.llm import files, queries, warc_records
from impactband.llm.queries_sql import WARC_ROUND_TRIP
from impactband.llm.warc import WarcLayout, read_archives, write_archives
from impactband.runtime import create_local_df
from tests.helpers import latest_version_dir
from tests.llm.corpora import in_order, make_edge_case_rows, generate_text, sql_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_LAYOUT = WarcLayout(shard_bytes=40_000, file_bytes=6_000)


def make_synthetic_pages() -> list[tuple]:
    rng = random.Random(6)
    bodies = [
        f"<p>{generate_text(rng, 60)}</p>" if i % 3 else "<p>hot</p>"
        for i in range(150)
    ]
    return [
        (i - 50, f"https://site.example/{i}", body) for i, body in enumerate(bodies)
    ]


def test_duplicate_payloads_use_largest_id_as_response_record(spark, corpus_dir):
    pages = in_order(
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    )
    last_index = {payload: i for i, (_, payload) in enumerate(pages)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_index[payload] == i
            else ("revisit", pages[last_index[payload]][0])
        )
        for i, (page_id, payload) in enumerate(pages)
    ]
    assert in_order(queries.warc_round_trip(spark, corpus_dir).collect()) == in_order(
        expected
    )
    assert in_order(sql_rows(WARC_ROUND_TRIP, corpus_dir)) == in_order(expected)


def test_file_rollover_is_ordered_and_independent_of_partitioning(spark, out_dir):
    pages, contents = make_synthetic_pages(), []
    for n_partitions in (1, 7):
        random.Random(n_partitions).shuffle(pages)
        write_archives(
            create_local_df(spark, pages, PAGES_SCHEMA).repartition(n_partitions),
            out_dir,
            SMALL_FILE_LAYOUT,
        )
        contents.append(
            {
                file.name: file.read_bytes()
                for file in latest_version_dir(out_dir).glob("*.warc.gz")
            }
        )
    assert contents[0] == contents[1]
    assert (
        len({name.split("-")[1] for name in contents[0]}) > 2
        and max(map(len, contents[0].values())) <= 6_000
    )
    assert not list(latest_version_dir(out_dir).glob(".*.open"))

    manifest = pq.read_table(latest_version_dir(out_dir) / files.MANIFEST).to_pylist()
    assert {
        entry["file"]: (entry["n_bytes"], entry["sha256"]) for entry in manifest
    } == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents[0].items()
    }

    records = read_archives(spark, out_dir).orderBy("file", "offset").collect()
    payloads = {record.record_id: record.payload for record in records}
    assert len(payloads) == len(pages)
    actual = [
        (row.page_id, row.url, payloads[row.refers_to_record or row.record_id].decode())
        for row in records
    ]
    assert actual == sorted(pages)
    for record in records:
        member = gzip.decompress(
            contents[0][record.file][record.offset :][: record.length]
        )
        header, block = re.fullmatch(
            rb"WARC/1.1\r\n(.*?\r\n)\r\n(.*)\r\n\r\n", member, re.DOTALL
        ).groups()
        assert b"Content-Length: %d\r\n" % len(block) in header
        assert (
            b"WARC-Block-Digest: sha1:%s\r\n"
            % base64.b32encode(hashlib.sha1(block).digest())
            in header
        )


def test_urls_and_payloads_cannot_inject_headers(spark, out_dir):
    # A synthetic URL and payload that imitate WARC headers.
    forged_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    pages = [
        (1, "https://a.example/é x\r\nPage-ID: 9", forged_header),
        (2, None, "ab"),
        (3, "", "ab"),
        (None, "u", forged_header),
    ]
    write_archives(
        create_local_df(spark, pages, PAGES_SCHEMA),
        out_dir,
        WarcLayout(min_revisit_bytes=3),
    )
    assert in_order(
        read_archives(spark, out_dir)
        .select("page_id", "url", "payload", "refers_to")
        .collect()
    ) == [
        (None, "u", None, 1),
        (
            1,
            "https://a.example/%C3%A9%20x%0D%0APage-ID:%209",
            forged_header.encode(),
            None,
        ),
        (2, "about:blank", b"ab", None),
        (3, "about:blank", b"ab", None),
    ]


def test_rejects_truncated_and_tampered_records():
    member = warc_records.build_gzip_member({"WARC-Type": "resource"}, b"content")
    # Both are deliberately corrupted for the test.
    truncated = member[:-3]
    tampered = gzip.compress(gzip.decompress(member).replace(b"content", b"Content"))
    for content, message in ((truncated, "ends inside"), (tampered, "does not match")):
        with pytest.raises(ValueError, match=message):
            list(warc_records.read_records(io.BytesIO(member + content), "archive"))


def test_failed_write_leaves_no_file_at_target_path(tmp_path):
    target = tmp_path / "file.bin"
    with pytest.raises(RuntimeError), files.committed_file(target.as_uri()) as stream:
        stream.write(b"half")
        raise RuntimeError("lost")
    assert not target.exists()
    for _ in range(2):
        with files.committed_file(target.as_uri()) as stream:
            stream.write(b"whole")
    assert target.read_bytes() == b"whole"
