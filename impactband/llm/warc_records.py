"""Serialize and parse WARC 1.1 records, each stored as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 2**10


class Record(NamedTuple):
    """A parsed record, with lowercase field names and the byte offset and length of its gzip member."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def format_digest(sha1: bytes) -> str:
    """Format a raw SHA-1 hash as a WARC digest field value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def compute_digest(content: bytes) -> str:
    """Compute the WARC digest field value for ``content``."""
    return format_digest(hashlib.sha1(content).digest())


def record_id(name: str) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_header(first_line: bytes, fields: Mapping[str, object]) -> bytes:
    """Build a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    return _LINE_END.join([first_line, *lines]) + _BLANK_LINE


def split_header(message: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its first line, header fields and body."""
    header, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = header.split(_LINE_END)
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record, adding its content length and block digest. No write timestamp is stored."""
    header = build_header(
        _VERSION,
        {
            **fields,
            "WARC-Block-Digest": compute_digest(block),
            "Content-Length": len(block),
        },
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(header + block + _BLANK_LINE) + compressor.flush()


def read_records(stream: BinaryIO, filename: str) -> Iterator[Record]:
    """Yield an archive's records, raising ``ValueError`` on a truncated member or a length or block digest mismatch."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"{filename} ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        version, fields, body = split_header(b"".join(parts))
        block = body.removesuffix(_BLANK_LINE)
        header_values = (
            version,
            fields.get("content-length"),
            fields.get("warc-block-digest"),
        )
        if header_values != (_VERSION, str(len(block)), compute_digest(block)):
            raise ValueError(
                f"the record at byte {offset} of {filename} does not match its header"
            )
        yield Record(fields, block, offset, length)
        offset += length
