"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A decoded WARC record. `fields` has lowercase keys; `payload` is the content block without any HTTP header."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in uppercase Base32, the convention for web archives."""
    return b32encode(sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a gzipped record, omitting `fields` that are None and adding the digest and length of `block`."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}"
        for name, value in all_fields.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1{header}".encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP
    )


def decode_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive, raising ValueError at the first truncated or corrupt record."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        bytes_read = 0
        try:
            while not decompressor.eof:
                if not buffer:
                    raise ValueError("the archive is cut off")
                chunks.append(decompressor.decompress(buffer))
                bytes_read += len(buffer) - len(decompressor.unused_data)
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
            record = Record(offset, bytes_read, *_parse_record(b"".join(chunks)))
        except (ValueError, zlib.error) as error:
            raise ValueError(f"Bad WARC record at byte {offset}: {error}") from error
        yield record
        offset += bytes_read


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = rest.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise ValueError("it is not one record of the stated length")
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block
