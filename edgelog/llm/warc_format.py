"""Serialise and parse Zstandard-compressed WARC files (ISO 28500, ``.warc.zst`` convention).

A file may begin with a skippable frame containing an optionally compressed dictionary. Each record
is then stored in its own frame, so a corrupt record does not affect the others.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DOUBLE_CRLF = b"\r\n\r\n"
_MAX_FRAME_HEADER_BYTES = 18
_SEARCH_BYTES = 2**16
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


class WarcFormatError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed record with lowercase header names, or the ``error`` encountered at its offset."""

    offset: int
    headers: dict[str, str] | None = None
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting headers set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield records from a seekable stream, holding one in memory at a time.

    If a frame cannot be decompressed, yield an error and resume at the next frame's magic number.
    """
    file_size, offset = stream.seek(0, 2), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < file_size:
        stream.seek(offset)
        try:
            magic, length = struct.unpack("<II", _read_exact(stream, 8))
            if magic not in SKIPPABLE_FRAME_MAGICS:
                stream.seek(offset)
                yield _try_parse_record(
                    offset, _decompress_frame(stream, decompressor, max_record_bytes)
                )
            elif offset + 8 + length > file_size:
                raise WarcFormatError("cut off")
            else:
                if magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = _load_dictionary(stream, length, max_record_bytes)
                stream.seek(offset + 8 + length)
            offset = stream.tell()
        except (WarcFormatError, zstandard.ZstdError) as exc:
            yield Record(offset, error=f"frame: {exc}")
            offset = _find_next_frame(stream, offset + 1, file_size)


def parse_record(data: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse WARC headers, HTTP headers and payload, validating syntax, length and digests."""
    head, separator, body = data.partition(_DOUBLE_CRLF)
    version, *lines = _LINE_FOLD_PATTERN.sub(" ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcFormatError("unknown version")
    fields = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not separator or not all(fields):
        raise WarcFormatError("bad header line")
    headers: dict[str, str] = {}
    for field in fields:
        name = field[1].lower()
        value = field[2].strip(" \t")
        if name in headers and name in REQUIRED_FIELDS:
            raise WarcFormatError(f"repeated {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    kind = headers.get("warc-type")
    is_required = {
        "warc-target-uri": kind in TYPES_WITH_TARGET,
        "warc-profile": kind == "revisit",
    }
    for name in (*REQUIRED_FIELDS, *filter(is_required.get, is_required)):
        if not headers.get(name):
            raise WarcFormatError(f"missing {name}")
    for name, pattern in (
        ("warc-date", _DATE_PATTERN),
        ("content-length", _LENGTH_PATTERN),
    ):
        if not pattern.fullmatch(headers[name]):
            raise WarcFormatError(f"bad {name}")
    if body[int(headers["content-length"]) :] != _DOUBLE_CRLF:
        raise WarcFormatError("content-length does not match the block")

    http_headers = None
    payload = body[: -len(_DOUBLE_CRLF)]
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(_DOUBLE_CRLF)
        http_headers = http_head.decode("latin-1")
    if kind != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _try_parse_record(offset: int, data: bytes) -> Record:
    try:
        return Record(offset, *parse_record(data))
    except WarcFormatError as exc:
        return Record(offset, error=f"record: {exc}")


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = (
        headers.get(name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise WarcFormatError(f"wrong {name}")


def _load_dictionary(
    stream: BinaryIO, length: int, limit: int
) -> zstandard.ZstdDecompressor:
    if length > limit:
        raise WarcFormatError(f"larger than {limit} bytes")
    content = _read_exact(stream, length)
    if content.startswith(FRAME_MAGIC):
        stream.seek(-length, 1)
        content = _decompress_frame(stream, zstandard.ZstdDecompressor(), limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    """Decompress one frame block by block, so an incorrect declared size cannot exhaust memory."""
    start = stream.tell()
    prefix = stream.read(_MAX_FRAME_HEADER_BYTES)
    if not prefix.startswith(FRAME_MAGIC):
        raise WarcFormatError("no magic number")
    checksum_bytes = 4 * zstandard.get_frame_parameters(prefix).has_checksum
    stream.seek(start)
    decoder = decompressor.decompressobj()
    content = bytearray()
    is_last_block = False
    decoder.decompress(_read_exact(stream, zstandard.frame_header_size(prefix)))
    while not is_last_block:
        block_header = _read_exact(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last_block = bits & 1
        is_rle_block = bits >> 1 & 3 == 1
        bytes_to_read = (
            1 if is_rle_block else bits >> 3
        ) + is_last_block * checksum_bytes
        content += decoder.decompress(block_header + _read_exact(stream, bytes_to_read))
        if len(content) > limit:
            raise WarcFormatError(f"larger than {limit} bytes")
    return bytes(content)


def _read_exact(stream: BinaryIO, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    if len(data) < n_bytes:
        raise WarcFormatError("cut off")
    return data


def _find_next_frame(stream: BinaryIO, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _SEARCH_BYTES):
        stream.seek(start)
        magic_pos = stream.read(_SEARCH_BYTES + len(FRAME_MAGIC) - 1).find(FRAME_MAGIC)
        if magic_pos >= 0:
            return start + magic_pos
    return file_size
