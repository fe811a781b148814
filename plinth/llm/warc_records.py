"""Low-level serialization and parsing of WARC 1.1 records and ``.warc.zst`` files within a task.

A file starts with an optional skippable frame containing a zstandard dictionary, which may itself be
compressed. Each subsequent zstandard frame contains one record.
"""

import base64
import hashlib
import math
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

from plinth.llm import dictionaries

# Magic numbers for zstandard frames, skippable frames (the low four bits may vary), and the dictionary frame.
_FRAME = 0xFD2FB528
_SKIPPABLE = 0x184D2A50
_DICTIONARY = 0x184D2A5D
_RLE_BLOCK_TYPE = 1
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_HEADER_TERMINATOR = b"\r\n\r\n"


class InvalidArchive(ValueError):
    """Raised when a file or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record.

    Header names are lowercase. ``http_headers`` is empty unless the block is an HTTP message.
    """

    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack("<II", _DICTIONARY, len(compressed)) + compressed
        if dictionary
        else b""
    )


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None and adding the block's length and digest."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        ]
    )


def read_records(
    file: BinaryIO, max_record_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[tuple[int, Record | InvalidArchive]]:
    """Yield each record's offset with the parsed record or its error, holding one record in memory at a time.

    Only records that begin in ``[start, end)`` are read; ``start`` must be a frame boundary. A corrupt
    record does not affect later ones, but a framing error stops reading the file.
    """
    decompressor = dictionaries.make_decompressor(b"")
    offset = 0
    try:
        while offset < end and (frame := _read_next_frame(file, max_record_bytes)):
            magic, content = frame
            if magic == _FRAME and offset >= start:
                yield offset, _decode_record(content, decompressor, max_record_bytes)
            elif magic == _DICTIONARY and offset == 0:
                is_compressed = int.from_bytes(content[:4], "little") == _FRAME
                dictionary = (
                    _decompress_frame(content, decompressor, max_record_bytes)
                    if is_compressed
                    else content
                )
                decompressor = dictionaries.make_decompressor(dictionary)
            offset = file.seek(start) if offset < start else file.tell()
    except (InvalidArchive, zstandard.ZstdError) as error:
        yield offset, InvalidArchive(str(error))


def find_split_offsets(
    file: BinaryIO, part_bytes: int, max_record_bytes: int
) -> list[int]:
    """Return frame offsets roughly ``part_bytes`` apart, without decompressing any frames.

    Scanning for the magic number instead would also match frames of an archive nested in a payload.
    Everything from a framing error onward goes into the last split, whose reader reports the error.
    """
    offsets = [0]
    with suppress(InvalidArchive, zstandard.ZstdError):
        while _read_next_frame(file, max_record_bytes):
            if file.tell() - offsets[-1] >= part_bytes:
                offsets.append(file.tell())
    return offsets


def parse_record(content: bytes) -> Record:
    raw_header, separator, body = content.partition(_HEADER_TERMINATOR)
    version, _, fields = raw_header.partition(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise InvalidArchive("no WARC header")
    headers = _parse_fields(fields, strict=True)
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise InvalidArchive(f"the header {name} is missing")
    block = body.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(body) or parse_int64(headers["content-length"]) != len(block):
        raise InvalidArchive("the block does not have the stated length")
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_HEADER_TERMINATOR)
        http_headers = _parse_fields(
            raw_http_header.partition(b"\r\n")[2], strict=False
        )
    is_partial = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if not is_partial and "transfer-encoding" not in http_headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is invalid or out of range."""
    digits = (text or "").removeprefix("-")
    value = (
        int(text)
        if digits.isascii() and digits.isdigit() and len(digits) < 20
        else None
    )
    return value if value is not None and -(1 << 63) <= value < 1 << 63 else None


def _parse_fields(fields: bytes, strict: bool) -> dict[str, str]:
    unfolded = (
        fields.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")]
    if strict and not all(name and colon for name, colon, _ in lines):
        raise InvalidArchive("a header line has no name")
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(header_name, "").upper().partition(":")
    if algorithm in ("SHA1", "SHA256", "MD5"):
        digest = hashlib.new(algorithm.lower(), content).digest()
        if expected_digest.rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise InvalidArchive(f"the content does not have the stated {header_name}")


def _decode_record(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record | InvalidArchive:
    try:
        return parse_record(_decompress_frame(frame, decompressor, max_bytes))
    except (InvalidArchive, zstandard.ZstdError) as error:
        return InvalidArchive(str(error))


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise InvalidArchive(f"a record exceeds {max_bytes} bytes")
    return bytes(content)


def _read_next_frame(file: BinaryIO, max_bytes: int) -> tuple[int, bytes] | None:
    """Return the magic number with a full zstandard frame or a skippable frame's content, or None at EOF."""
    if not (magic_bytes := file.read(4)):
        return None
    magic = int.from_bytes(magic_bytes, "little")
    if magic == _FRAME:
        return magic, _read_frame_body(file, magic_bytes, max_bytes)
    if magic & ~0xF == _SKIPPABLE:
        return magic, _read(file, int.from_bytes(_read(file, 4), "little"), max_bytes)
    raise InvalidArchive("not a zstandard frame")


def _read_frame_body(file: BinaryIO, magic_bytes: bytes, max_bytes: int) -> bytes:
    """Read to the end of a frame using its block sizes (RFC 8878), without decompressing it."""
    frame = bytearray(magic_bytes + _read(file, 1))
    frame += _read(file, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last_block = False
    while not is_last_block:
        frame += _read(file, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last_block = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        frame += _read(
            file,
            1 if block_type == _RLE_BLOCK_TYPE else block_size,
            2 * max_bytes - len(frame),
        )
    return bytes(frame + _read(file, 4 * has_checksum))


def _read(file: BinaryIO, size: int, max_bytes: int = 32) -> bytes:
    if size > max_bytes:
        raise InvalidArchive("a frame is too large")
    if len(content := file.read(size)) < size:
        raise InvalidArchive("the file is cut short")
    return content
