"""Encode WARC 1.1 records as gzip members and find record boundaries from any byte offset."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_WARC_SIGNATURE = b"WARC/"
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 16 * 2**10
# Maximum size of a stored (uncompressed) deflate block. An archive embedded in a payload can only
# be mistaken for a sequence of top-level members for this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing one WARC record."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record with its gzip member's byte offsets. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without HTTP headers. Transfer and content encodings are not decoded."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_HEADER_TERMINATOR)[2]
        return self.block


def encode_member(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting null headers.

    Line breaks in header values are percent-encoded.
    """
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}"
        for name, value in fields.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        _GZIP_WBITS,
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in the byte range ``[start, end)``.

    Across ranges that partition a file, either every record is yielded exactly once or one of the
    ranges raises ``CorruptArchiveError``.
    """
    offset = _find_first_record_offset(file, file_size, start, end) if start else 0
    if offset is None:
        return
    while offset < end:
        record = _read_record(file, offset)
        yield record
        offset = record.end
    # Validate here because the next range would silently skip a corrupt member as a false positive.
    _validate_record_start(file, file_size, offset)


def _find_first_record_offset(
    file: BinaryIO, file_size: int, start: int, end: int
) -> int | None:
    for candidate in _find_magic_offsets(file, start, end):
        try:
            _validate_record_start(file, file_size, candidate)
        except CorruptArchiveError:
            continue
        return candidate
    return None


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        chunk = file.read(min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := chunk.find(_GZIP_MAGIC, match_index + 1)) >= 0:
            yield offset + match_index


def _validate_record_start(file: BinaryIO, file_size: int, offset: int) -> None:
    """Raise unless valid records run from ``offset`` to EOF or past the stored block size limit.

    The lookahead rules out an archive embedded in a payload.
    """
    lookahead_end = min(file_size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    while offset < lookahead_end:
        offset = _read_record(file, offset).end


def _read_record(file: BinaryIO, offset: int) -> WarcRecord:
    content, end = _decompress_member(file, offset)
    header_bytes, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not content_length.isdecimal():
        raise CorruptArchiveError(f"no WARC header at byte {offset}")
    if len(body) < int(content_length) or body[int(content_length) :].strip():
        raise CorruptArchiveError(
            f"the member at byte {offset} does not hold exactly one record"
        )
    return WarcRecord(offset, end, headers, body[: int(content_length)])


def _decompress_member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Return the checksum-verified content and end offset of the gzip member at ``offset``."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    end = offset
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        if not chunk:
            raise CorruptArchiveError(f"the member at byte {offset} is cut short")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no valid gzip member at byte {offset}"
            ) from error
        if not _WARC_SIGNATURE.startswith(content[: len(_WARC_SIGNATURE)]):
            raise CorruptArchiveError(f"no WARC header at byte {offset}")
        end += len(chunk)
    return bytes(content), end - len(decompressor.unused_data)
