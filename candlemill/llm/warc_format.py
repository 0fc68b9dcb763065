"""Encode and decode WARC records (ISO 28500) as gzip members, and find record boundaries from any byte offset."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa

# The first bytes of a gzip member: its magic number and the deflate method.
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Header and trailer sizes of a gzip member with no optional fields.
_HEADER_BYTES, _TRAILER_BYTES = 10, 8
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is inserted.
_STORED_BLOCK_BYTES = 65_535
_CHUNK_BYTES = 16 << 10
_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcRecord:
    """A record stored in the gzip member at ``[offset, end)``. A record without headers marks that range as corrupt.

    ``confirmed`` is false for a record found within a corrupt region, where it might be part of a corrupt record's
    payload.
    """

    offset: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    confirmed: bool = True

    def split_http(self) -> tuple[str | None, bytes]:
        """Split the block into HTTP headers (``None`` if it is not an HTTP message) and the raw payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        raw_headers, _, payload = self.block.partition(_BLANK_LINE)
        return raw_headers.decode("latin-1"), payload


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member. Headers set to ``None`` are omitted; line breaks in headers are escaped."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        "WARC/1.1",
        *(line.replace("\r", "%0D").replace("\n", "%0A") for line in fields),
    ]
    raw_headers = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0
    )


class WarcReader:
    """A buffered reader for WARC files with one record per gzip member."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records of the split ``[start, stop)``. Splits that partition a file yield each record once.

        Reading starts at the split's first trusted (independently verifiable) record boundary and continues to the
        first such boundary beyond the split. Members just before a corrupt region cannot be verified this way, so
        they are emitted by whichever reader reaches them sequentially.
        """
        offset = (
            0
            if start == 0
            else next(
                filter(self._is_trusted, self._candidates(start, stop)), self._size
            )
        )
        confirmed, corruption_ahead = True, False
        while offset < self._size:
            if offset >= stop and not corruption_ahead:
                if self._is_trusted(offset):
                    return
                corruption_ahead = True
            if record := self._decode(offset):
                yield record if confirmed else replace(record, confirmed=False)
                offset = record.end
            else:
                resume_offset, confirmed = self._after_damage(offset)
                yield WarcRecord(offset, resume_offset)
                offset, corruption_ahead = resume_offset, False

    def _candidates(self, offset: int, stop: int) -> Iterator[int]:
        """Yield the offset of each gzip magic number in ``[offset, stop)``."""
        while offset < min(stop, self._size):
            match_index = self._read(offset, _CHUNK_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if match_index >= 0 and offset + match_index < stop:
                yield offset + match_index
            offset += match_index + 1 if match_index >= 0 else _CHUNK_BYTES

    def _after_damage(self, corrupt_offset: int) -> tuple[int, bool]:
        """Return the offset to resume from after a corrupt member, and whether it is a confirmed record boundary.

        If only the checksum or content is invalid, the deflate stream still gives the member's end, and members nested
        in its payload are skipped. Otherwise reading resumes at the next valid member. Trusted members are never
        skipped.
        """
        end = self._stream_end(corrupt_offset)
        is_boundary = end is not None and (end == self._size or self._decode(end))
        if is_boundary and not any(
            map(self._is_trusted, self._candidates(corrupt_offset + 1, end))
        ):
            return end, True
        resume_offset = next(
            filter(self._decode, self._candidates(corrupt_offset + 1, self._size)),
            self._size,
        )
        return resume_offset, self._is_trusted(resume_offset)

    def _stream_end(self, offset: int) -> int | None:
        """Return the end of the member at ``offset`` using only its deflate stream, or ``None`` if unreadable."""
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        position = offset + _HEADER_BYTES
        while not decompressor.eof and position < self._size:
            chunk = self._read(position, _CHUNK_BYTES)
            position += len(chunk)
            try:
                decompressor.decompress(chunk)
            except zlib.error:
                return None
        end = position - len(decompressor.unused_data) + _TRAILER_BYTES
        return end if decompressor.eof and end <= self._size else None

    def _is_trusted(self, start: int) -> bool:
        """Check whether ``start`` is a top-level record boundary.

        A single valid member is not enough, because a payload may itself be an archive stored uncompressed. However,
        a run of consecutive nested members cannot be longer than a stored block or extend to the end of the file.
        """
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            if not (record := self._decode(offset)):
                return False
            offset = record.end
        return True

    def _decode(self, offset: int) -> WarcRecord | None:
        """Return the record at ``offset``; ``None`` if its gzip header, checksum, WARC header or length is invalid."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        data = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, _CHUNK_BYTES)
            position += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(data[:5]):
                return None
        raw_headers, _, body = bytes(data).partition(_BLANK_LINE)
        lines = (
            raw_headers.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")
        )
        headers = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines[1:])
        }
        declared_length = headers.get("content-length", "")
        length = (
            int(declared_length)
            if declared_length.isdecimal() and len(declared_length) < 20
            else None
        )
        if (
            "warc-type" not in headers
            or length is None
            or length > len(body)
            or body[length:].strip()
        ):
            return None
        return WarcRecord(
            offset, position - len(decompressor.unused_data), headers, body[:length]
        )

    def _read(self, offset: int, size: int) -> bytes:
        stop = min(offset + size, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]
