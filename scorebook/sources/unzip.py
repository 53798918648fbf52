"""ZIP extraction logic that runs in Python workers. Depends only on the standard library and PyArrow."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from scorebook.sources.task_files import Row, open_file

_CHUNK_BYTES = 4 << 20
_MAX_BUFFERED_BYTES = 256 << 20

# Exceptions that ``zipfile`` raises for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error),
    *(EOFError, ValueError, RuntimeError, OverflowError),
)

# Per-member metadata from the central directory, named after the ``zipfile.ZipInfo`` attributes.
ENTRY_FIELDS = (
    "header_offset",
    "flag_bits",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)

# Local file header preceding each member's data: signature, flags, file name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s2xH18xHH"
_SIGNATURE = b"PK\x03\x04"
_UTF8_NAME = 0x800
_ENCRYPTED_OR_PATCHED = 0x61


def unpack_whole(archive: Row, first: int | None, max_bytes: int) -> Iterator[Row]:
    """Yield a status row for the archive in ``content``, then its JSON member rows if all of them decompress.

    Members are buffered until all have been validated. Only those that do not fit in memory are decompressed again.
    """
    source = io.BytesIO(archive["content"])
    base_row = {"archive": archive["archive"]}
    buffered = []
    remaining_bytes = _MAX_BUFFERED_BYTES
    try:
        for entry in _entries(source, first):
            member = _decompress_member(source, entry, max_bytes)
            if entry["wanted"]:
                remaining_bytes -= len(member["content"] or b"")
                buffered.append((entry, member if remaining_bytes >= 0 else None))
    except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as error:
        yield base_row | _build_error_row(error)
        return
    yield base_row
    for entry, member in buffered:
        yield from _iter_member_rows(
            source,
            entry,
            base_row | (member or _decompress_member(source, entry, max_bytes)),
            max_bytes,
        )


def list_entries(archive: Row, first: int | None, split_bytes: int) -> Iterator[Row]:
    """Yield the JSON entries of the archive at ``location`` in splits of about ``split_bytes``, or an ``error`` row.

    An I/O error does not imply a corrupt archive, so it propagates and fails the task, which is then retried.
    """
    splits: dict[int, list[Row]] = {}
    try:
        with open_file(archive["location"]) as source:
            for entry in _entries(source, first):
                splits.setdefault(entry["header_offset"] // split_bytes, []).append(
                    entry
                )
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield archive | _build_error_row(error)
    yield from (archive | {"entries": entries} for entries in splits.values())


def unpack_part(part: Row, max_bytes: int) -> Iterator[Row]:
    """Yield the member rows of one split from :func:`list_entries`.

    If the archive is corrupt, stop with an error row that has no member.
    """
    base_row = {"archive": part["archive"]}
    if part["error"]:
        yield base_row | {"error": part["error"]}
        return
    try:
        with open_file(part["location"]) as source:
            for entry in sorted(
                part["entries"], key=lambda entry: entry["header_offset"]
            ):
                member = _decompress_member(source, entry, max_bytes)
                if entry["wanted"]:
                    yield from _iter_member_rows(
                        source, entry, base_row | member, max_bytes
                    )
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield base_row | _build_error_row(error)


def _build_error_row(error: Exception) -> Row:
    return {"error": f"{type(error).__name__}: {error}"}


def _entries(source: BinaryIO, first: int | None) -> list[Row]:
    """List the JSON entries sorted by name, flagging up to ``first`` of them (all if None) as ``wanted``.

    For duplicate names, the last entry is kept.
    """
    by_name = {
        info.filename: info
        for info in zipfile.ZipFile(source).infolist()
        if info.filename[-5:].lower() == ".json"
    }
    entries = [
        {
            "member": name,
            "wanted": first is None or index < first,
            **{key: getattr(info, key) for key in ENTRY_FIELDS},
        }
        for index, (name, info) in enumerate(sorted(by_name.items()))
    ]
    archive_size = source.seek(0, io.SEEK_END)
    if any(
        not 0 <= entry["header_offset"] < archive_size - entry["compress_size"]
        or entry["file_size"] >> 63
        for entry in entries
    ):
        raise zipfile.BadZipFile("a member lies outside the archive")
    return entries


def _iter_member_rows(
    source: BinaryIO, entry: Row, member: Row, max_bytes: int
) -> Iterator[Row]:
    """Yield a validated member's row, followed by chunk rows if its content is too large to store inline."""
    yield member | {"chunk_no": 0}
    if member["content"] is None:
        read_chunk = partial(
            _open_member(source, entry).read, min(_CHUNK_BYTES, max(max_bytes, 1))
        )
        for chunk_no, chunk in enumerate(iter(read_chunk, b""), 1):
            yield member | {"chunk_no": chunk_no, "content": chunk, "error": None}


def _open_member(source: BinaryIO, entry: Row) -> BinaryIO:
    """Open a member as a byte stream from its header offset, without reading the central directory."""
    source.seek(entry["header_offset"])
    header = source.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    signature, flags, name_length, extra_length = struct.unpack(
        _LOCAL_HEADER_FORMAT, header
    )
    name = source.read(name_length + extra_length)[:name_length].decode(
        "utf-8" if flags & _UTF8_NAME else "cp437"
    )
    zip_info = zipfile.ZipInfo(name)
    if (
        signature != _SIGNATURE
        or zip_info.filename != entry["member"]
        or entry["flag_bits"] & _ENCRYPTED_OR_PATCHED
    ):
        raise zipfile.BadZipFile(
            f"{entry['member']} is encrypted, or its header is damaged"
        )
    for field in ENTRY_FIELDS:
        setattr(zip_info, field, entry[field])
    return zipfile.ZipExtFile(source, "r", zip_info)


def _decompress_member(source: BinaryIO, entry: Row, max_bytes: int) -> Row:
    """Validate a member in chunks and compute its size and SHA-256. Include the content if within ``max_bytes``."""
    stream = _open_member(source, entry)
    digest = hashlib.sha256()
    chunks = []
    n_bytes = 0
    while chunk := stream.read(_CHUNK_BYTES):
        digest.update(chunk)
        n_bytes += len(chunk)
        if n_bytes <= max_bytes:
            chunks.append(chunk)
    payload = (
        {"content": b"".join(chunks)}
        if n_bytes <= max_bytes
        else {"content": None, "error": "too large to parse"}
    )
    return {
        "member": entry["member"],
        "n_bytes": n_bytes,
        "sha256": digest.hexdigest(),
        **payload,
    }
