"""Zstandard seekable format: independent frames followed by a seek table of frame sizes.

The seek table is a skippable frame, so any Zstandard tool can read the file as a regular stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The format's magic numbers and struct layouts.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")  # magic, payload size
_ENTRY = struct.Struct("<II")  # compressed size, decompressed size
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic


class SeekableWriter:
    """Appends frames to a stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write the content as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table. A file without one is incomplete."""
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Provides random access to a file, reading only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a seek table")
        table = self._read(
            footer_offset - num_frames * _ENTRY.size, num_frames * _ENTRY.size
        )
        self._edges = [
            0,
            *accumulate(frame_size for frame_size, _ in _ENTRY.iter_unpack(table)),
        ]

    def __len__(self) -> int:
        return len(self._edges) - 1

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content, verifying its checksum."""
        start, end = self._edges[index : index + 2]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)
