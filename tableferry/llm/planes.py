"""The token shard format: blocks of ids, transposed into byte or bit planes, with one zstandard frame per plane.

    frames   ordered by block, then by plane; only the last block can be partial
    index    the start offset of every frame and the end offset of the last, as unsigned 64-bit integers
    footer   number of ids (64 bits), ids per block (32), bytes per id (8), bits per plane (8), and "PLANES01"

All numbers are little-endian. The high-order planes of token ids have low entropy, which a compressor can exploit only
when they are stored separately. The index lets a reader fetch any range of ids by decoding only the blocks it spans.
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"PLANES01"
_FOOTER_FORMAT = "<QIBB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


@dataclass(frozen=True)
class PlaneLayout:
    block_ids: int
    id_bytes: int
    plane_bits: int

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose ``ids`` into one row per plane, least significant first."""
        planes = np.ascontiguousarray(
            ids.astype("<u4", copy=False)
            .view(np.uint8)
            .reshape(-1, 4)
            .T[: self.id_bytes]
        )
        if self.plane_bits == 8:
            return planes
        return np.array(
            [np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)]
        )

    def join(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for plane in reversed(planes):
            plane_bytes = np.frombuffer(plane, np.uint8)
            ids <<= self.plane_bits
            ids |= (
                plane_bytes
                if self.plane_bits == 8
                else np.unpackbits(plane_bytes, count=count)
            )
        return ids


class ShardWriter:
    """Streaming shard writer. Buffers at most one block in addition to the most recently appended ids."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout, compression_level: int):
        self.count = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(
            compression_level, write_checksum=True
        )
        self._pending = [np.empty(0, "<u4")]
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        block_size = self._layout.block_ids
        flush_count = (self.count % block_size + len(ids)) // block_size * block_size
        self._pending.append(ids)
        self.count += len(ids)
        if flush_count:
            buffered_ids = np.concatenate(self._pending)
            for block in buffered_ids[:flush_count].reshape(-1, block_size):
                self._write(block)
            self._pending = [buffered_ids[flush_count:]]

    def finish(self) -> None:
        if self.count % self._layout.block_ids:
            self._write(np.concatenate(self._pending))
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self.count, *astuple(self._layout), _MAGIC)
        )

    def _write(self, block: np.ndarray) -> None:
        for plane in self._layout.split(block):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class ShardReader:
    """Random-access shard reader. Caches the last decoded block, so sequential reads decode each block once."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(-_FOOTER_BYTES, 2)
        self.count, *layout, magic = struct.unpack(
            _FOOTER_FORMAT, stream.read(_FOOTER_BYTES)
        )
        if magic != _MAGIC:
            raise ValueError("not a complete token shard")
        self.layout = PlaneLayout(*layout)
        index_bytes = 8 * (
            len(range(0, self.count, self.layout.block_ids)) * self.layout.planes + 1
        )
        stream.seek(footer_start - index_bytes)
        self._offsets = np.frombuffer(stream.read(index_bytes), "<u8").tolist()
        self._number, self._ids = None, None

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"the shard has {self.count} ids, not {start} to {stop}")
        block_size = self.layout.block_ids
        block_starts = range(start - start % block_size, stop, block_size)
        slices = [
            self._block(offset // block_size)[max(start - offset, 0) : stop - offset]
            for offset in block_starts
        ]
        return np.concatenate([np.empty(0, "<u4"), *slices])

    def _block(self, block_index: int) -> np.ndarray:
        if block_index != self._number:
            offsets = self._offsets[
                block_index
                * self.layout.planes : (block_index + 1)
                * self.layout.planes
                + 1
            ]
            self._stream.seek(offsets[0])
            planes = [
                zstandard.decompress(self._stream.read(stop - start))
                for start, stop in pairwise(offsets)
            ]
            count = min(
                self.layout.block_ids, self.count - block_index * self.layout.block_ids
            )
            self._number, self._ids = block_index, self.layout.join(planes, count)
        return self._ids
