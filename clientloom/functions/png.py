"""PNG decoder that batches small images and streams large ones in strips of rows."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from copy import copy
from functools import partial

import numpy as np

from clientloom.functions.pixels import Picture, rows_per_strip

SIGNATURE = b"\x89PNG\r\n\x1a\n"
WORKING_BYTES = 4 << 20
# Exceptions raised by corrupt files. Large images are decoded lazily, so any strip may raise them.
DECODE_ERRORS = (ValueError, LookupError, OverflowError, struct.error, zlib.error)

# Samples per pixel and allowed bit depths for each PNG colour type.
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
_PALETTE = 3
# Passes for each interlace method, as (first column, first row, column step, row step).
_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [(0, 0, 8, 8)]
    + [p for n in (4, 2, 1) for p in ((n, 0, 2 * n, 2 * n), (0, n, n, 2 * n))],
}


def _read_critical_chunks(content: bytes) -> dict[bytes, bytes]:
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    chunks, offset = defaultdict(list), len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        body = content[offset + 8 : offset + 8 + length]
        (checksum,) = struct.unpack_from(">I", content, offset + 8 + length)
        if chunk_type[:1].isupper():
            if zlib.crc32(body, zlib.crc32(chunk_type)) != checksum:
                raise ValueError("damaged chunk")
            chunks[chunk_type].append(body)
        offset += length + 12
    return {chunk_type: b"".join(bodies) for chunk_type, bodies in chunks.items()}


class _Inflater:
    """A streaming zlib reader that returns exactly the requested number of decompressed bytes."""

    def __init__(self, data: bytes):
        self._stream = zlib.decompressobj()
        self._pending = data

    def read(self, count: int) -> bytes:
        data = self._stream.decompress(self._pending, count)
        self._pending = self._stream.unconsumed_tail
        if len(data) < count:
            raise ValueError("too little pixel data")
        return data

    def after(self, count: int) -> "_Inflater":
        """Return a copy of this reader advanced by ``count`` decompressed bytes."""
        reader = copy(self)
        reader._stream = self._stream.copy()
        for offset in range(0, count, WORKING_BYTES):
            reader.read(min(WORKING_BYTES, count - offset))
        return reader

    def check_end(self) -> None:
        if self._stream.decompress(self._pending, 1) or not self._stream.eof:
            raise ValueError("pixel data of the wrong length")


class _Png:
    """A validated PNG, decoded strip by strip.

    ``passes`` holds a (region, scanlines) pair for each interlace pass of the current strip.
    """

    def __init__(self, content: bytes):
        chunks = _read_critical_chunks(content)
        header = struct.unpack(">iiBBHB", chunks[b"IHDR"])
        self.width, self.height, self.depth, colour_type, methods, interlace = header
        self.samples, allowed_depths = _COLOUR_TYPES[colour_type]
        if (
            methods
            or self.depth not in allowed_depths
            or min(self.width, self.height) < 1
        ):
            raise ValueError("unsupported header")
        self.pixel_bytes = max(1, self.samples * self.depth // 8)
        self.palette = None
        if colour_type == _PALETTE:
            self.palette = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
        self._sources = []
        reader = _Inflater(chunks[b"IDAT"])
        pass_bytes = 0
        for left, top, col_step, row_step in _PASSES[interlace]:
            columns = len(range(left, self.width, col_step))
            rows = len(range(top, self.height, row_step))
            if columns and rows:
                stride = 1 + (columns * self.samples * self.depth + 7) // 8
                reader = reader.after(pass_bytes) if pass_bytes else reader
                pass_bytes = rows * stride
                self._sources.append(
                    (np.s_[top::row_step, left::col_step], stride, reader)
                )
        self.rows_left, self.passes = self.height, []
        self.inflate()

    def inflate(self) -> None:
        """Decompress the next strip, prepending each pass's previous scanline for unfiltering."""
        self.rows = min(self.rows_left, rows_per_strip(self.width))
        self.rows_left -= self.rows
        previous_passes, self.passes = self.passes, []
        for pass_index, (region, stride, reader) in enumerate(self._sources):
            if row_count := len(range(self.rows)[region[0]]):
                data = reader.read(row_count * stride)
                if max(data[::stride]) > 4:
                    raise ValueError("unknown row filter")
                scanlines = np.frombuffer(bytearray(stride) + data, np.uint8).reshape(
                    -1, stride
                )
                if previous_passes:
                    scanlines[0, 1:] = previous_passes[pass_index][1][-1, 1:]
                self.passes.append((region, scanlines))
        if not self.rows_left:
            reader.check_end()
            self._sources.clear()

    def strip(self) -> np.ndarray:
        """Return the current strip as a BGR array. Its scanlines must already be unfiltered."""
        pixels = np.empty((self.rows, self.width, self.samples), np.uint8)
        for region, scanlines in self.passes:
            data = scanlines[1:, 1 :: max(1, self.depth // 8)]
            target = pixels[region]
            if self.depth < 8:
                shifts = np.arange(8 - self.depth, -1, -self.depth).astype(np.uint8)
                data = (data[:, :, None] >> shifts) & (2**self.depth - 1)
            target[:] = data.reshape(len(data), -1, self.samples)[:, : target.shape[1]]
        if self.palette is not None:
            return self.palette[:, ::-1].take(pixels[:, :, 0], axis=0)
        if self.depth < 8:
            pixels *= 255 // (2**self.depth - 1)
        return pixels.take([2, 1, 0] if self.samples >= 3 else [0, 0, 0], axis=2)


def _build_prediction_table() -> np.ndarray:
    """Build a lookup table of Sub, Up, Average and Paeth predictions by left and upper neighbour.

    All values are relative to the upper-left neighbour, so the table needs no dimension for it.
    """
    left, up = np.indices((511, 511), np.int16) - 255
    dist_left = abs(up)
    dist_up = abs(left)
    dist_up_left = abs(left + up)
    paeth = np.where(
        dist_left <= np.minimum(dist_up, dist_up_left),
        left,
        up * (dist_up <= dist_up_left),
    )
    return (
        np.stack([0 * up, left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()
    )


def _unfilter(
    blocks: list[np.ndarray], pixel_bytes: int, predictions: np.ndarray
) -> None:
    """Reverse the PNG filters of same-shape scanline blocks in place.

    The first scanline of each block is already unfiltered. A pixel depends on its neighbours to
    the left and above, so each diagonal is reconstructed across all blocks in one vectorized step.
    """
    scanlines = np.stack(blocks, axis=-1)
    filters = scanlines[1:, :1]
    if not filters.any():
        return
    rows = len(filters)
    columns = (scanlines.shape[1] - 1) // pixel_bytes
    padded = np.zeros((rows + 1, columns + 1, pixel_bytes, len(blocks)), np.uint8)
    padded[:, 1:] = scanlines[:, 1:].reshape(rows + 1, columns, pixel_bytes, -1)
    pixels = padded.reshape(-1, pixel_bytes, len(blocks))
    is_filtered = filters > 0
    table_offsets = filters * np.int32(511 * 511) + 255 * 512
    for diagonal in range(rows + columns - 1):
        top = max(0, diagonal - columns + 1)
        bottom = min(rows, diagonal + 1)
        start, stop = (
            top + 1
        ) * columns + diagonal + 2, bottom * columns + diagonal + 3
        current, left, up, up_left = (
            pixels[start - offset : stop - offset : columns]
            for offset in (0, 1, columns + 1, columns + 2)
        )
        indices = (
            table_offsets[top:bottom]
            + left * np.int32(511)
            + up
            - up_left * np.int32(512)
        )
        current += predictions.take(indices) + up_left * is_filtered[top:bottom]
    reconstructed = padded[1:, 1:].reshape(rows, -1, len(blocks)).transpose(2, 0, 1)
    for block, values in zip(blocks, reconstructed):
        block[1:, 1:] = values


def _unfilter_all(pngs: Iterable[_Png], predictions: np.ndarray) -> None:
    blocks_by_shape = defaultdict(list)
    for png in pngs:
        for _, scanlines in png.passes:
            blocks_by_shape[scanlines.shape, png.pixel_bytes].append(scanlines)
    for (_, pixel_bytes), blocks in blocks_by_shape.items():
        _unfilter(blocks, pixel_bytes, predictions)


def _iter_strips(png: _Png, predictions: np.ndarray) -> Iterator[np.ndarray]:
    yield png.strip()
    while png.rows_left:
        png.inflate()
        _unfilter_all([png], predictions)
        yield png.strip()


def _decode_pictures(
    opened: list[_Png | None], predictions: np.ndarray
) -> list[Picture | None]:
    _unfilter_all(filter(None, opened), predictions)
    return [
        png and Picture(png.height, png.width, _iter_strips(png, predictions))
        for png in opened
    ]


def open_pngs(contents: Iterable[bytes | None]) -> Iterator[Picture | None]:
    """Yield a ``Picture`` per file, or None if it isn't a PNG or its first strip can't be read.

    Greyscale and palette images are expanded to BGR, alpha is dropped and 16-bit samples are
    truncated to 8 bits. Only a few megabytes of strips are buffered at a time, regardless of file
    count or image height.
    """
    batch = []
    batch_bytes = 0
    decode_batch = partial(_decode_pictures, predictions=_build_prediction_table())
    for content in contents:
        try:
            png = _Png(content or b"")
            batch_bytes += png.rows * png.width * png.pixel_bytes
        except DECODE_ERRORS:
            png = None
        batch.append(png)
        if batch_bytes >= WORKING_BYTES:
            yield from decode_batch(batch)
            batch, batch_bytes = [], 0
    yield from decode_batch(batch)
