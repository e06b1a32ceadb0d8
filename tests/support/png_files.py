"""Byte-level reference PNG encoder and decoder, independent of the library's decoder."""

import struct
import zlib
from itertools import cycle

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPE_BY_SAMPLES = {1: 0, 2: 4, 3: 2, 4: 6}
# Adam7 interlacing pass number for each pixel in a repeating 8 x 8 tile.
INTERLACE_PATTERN = (
    "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777"
)


def _predict_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def _filter_scanlines(
    scanlines: list[bytes], bytes_per_pixel: int, first_filter: int
) -> bytes:
    filtered = bytearray()
    prev_line = bytes(len(scanlines[0]) + bytes_per_pixel)
    for line, filter_type in zip(
        scanlines, cycle(np.roll(range(5), -first_filter).tolist())
    ):
        line = bytes(bytes_per_pixel) + line
        filtered.append(filter_type)
        for i in range(bytes_per_pixel, len(line)):
            predicted = _predict_byte(
                filter_type,
                line[i - bytes_per_pixel],
                prev_line[i],
                prev_line[i - bytes_per_pixel],
            )
            filtered.append((line[i] - predicted) % 256)
        prev_line = line
    return bytes(filtered)


def _pack_samples(samples: np.ndarray, depth: int) -> bytes:
    bits = samples.reshape(-1, 1).astype(int) >> np.arange(depth)[::-1] & 1
    return np.packbits(bits.ravel()).tobytes()


def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    """Encode a PNG chunk as its length, type, data and CRC."""
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_greyscale_png(scanlines: bytes, height: int, width: int) -> bytes:
    """Encode a greyscale PNG from filter-prefixed scanlines, without validating the dimensions."""
    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )
    return (
        SIGNATURE
        + header
        + encode_chunk(b"IDAT", zlib.compress(scanlines, 1))
        + encode_chunk(b"IEND", b"")
    )


def encode(samples, depth=8, palette=None, interlaced=False, first_filter=0) -> bytes:
    """Encode a (height, width, channels) array as PNG, cycling through the five scanline filters."""
    samples = np.asarray(samples)
    height, width, channels = samples.shape
    pattern = (
        np.array([list(row) for row in INTERLACE_PATTERN.split()], int) * interlaced
    )
    passes = pattern[np.arange(height)[:, None] % 8, np.arange(width) % 8]
    data = b""
    for pass_number in np.unique(passes):
        rows = [
            row[mask == pass_number]
            for row, mask in zip(samples, passes)
            if pass_number in mask
        ]
        scanlines = [_pack_samples(row, depth) for row in rows]
        data += _filter_scanlines(
            scanlines, max(1, channels * depth // 8), first_filter
        )
    colour_type = COLOUR_TYPE_BY_SAMPLES[channels] if palette is None else 3
    header = struct.pack(
        ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
    )
    palette_chunk = (
        b"" if palette is None else encode_chunk(b"PLTE", np.uint8(palette).tobytes())
    )
    compressed = zlib.compress(data)
    data_chunks = encode_chunk(b"IDAT", compressed[:5]) + encode_chunk(
        b"IDAT", compressed[5:]
    )
    return (
        SIGNATURE
        + encode_chunk(b"IHDR", header)
        + palette_chunk
        + data_chunks
        + encode_chunk(b"IEND", b"")
    )


def decode(content: bytes | None) -> np.ndarray | None:
    """Decode a non-interlaced 8-bit PNG to BGR; return None for null, truncated or non-PNG input."""
    if not (
        content
        and content.startswith(SIGNATURE)
        and content.endswith(encode_chunk(b"IEND", b""))
    ):
        return None
    chunks, remaining = {}, content[len(SIGNATURE) :]
    while remaining:
        length = int.from_bytes(remaining[:4])
        chunks[remaining[4:8]] = (
            chunks.get(remaining[4:8], b"") + remaining[8 : 8 + length]
        )
        remaining = remaining[length + 12 :]
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    scanlines = (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    )
    bytes_per_pixel = (len(scanlines[0]) - 1) // width
    rows = [[0] * (width + 1) * bytes_per_pixel]
    for filter_type, *line in scanlines:
        row, prev_row = [0] * bytes_per_pixel, rows[-1]
        for i, value in enumerate(line):
            row.append(
                (
                    value
                    + _predict_byte(
                        filter_type, row[i], prev_row[i + bytes_per_pixel], prev_row[i]
                    )
                )
                % 256
            )
        rows.append(row)
    samples = np.uint8(rows)[1:, bytes_per_pixel:].reshape(
        height, width, bytes_per_pixel
    )
    if colour_type == 3:
        samples = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            samples[:, :, 0]
        ]
    return samples[:, :, [2, 1, 0] if samples.shape[2] >= 3 else [0, 0, 0]]
