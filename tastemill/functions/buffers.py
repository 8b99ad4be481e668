"""Lossless serialization of large numeric arrays as compressed binary values.

An array column stores every element at full width, both in a shuffle and in the receiving task.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_NARROW_TYPES = {
    "i": (np.uint8, np.uint16, np.int32),
    "f": (np.uint8, np.float16, np.float32),
}

# The dtype character code, followed by the uncompressed size in bytes.
_HEADER_FORMAT = "<cq"


def downcast_lossless(array: np.ndarray) -> np.ndarray:
    """Downcast an array to the narrowest dtype that represents all its values exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (array.astype(dtype) for dtype in _NARROW_TYPES[array.dtype.kind])
        return next(
            (candidate for candidate in candidates if np.array_equal(candidate, array)),
            array,
        )


def as_buffer(array: np.ndarray) -> bytes:
    """Serialize a signed integer or float array by downcasting and compressing it."""
    downcast = downcast_lossless(array)
    header = struct.pack(_HEADER_FORMAT, downcast.dtype.char.encode(), downcast.nbytes)
    return header + pa.compress(downcast.tobytes(), "zstd", asbytes=True)


def from_buffer(buffer: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """Deserialize the output of `as_buffer` into an array of the given `dtype`."""
    raw = buffer.as_buffer()
    type_code, num_bytes = struct.unpack_from(_HEADER_FORMAT, raw)
    decompressed = pa.decompress(
        raw[struct.calcsize(_HEADER_FORMAT) :], num_bytes, "zstd", asbytes=True
    )
    return np.frombuffer(decompressed, type_code.decode()).astype(dtype)
