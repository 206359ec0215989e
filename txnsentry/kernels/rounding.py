"""Quantize points within an error tolerance to reduce data size in joins that shuffle each point several times."""

import numpy as np
import pyarrow as pa

_PRECISIONS = tuple(map(np.dtype, ("<f8", "<f4", "<f2")))


def quantize(points: np.ndarray, origin: np.ndarray, tolerance: float) -> pa.Array:
    """Encode each point as an offset from ``origin``, using the lowest precision with error at most ``tolerance``."""
    packed = _as_bytes(points.astype(_PRECISIONS[0]))
    for dtype in _PRECISIONS[1:]:
        with np.errstate(over="ignore", invalid="ignore"):
            offsets = (points - origin).astype(dtype)
            within_tolerance = (
                np.linalg.norm(origin + offsets - points, axis=1) <= tolerance
            )
        candidates = pa.concat_arrays([packed, _as_bytes(offsets)])
        packed = candidates.take(
            np.arange(len(points)) + len(points) * within_tolerance
        )
    return packed


def dequantize(packed: pa.ChunkedArray, origin: np.ndarray) -> np.ndarray:
    """Decode quantized points. Double-precision points are stored as absolute coordinates rather than offsets."""
    buffers = packed.to_numpy()
    points = np.empty((len(buffers), len(origin)))
    lengths = np.fromiter(map(len, buffers), int)
    for dtype in _PRECISIONS:
        mask = lengths == dtype.itemsize * len(origin)
        values = np.frombuffer(b"".join(buffers[mask]), dtype).reshape(-1, len(origin))
        points[mask] = values if dtype == _PRECISIONS[0] else origin + values
    return points


def _as_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())
