"""Packed big-endian float64 payloads, converted batch-wise with Arrow and NumPy.

Spark SQL has no function that exposes the IEEE bits of a double, so packing
and unpacking run as Arrow UDFs: each call converts a whole Arrow batch with
one vectorised byte swap, with no per-row Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slidetrain.session import ship_package


def pack_list_array(arr: pa.Array) -> pa.Array:
    """list<double> -> binary, 8 big-endian bytes per value; null stays null."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64)
    data = flat.astype(">f8").tobytes()
    offsets = np.zeros(len(arr) + 1, dtype=np.int32)
    np.cumsum(lengths * 8, out=offsets[1:])
    out = pa.Array.from_buffers(pa.binary(), len(arr), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    if arr.null_count:
        out = pc.if_else(pc.is_null(arr), pa.scalar(None, pa.binary()), out)
    return out


def unpack_binary_array(arr: pa.Array) -> pa.Array:
    """binary -> list<double>; a payload whose length is not a multiple of 8 gives null."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    lengths = pc.fill_null(pc.binary_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    good = (lengths % 8 == 0) & arr.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int32)[arr.offset: arr.offset + n + 1].astype(np.int64)
    data_buf = arr.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    lens = np.where(good, lengths, 0)
    total = int(lens.sum())
    starts = offsets[:-1]
    if total:
        excl = np.cumsum(lens) - lens
        positions = np.repeat(starts - excl, lens) + np.arange(total)
        values = data[positions].view(">f8").astype(np.float64)
    else:
        values = np.zeros(0, dtype=np.float64)
    list_offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lens // 8, out=list_offsets[1:])
    return pa.ListArray.from_arrays(pa.array(list_offsets), pa.array(values, type=pa.float64()),
                                    mask=pa.array(~good))


@F.arrow_udf(T.BinaryType())
def _pack(arr: pa.Array) -> pa.Array:
    return pack_list_array(arr)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _unpack(arr: pa.Array) -> pa.Array:
    return unpack_binary_array(arr)


def pack_doubles(c) -> Column:
    """array<double> column -> big-endian float64 bytes."""
    ship_package()
    return _pack(F.col(c) if isinstance(c, str) else c)


def unpack_doubles(c) -> Column:
    """big-endian float64 bytes -> array<double> (null for a damaged length)."""
    ship_package()
    return _unpack(F.col(c) if isinstance(c, str) else c)
