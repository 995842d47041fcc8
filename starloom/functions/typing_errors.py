"""Keys that names with one typing error between them have in common.

Two different names turn into each other by inserting, deleting or replacing one
character only if they are equal after taking at most one character out of
each. A name's keys are hashes of itself and of all those shortened forms, each
found in constant time from running sums over the characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _scattered(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def error_keys(name: str) -> np.ndarray:
    """Distinct hashes of ``name`` and of ``name`` without each one of its characters."""
    chars = np.frombuffer(name.encode("utf-32-le"), "<u4").astype(np.uint64)
    powers = np.full(len(chars), _BASE, np.uint64)
    powers[:1] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_scattered(chars + np.uint64(1)) * powers)])
    # What follows the missing character moves one place forward.
    shorter = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    return np.unique(np.concatenate([sums[-1:], shorter]))


@F.arrow_udf(ArrayType(LongType()))
def typing_error_keys(names: pa.Array) -> pa.Array:
    """:func:`error_keys` of each name; NULL for NULL."""
    return pa.array([None if n is None else error_keys(n).view(np.int64) for n in names.to_pylist()], pa.list_(pa.int64()))
