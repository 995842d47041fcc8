"""Compact document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once; its high bits choose a bin, and each
bin keeps its least value. An empty bin copies a filled one, found by a random
order of the bins that is fixed for that bin (optimal densification). Of each
value only the low bits are stored, so two fingerprints also agree by chance;
:func:`likeness` takes that share out again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.llm.shingles import mix64, text_shingles, text_words

BINS = 256
STORED_BITS = 4  # one hexadecimal digit per bin

_BIN_SHIFT = np.uint64(64 - 8)
# Row i ranks all bins in the order in which bin i, when empty, looks for a value.
_SEARCH_RANK = mix64(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)


def sketch(shingles: np.ndarray) -> bytes:
    """The packed low bits of the bins of a non-empty, ascending set of hashes."""
    bins = shingles >> _BIN_SHIFT
    least = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    filled = bins[least].astype(np.int64)
    values = np.zeros(BINS, np.uint8)
    # Mixed again: the least of many hashes has few random bits at its top.
    values[filled] = mix64(shingles[least]) & np.uint64((1 << STORED_BITS) - 1)
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    if len(empty):
        values[empty] = values[filled[_SEARCH_RANK[np.ix_(empty, filled)].argmin(axis=1)]]
    return (values[0::2] << 4 | values[1::2]).tobytes()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """A text's fingerprint: one hexadecimal digit per bin; empty without words.

    Texts with equal words have equal fingerprints. NULL is the empty text.
    """
    sets = (text_shingles(words) for words in text_words(texts))
    return pa.array([sketch(s).hex() if len(s) else "" for s in sets], pa.string())


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints.

    Two empty fingerprints are alike; an empty one is like no other. NULL
    when either is NULL.
    """
    one, other = F.col(one) if isinstance(one, str) else one, F.col(other) if isinstance(other, str) else other
    pairs = F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b)
    equal = F.size(F.filter(pairs, lambda same: same)) / BINS
    by_chance = 1 / (1 << STORED_BITS)
    estimate = F.greatest(F.lit(0.0), (equal - by_chance) / (1 - by_chance))
    return F.when(one == other, F.lit(1.0)).when((one == "") | (other == ""), F.lit(0.0)).otherwise(estimate)
