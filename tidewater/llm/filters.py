"""A filter of fixed size for 64-bit hashes, to leave out most rows before a join shuffles them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Leading bits of a hash that choose its place; the filter has one bit per place, 512 KB in all.
BITS = 22


def places(hashes: np.ndarray) -> np.ndarray:
    """Places of unsigned hashes in the filter."""
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """The packed filter of a column of hashes. However many there are, the driver gets no more than one number per place."""
    found = rows.select(F.shiftrightunsigned(column, 64 - BITS).alias("place")).distinct().toPandas()["place"]
    table = np.zeros(1 << BITS, bool)
    table[found.to_numpy(np.int64)] = True
    return np.packbits(table)


def unpacked(packed: np.ndarray) -> np.ndarray:
    """The filter as one truth value per place; a hash whose place is false is not among the column's."""
    return np.unpackbits(packed).astype(bool)
