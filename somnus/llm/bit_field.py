"""A set of 64-bit hashes as a field of bits that is small enough for every task.

Members are always found; others are found by chance, more often the fuller the
field is. So it only spares work ahead of a join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A field has 32 to 64 bits for each hash, up to this many (32 MB).
MOST_BITS = 1 << 28


def bit_field(hashes: DataFrame) -> np.ndarray:
    """The field of the distinct values of ``hashes``, one long column. A hash has the bit that its last bits name."""
    column = F.col(hashes.columns[0])
    bits = min(MOST_BITS, 64 << max(hashes.distinct().count(), 1).bit_length() - 1)
    word = F.shiftright(column.bitwiseAND(F.lit(bits - 1)), 6).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), column.bitwiseAND(F.lit(63)).cast("int"))
    words = hashes.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    field = np.zeros(bits // 64, np.int64)
    field[words["word"].to_numpy()] = words["bits"].to_numpy()
    return field.view(np.uint64)


def listed(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned) may be a member."""
    word = field[(hashes >> np.uint64(6)) & np.uint64(len(field) - 1)]
    return (word >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
