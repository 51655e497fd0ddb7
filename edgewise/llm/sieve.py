"""A fixed-size filter of 64-bit values that tasks use before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 24


class Sieve:
    """Tells which values may be among those of a column. It errs only towards keeping.

    It takes 2 MB however many values there are; with very many it lets more through,
    and the join that follows sorts them out.
    """

    def __init__(self, values: DataFrame, column: str):
        low = F.col(column).bitwiseAND(F.lit((1 << _BITS) - 1)).cast("int").alias("bit")
        bits = np.zeros(1 << _BITS, bool)
        bits[values.select(low).distinct().toArrow().column("bit").to_numpy()] = True
        self._packed = np.packbits(bits, bitorder="little")

    def __call__(self, values: np.ndarray) -> np.ndarray:
        bit = values.view(np.uint64) & np.uint64((1 << _BITS) - 1)
        byte = self._packed[(bit >> np.uint64(3)).astype(np.int64)]
        return (byte >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
