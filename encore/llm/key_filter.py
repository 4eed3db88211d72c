"""A small filter of the keys of a large table, by which tasks skip rows that have no partner there.

It lets some other keys through, but never keeps one of the table's back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

BITS = 27


def key_filter(rows: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of 64-bit hashes, as 16 MB of bits."""
    key = F.col(column)
    slot = F.pmod(key.bitwiseXOR(F.shiftright(key, 13)).bitwiseXOR(F.shiftright(key, 25)), F.lit(1 << BITS))
    slots = rows.select(slot.alias("slot")).selectExpr("shiftright(slot, 6) AS part", "shiftleft(1L, int(slot % 64)) AS bit")
    parts = slots.groupBy("part").agg(F.bit_or("bit").alias("bits")).toArrow()
    seen = np.zeros(1 << (BITS - 6), "<i8")
    seen[parts.column("part").to_numpy()] = parts.column("bits").to_numpy()
    return seen.view(np.uint8)


def may_hold(seen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the table."""
    slots = (keys ^ (keys >> 13) ^ (keys >> 25)) % (1 << BITS)
    return seen[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0
