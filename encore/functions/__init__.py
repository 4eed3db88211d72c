"""Scalar functions: time conversions, keys, rounding and type conforming."""

from encore.functions.keys import (conform_types, file_row_ordinal, hash_key,
                                   round_to_whole, surrogate_key, to_whole_number)
from encore.functions.time import (calendar_parts, epoch_ms_to_second,
                                   epoch_ms_to_timestamp, timestamp_to_date, weekday_as)

__all__ = [
    "calendar_parts", "conform_types", "epoch_ms_to_second", "epoch_ms_to_timestamp",
    "file_row_ordinal", "hash_key", "round_to_whole", "surrogate_key",
    "timestamp_to_date", "to_whole_number", "weekday_as",
]
