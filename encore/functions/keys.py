"""Keys, rounding and type conforming.

Every function returns a Column or a DataFrame built from built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id's decimal text followed directly by
    the start time written 'yyyy-MM-dd HH:mm:ss'; NULL when either is NULL."""
    return F.md5(F.concat(_col(session_id).cast("string"),
                          F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss")))


def round_to_whole(x) -> Column:
    """Round to a whole number as ``decimal(18,0)``; halves go away from zero."""
    return _col(x).cast("decimal(18,0)")


def to_whole_number(text, type_: str = "bigint") -> Column:
    """Read text as a whole number: plain digits, or a number in exponent form
    such as '1.54103E+12'.  Blank or unreadable text gives NULL."""
    c = F.trim(_col(text))
    return F.coalesce(c.try_cast(type_), c.try_cast("double").try_cast(type_))


def conform_types(df: DataFrame, spec: list[tuple[str, str]], lenient: bool = False) -> DataFrame:
    """Select ``spec``'s columns by name, cast to its types.

    Text going into a non-text column is first blanked to NULL, so a logged-out
    ``userId = ''`` becomes NULL; quoted digits convert as numbers.  A target
    of ``decimal(18,0)`` is rounded half away from zero through ``double``.
    ``epoch_ms`` reads epoch milliseconds into a UTC ``timestamp_ntz``.
    Missing source columns give NULLs of the target type.  A value that does not
    convert is an error, or NULL if ``lenient``.
    """
    types = dict(df.dtypes)
    cast = (lambda c, kind: c.try_cast(kind)) if lenient else (lambda c, kind: c.cast(kind))
    out = []
    for name, target in spec:
        if name not in types:
            kind = "timestamp_ntz" if target == "epoch_ms" else target
            out.append(F.lit(None).cast(kind).alias(name))
            continue
        c = F.col(name)
        if types[name] == "string" and target != "string":
            c = F.nullif(c, F.lit(""))
        if target == "epoch_ms":
            c = epoch_ms_to_timestamp(cast(cast(c, "double"), "bigint") if types[name] == "string" else cast(c, "bigint"))
        elif target.startswith("decimal"):
            c = cast(cast(c, "double"), target)
        else:
            c = cast(c, target)
        out.append(c.alias(name))
    return df.select(*out)


def surrogate_key(df: DataFrame, name: str = "songplay_id", base: Column | int | None = None) -> DataFrame:
    """Add a unique bigint per row, from ``base`` upwards (values are not dense).

    Uses ``monotonically_increasing_id``: no shuffle, no single-task step.  The
    ids are fixed once the rows are written; compute them in the stage that
    writes.
    """
    mid = F.monotonically_increasing_id()
    if base is not None:
        mid = mid + (base if isinstance(base, Column) else F.lit(base))
    return df.withColumn(name, mid)


def file_row_ordinal(df: DataFrame, file_col: str, block_col: str, seq_col: str,
                     name: str = "line_no", method: str = "offsets") -> DataFrame:
    """0-based position of each row within its file.

    ``method="window"`` ranks rows by (split, scan order) in a window per file:
    one scan, but the rows are shuffled by file.  That suits small data in many
    tiny files (a song catalogue), where opening each file twice costs more than
    shuffling the rows.

    ``method="offsets"`` (default) does not shuffle the rows, for large inputs
    in fewer, bigger files (activity logs):

    ``block_col`` is the start of the file split a row was read from and
    ``seq_col`` a ``monotonically_increasing_id`` taken at the scan; within a
    split it grows by one per row in read order.  A small aggregate gives, per
    split, its first id and row count; the counts of a file's earlier splits
    give the split's offset.  That table has one row per input split (input
    size over the split size), so it is broadcast to the rows, which are never
    shuffled or sorted.  Both sides scan the same files with the same split
    layout, so their ids agree.
    """
    if method == "window":
        w = Window.partitionBy(file_col).orderBy(block_col, seq_col)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
    return number_by_split(df, df, file_col, block_col, seq_col, name)


def number_by_split(rows: DataFrame, lines: DataFrame, file_col: str = "file_path", block_col: str = "split_start",
                    seq_col: str = "scan_id", name: str = "line_no") -> DataFrame:
    """``rows``, some of ``lines``, with their 0-based position among all lines of their file.

    The columns are those of :func:`file_row_ordinal`.  If ``lines`` is a stored table, the input is not read again.
    """
    splits = lines.groupBy(file_col, block_col).agg(F.min(seq_col).alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(file_col, block_col, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(offsets), [file_col, block_col])
            .withColumn(name, (F.col("_before") + F.col(seq_col) - F.col("_first")).cast("int"))
            .drop("_first", "_before"))
