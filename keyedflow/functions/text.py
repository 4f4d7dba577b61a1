"""Fixed text renderings of join pairs and co-groups, one line per pair or group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_pair_line(key: Column | str, left_ms: Column | str, right_ms: Column | str) -> Column:
    """``(key,left_ms)-(key,right_ms)``, times in epoch milliseconds."""
    key, left_ms, right_ms = _col(key), _col(left_ms), _col(right_ms)
    return F.concat(F.lit("("), key, F.lit(","), left_ms.cast("string"), F.lit(")-("),
                    key, F.lit(","), right_ms.cast("string"), F.lit(")"))


def cogroup_line(key: Column | str, left_ms: Column | str, right_ms: Column | str) -> Column:
    """``1:`` then ``(key,ms),`` per left time, ``;----2``, then the same per right time.

    ``left_ms`` and ``right_ms`` are arrays of epoch milliseconds, already in
    the order they should print.
    """
    key = _col(key)

    def side(ms: Column) -> Column:
        parts = F.transform(_col(ms), lambda m: F.concat(F.lit("("), key, F.lit(","),
                                                        m.cast("string"), F.lit("),")))
        return F.array_join(parts, "")

    return F.concat(F.lit("1:"), side(left_ms), F.lit(";----2"), side(right_ms))
