"""Deterministic surrogate keys.

An id is a UUID-shaped md5 of the row's identity, so a retried task or a
re-run at the same time produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(*parts: Column | str) -> Column:
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")).cast("string") for p in parts]
    h = F.md5(F.concat_ws("\u001f", *cols))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
