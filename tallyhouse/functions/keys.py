"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """First 16 hex digits of SHA-256 over the parts joined by ``|``.

    NULL parts are skipped, so a composite with a NULL part hashes the rest.
    """
    return F.substring(F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256), 1, 16)
