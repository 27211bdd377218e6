"""Deterministic ids: the same request and position always get the same id, so a rerun
of a job produces the same rows instead of new random keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(namespace: str, *parts: Column) -> Column:
    """A uuid-shaped id from a SHA-256 of the namespace and the key parts."""
    digest = F.sha2(F.concat_ws("\u001f", F.lit(namespace), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                       F.substring(digest, 17, 4), F.substring(digest, 21, 12))
