"""Keys rendered as text, so that violations of every table share one column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(key: Sequence[str]) -> Column:
    """The key as decimal text; the parts of a composite key are joined by ``|``."""
    parts = [F.col(k).cast("string") for k in key]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
