"""Date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def completed_years(birth, as_of) -> Column:
    """Age in completed years at ``as_of``: the year difference, less one before the birthday.

    Someone born on 29 February is 22 on 2023-02-28 and 23 on 2023-03-01.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    a = F.lit(as_of).cast("date") if not hasattr(as_of, "alias") else as_of
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
