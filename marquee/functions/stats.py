"""Exact aggregate finishing expressions.

Means are carried as an integer sum plus a count, so partial
aggregation can combine them across partitions and across a join, and the
final rounding is done once, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AVG_TYPE = DecimalType(3, 2)


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean of non-negative integer scores, rounded half away from zero to
    two decimals, as DECIMAL(3,2); null when ``count`` is 0.

    hundredths = (200 * total + count) div (2 * count) is the exactly rounded
    mean in hundredths for non-negative totals.
    """
    total = total.cast("long")
    count = count.cast("long")
    numerator = total * 200 + count
    denominator = count * 2
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(
        count > 0,
        (hundredths.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast(AVG_TYPE),
    )
