"""Exact decimal arithmetic and rank-based percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_mean_price(price_sum: Column, count: Column) -> Column:
    """Unweighted mean of decimal prices, rounded once, half up, to four places.

    ``sum / count`` on decimals keeps 14 fraction digits, so rounding it to four
    is exact for any bar of fewer than five billion trades.  ``avg`` is not
    used: it rounds to eight places first, and rounding twice can move the
    fourth digit.
    """
    return F.round(price_sum / count.cast("decimal(20,0)"), 4).cast("decimal(18,4)")



def rounded_quotient(num: Column, den: Column) -> Column:
    """``num / den`` of whole decimals as a whole number, rounded once, halves away from zero.

    Null when ``den`` is 0.  The remainder is taken off before dividing, so the
    division is exact whatever scale Spark gives its result.
    """
    d = F.abs(F.nullif(den, F.lit(0))) * 2
    n = F.abs(num) * 2 + F.abs(den)
    size = ((n - n % d) / d).cast("decimal(38,0)")
    return F.when((num < 0) != (den < 0), -size).otherwise(size)


def round_half_up(x: Column, places: int) -> Column:
    """Round a double half up (away from zero on ties) to decimal places."""
    return F.round(x, places).cast("double")



def distribution_summary(
    df: DataFrame,
    keys: list[str],
    value: str,
    ranks: dict[str, Column],
    counts: dict[str, Column] | None = None,
    include: Column | None = None,
) -> DataFrame:
    """Counts, min, mean, max and rank percentiles per group, from one scan.

    Rows are first reduced to a (group, value) histogram by a partial
    aggregate; every output is then taken from the histogram, whose size is
    the number of distinct values per group.  ``counts`` maps output names to
    row conditions counted per group over all rows; the value statistics
    (``n``, ``min_ms``, ``max_ms``, ``mean_ms`` and the ``ranks``) use the rows
    with a non-null value for which ``include`` holds.  Groups with no such
    row get null statistics.
    """
    counts = counts or {}
    use = F.col(value).isNotNull() & (include if include is not None else F.lit(True))
    v = F.when(use, F.col(value))
    hist = df.groupBy(*keys, v.alias("_v")).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.count_if(c).alias(f"_c_{name}") for name, c in counts.items()]
    )
    w_group = Window.partitionBy(*keys)
    w_cum = w_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when(F.col("_v").isNotNull(), F.col("_cnt")).otherwise(F.lit(0))
    hist = hist.withColumn("_cum", F.sum(counted).over(w_cum)).withColumn("n", F.sum(counted).over(w_group))
    aggs = [F.sum(f"_c_{name}").cast("bigint").alias(name) for name in counts]
    aggs += [
        F.sum(counted).cast("bigint").alias("n"),
        F.min("_v").alias("min_ms"),
        F.max("_v").alias("max_ms"),
        F.try_divide(F.sum(F.col("_v") * F.col("_cnt")).cast("double"), F.sum(counted)).alias("mean_ms"),
    ]
    aggs += [F.min(F.when(F.col("_v").isNotNull() & (F.col("_cum") >= r), F.col("_v"))).alias(name) for name, r in ranks.items()]
    return hist.groupBy(*keys).agg(*aggs)
