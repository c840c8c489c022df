"""As-of lookups: for each moment of one table, the nearest row in time of another.

Both tables are merged in time order, so no moment is paired with more than
one row.  The merge is cut into days.  A day without an answer of its own takes
that of the nearest day which has one; only one row per day is ordered for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(
    moments: DataFrame, at: Column, known: DataFrame, known_at: Column, value: Column, name: str, by: tuple[str, ...] = (), later: bool = False
) -> DataFrame:
    """``moments`` with a column ``name``: ``value`` of the last row of ``known`` at or before each moment.

    With ``later`` it is the first row at or after it.  Rows have to agree in
    the columns ``by``, which both tables have.  Of several rows at one time,
    the largest value counts, the smallest with ``later``.  Without such a row,
    or for a null moment, the column is null.
    """
    ahead = F.desc if later else F.asc
    asked = moments.select(*by, at.alias("_at"), F.struct(*moments.columns).alias("_moment"))
    rows = asked.unionByName(known.where(known_at.isNotNull()).select(*by, known_at.alias("_at"), value.alias("_value")), allowMissingColumns=True)
    rows = rows.withColumn("_day", F.to_date("_at")).withColumn("_asks", F.col("_moment").isNotNull())

    # Known rows come before the moments at the same time.
    so_far = Window.partitionBy(*by, "_day").orderBy(ahead("_at"), "_asks", ahead("_value")).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("_found", F.last("_value", ignorenulls=True).over(so_far)).where("_asks").drop("_value", "_asks")

    end = F.struct("_at", "_value")
    of_day = rows.groupBy(*by, "_day").agg((F.min if later else F.max)(F.when(~F.col("_asks"), end)).alias("_end"))
    days_before = Window.partitionBy(*by).orderBy(ahead("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = of_day.select(
        *[F.col(c).alias(f"_by_{c}") for c in by], F.col("_day").alias("_of_day"), F.last("_end", ignorenulls=True).over(days_before)["_value"].alias("_carried")
    )
    same = F.col("_day") == F.col("_of_day")
    for c in by:
        same &= F.col(c) == F.col(f"_by_{c}")
    found = F.when(F.col("_at").isNotNull(), F.coalesce("_found", "_carried"))
    return within.join(carried, same, "left").select("_moment.*", found.alias(name))


def resolve_ranges(ranges: DataFrame, dim: DataFrame) -> DataFrame:
    """``ranges`` (start, end and other columns) with ``lo_ts``, the first known minute in or after it, and ``hi_ts``, the last up to its end."""
    ts = F.col("ts")
    first = nearest_in_time(ranges, F.col("start"), dim, ts, ts, "lo_ts", later=True)
    return nearest_in_time(first, F.col("end"), dim, ts, ts, "hi_ts")


def summary_bars(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """One bar for each of ``requests`` (request_id, symbol, start, end) over the minutes from start to end, both included.

    ``facts`` carry their minute as ``ts``.  Whole days are summed up once for
    all requests; only the first and the last day of a range are read by minute.
    Requests without a match have no row.
    """
    def bar(n: Column | str) -> list[Column]:
        return [
            F.sum(n).cast("bigint").alias("bars"),
            F.min_by("open_price", "first_id").alias("open_price"), F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"), F.max_by("close_price", "last_id").alias("close_price"),
            F.sum("total_volume").cast("bigint").alias("total_volume"), F.sum("trade_count").cast("bigint").alias("trade_count"),
            F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"),
        ]

    minutes = facts.select(
        "symbol", F.to_date("ts").alias("day"), "ts", F.lit(1).alias("bars"), F.col("time_id").alias("first_id"), F.col("time_id").alias("last_id"),
        "open_price", "max_price", "min_price", "close_price", "total_volume", "trade_count",
    )
    days = minutes.groupBy("symbol", "day").agg(*bar("bars"))
    first, last = F.to_date("start"), F.to_date("end")
    asked = requests.where("start <= end").select("request_id", "symbol", "start", "end", F.explode(F.sequence(first, last)).alias("day"))
    # A range has many more rows by day than the planner expects, so it must not be the side that is broadcast.
    asked = asked.hint("merge")
    at_edge = (F.col("day") == first) | (F.col("day") == last)
    inner = asked.where(~at_edge).join(days, ["symbol", "day"]).select("request_id", *days.columns[2:])
    edges = asked.where(at_edge).join(minutes, ["symbol", "day"]).where("ts between start and end").select("request_id", *days.columns[2:])
    return inner.unionByName(edges).groupBy("request_id").agg(*bar("bars")).drop("first_id", "last_id")
