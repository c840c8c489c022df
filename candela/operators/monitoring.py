"""Pipeline health: layer counts, load-test summaries, throughput and freshness.

Percentiles are taken at a stated 1-based rank over a (group, value)
histogram, so no group is ever sorted whole in one task; see
:func:`candela.functions.numbers.distribution_summary`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numbers import distribution_summary
from candela.functions.timecols import instant_micros, millis_between, minute_start, wallclock_micros

# Length of one load-test level, in seconds.
LEVEL_SECONDS = 20
# HTTP status of a successful request per load-test phase.
OK_STATUS = {"ingest": 202, "report_hit": 200, "report_miss": 200}
# Verdict thresholds: error percentage and p99 latency in ms.
INGEST_BREAK = (5, 1000)
INGEST_WARN = (1, 500)
REPORT_DEGRADED = {"report_hit": (1, 200), "report_miss": (1, 1000)}
# Consumer-lag change thresholds.
LAG_CRITICAL = 500
LAG_GROWING = 50
LAG_SHRINKING = -50


def _count(df: DataFrame, label: str, name: str = "layer") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias(name), "rows")


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named layer, one row per layer."""
    parts = [_count(df, name) for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_integrity(raw: DataFrame, stage: DataFrame, fact: DataFrame, runs: DataFrame) -> DataFrame:
    """Counts of four layers with a note: symbols held, or the share of successful jobs."""
    r = raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw_trades").alias("layer"), "rows", F.lit("-").alias("note"))

    def sym(df: DataFrame, name: str) -> DataFrame:
        a = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("_s"))
        return a.select(F.lit(name).alias("layer"), "rows", F.concat(F.col("_s").cast("string"), F.lit(" symbols")).alias("note"))

    j = runs.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "SUCCESS").alias("_ok")).select(
        F.lit("job_runs").alias("layer"),
        "rows",
        F.concat(F.col("_ok").cast("string"), F.lit("/"), F.col("rows").cast("string"), F.lit(" success")).alias("note"),
    )
    return r.unionByName(sym(stage, "bar_stage")).unionByName(sym(fact, "bar_fact")).unionByName(j)


def _int_div_pct(num: Column, den: Column, places: int) -> Column:
    """100 * num / den truncated to ``places`` decimals, in exact integer arithmetic."""
    scale = 10**places
    return (F.floor(num.cast("bigint") * 100 * scale / den)).cast("double") / scale


def _nearest_rank(n: Column, pct: int) -> Column:
    """1-based rank max(1, floor(n * pct / 100)), in integer arithmetic."""
    return F.greatest(F.lit(1), F.floor(n * pct / 100).cast("bigint"))


def _upper_rank_95(n: Column) -> Column:
    """1-based rank floor(n * 0.95) + 1, in integer arithmetic."""
    return F.floor(n * 95 / 100).cast("bigint") + 1


def latency_summary(log: DataFrame) -> DataFrame:
    """Per (run_id, phase, level): counts, error share, rate, latency stats and a verdict.

    Everything comes from one scan of the log, through a (level, latency)
    histogram.
    """
    keys = ["run_id", "phase", "level"]
    ok_expr = F.lit(False)
    for phase, code in OK_STATUS.items():
        ok_expr = F.when(F.col("phase") == phase, F.col("status_code") == code).otherwise(ok_expr)
    j = distribution_summary(
        log,
        keys,
        "latency_ms",
        {"p95_ms": _nearest_rank(F.col("n"), 95), "p99_ms": _nearest_rank(F.col("n"), 99)},
        counts={"total": F.lit(True), "ok": ok_expr},
    )
    j = j.withColumn("errors", F.col("total") - F.col("ok"))
    j = j.withColumn("error_pct", _int_div_pct(F.col("errors"), F.col("total"), 2))
    j = j.withColumn("rps", F.floor(F.col("total") * 10 / LEVEL_SECONDS).cast("double") / 10)
    return j.select(
        *keys, "total", "ok", "errors", "error_pct", "rps", "min_ms", "mean_ms", "p95_ms", "p99_ms", "max_ms",
        verdict(F.col("phase"), F.col("error_pct"), F.col("p99_ms")).alias("verdict"),
    )


def verdict(phase: Column, error_pct: Column, p99: Column) -> Column:
    """ok/warn/break for ingest levels, ok/degraded for report levels."""

    def over(x: Column, limit: float) -> Column:
        return F.coalesce(x > limit, F.lit(False))

    ingest = (
        F.when(over(error_pct, INGEST_BREAK[0]) | over(p99, INGEST_BREAK[1]), F.lit("break"))
        .when(over(error_pct, INGEST_WARN[0]) | over(p99, INGEST_WARN[1]), F.lit("warn"))
        .otherwise(F.lit("ok"))
    )
    out = F.when(phase == "ingest", ingest)
    for name, (err, lat) in REPORT_DEGRADED.items():
        out = out.when(phase == name, F.when(over(error_pct, err) | over(p99, lat), F.lit("degraded")).otherwise(F.lit("ok")))
    return out


def breaking_point(summary: DataFrame) -> DataFrame:
    """Per (run_id, phase): levels, first breaking level, last good level below it."""
    s = summary.select("run_id", "phase", "level", "verdict")
    bad = F.col("verdict").isin("break", "degraded")
    first = s.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("levels"), F.min(F.when(bad, F.col("level"))).alias("break_level")
    )
    j = s.join(first, ["run_id", "phase"], "inner")
    good = (F.col("verdict") == "ok") & (F.col("break_level").isNull() | (F.col("level") < F.col("break_level")))
    return j.groupBy("run_id", "phase").agg(
        F.first("levels").alias("levels"),
        F.first("break_level").alias("break_level"),
        F.max(F.when(good, F.col("level"))).alias("last_good_level"),
    )


def freshness_summary(samples: DataFrame) -> DataFrame:
    """Per stage: found samples, misses, and min/mean/p95/max of found delays."""
    found = F.col("found") & F.col("e2e_ms").isNotNull()
    j = distribution_summary(
        samples,
        ["stage"],
        "e2e_ms",
        {"p95_ms": _upper_rank_95(F.col("n"))},
        counts={"found_samples": found, "missed": F.col("found") == F.lit(False)},
        include=F.col("found"),
    )
    return j.select("stage", "found_samples", "missed", "min_ms", "mean_ms", "p95_ms", "max_ms")


def bar_freshness(stage: DataFrame) -> DataFrame:
    """Per day of time_bucket: bars and min/mean/p95/max of the write delay in ms."""
    end = wallclock_micros("time_bucket") + 60_000_000
    d = stage.select(
        F.to_date("time_bucket").alias("day"), millis_between(end, wallclock_micros("created_at")).alias("delay_ms")
    )
    j = distribution_summary(d, ["day"], "delay_ms", {"p95_ms": _upper_rank_95(F.col("n"))}, counts={"bars": F.lit(True)})
    return j.select("day", "bars", "min_ms", "mean_ms", "p95_ms", "max_ms")


def arrival_lateness(accepted: DataFrame) -> DataFrame:
    """Per event day: accepted trades and how late they reached the broker, in ms.

    ``accepted`` has one row per message with event_time and broker_ts; the
    broker time is an instant, read as UTC wall clock.
    """
    d = accepted.select(
        F.to_date("event_time").alias("day"),
        millis_between(wallclock_micros("event_time"), instant_micros("broker_ts")).alias("lateness_ms"),
    )
    j = distribution_summary(
        d,
        ["day"],
        "lateness_ms",
        {"p95_ms": _upper_rank_95(F.col("n"))},
        counts={"trades": F.lit(True), "over_hour": F.col("lateness_ms") > 3_600_000},
    )
    return j.select("day", "trades", "min_ms", "p95_ms", "max_ms", "over_hour")


def _readings(snapshots: DataFrame) -> DataFrame:
    """Distinct readings per (series, partition, ts), same-ts readings keeping the largest value."""
    return snapshots.groupBy("series", "partition", "ts").agg(F.max("value").alias("value"))


def throughput_rates(snapshots: DataFrame) -> DataFrame:
    """Rows per second between consecutive readings of each (series, partition).

    The previous reading is found in two levels so that a long-lived series is
    never ordered whole in one task: within each day of a series, and, for a
    day's first reading, the last reading of the series' previous non-empty
    day, taken from a window over one row per day.
    """
    keys = ["series", "partition"]
    r = _readings(snapshots).withColumn("_day", F.to_date("ts"))
    w_day = Window.partitionBy(*keys, "_day").orderBy("ts")
    r = r.withColumn("_prev", F.lag(F.struct("ts", "value")).over(w_day))
    last = r.groupBy(*keys, "_day").agg(F.max_by(F.struct("ts", "value"), F.col("ts")).alias("_last"))
    last = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")))
    carry = last.select(
        F.col("series").alias("_ls"), F.col("partition").alias("_lq"), F.col("_day").alias("_ld"), "_carry"
    )
    # A null partition is its own group, so the keys match null-safely.
    cond = (
        F.col("series").eqNullSafe(F.col("_ls"))
        & F.col("partition").eqNullSafe(F.col("_lq"))
        & (F.col("_day") == F.col("_ld"))
    )
    j = r.join(carry, cond, "left").select(
        "series", "partition", "ts", "value", F.coalesce(F.col("_prev"), F.col("_carry")).alias("_p")
    )
    j = j.where(F.col("_p").isNotNull())
    secs = (wallclock_micros("ts") - wallclock_micros(F.col("_p.ts"))).cast("double") / 1e6
    delta = F.col("value") - F.col("_p.value")
    return j.select(
        "series", "partition", "ts", F.col("_p.ts").alias("prev_ts"), delta.alias("delta"), (delta.cast("double") / secs).alias("rate")
    )


def peak_throughput(snapshots: DataFrame) -> DataFrame:
    """Peak rate of each (series, partition) with two or more readings, and when it was first reached."""
    rates = throughput_rates(snapshots)
    return rates.groupBy("series", "partition").agg(
        F.max("rate").alias("peak_rate"),
        F.min_by("ts", F.struct(-F.col("rate"), F.col("ts"))).alias("peak_ts"),
        (F.count(F.lit(1)) + 1).alias("readings"),
    )


def backlog_trend(snapshots: DataFrame, end_metric: str = "topic_end_offset", group_metric: str = "group_offset") -> DataFrame:
    """Consumer lag per (run, ts), summed over partitions, with its change labelled."""
    r = _readings(snapshots)
    r = r.select(
        F.regexp_extract("series", r"^(.*)/[^/]*$", 1).alias("run"),
        F.regexp_extract("series", r"/([^/]*)$", 1).alias("metric"),
        "partition",
        "ts",
        "value",
    ).where(F.col("metric").isin(end_metric, group_metric))
    per_part = r.groupBy("run", "ts", "partition").agg(
        F.max(F.when(F.col("metric") == end_metric, F.col("value"))).alias("_end"),
        F.max(F.when(F.col("metric") == group_metric, F.col("value"))).alias("_grp"),
    ).where(F.col("_end").isNotNull() & F.col("_grp").isNotNull())
    lag = per_part.groupBy("run", "ts").agg(F.sum(F.col("_end") - F.col("_grp")).cast("bigint").alias("lag"))
    w = Window.partitionBy("run").orderBy("ts")
    lag = lag.withColumn("change", F.col("lag") - F.lag("lag").over(w))
    trend = (
        F.when(F.col("change").isNull(), F.lit("stable"))
        .when(F.col("change") > LAG_CRITICAL, F.lit("critical"))
        .when(F.col("change") > LAG_GROWING, F.lit("growing"))
        .when(F.col("change") < LAG_SHRINKING, F.lit("shrinking"))
        .otherwise(F.lit("stable"))
    )
    return lag.select("run", "ts", "lag", "change", trend.alias("trend"))


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per (phase, level), from mergeable sketches.

    With ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    v = log.where(F.col("latency_ms").isNotNull())
    g = v.groupBy("phase", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return g.select("phase", "level", "n", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"))


def approx_distinct_buckets(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day: exact accepted trades and an estimate of distinct (symbol, minute) buckets."""
    d = accepted.select(
        F.to_date("event_time").alias("day"), F.concat_ws("|", "symbol", minute_start("event_time").cast("string")).alias("_b")
    )
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("trades"), F.approx_count_distinct("_b", rsd).alias("buckets_est")
    )
