"""Percentile boundaries of customer metrics, exact or approximate.

Exact rule: with ``n`` sorted non-NULL values, boundary ``k`` is the value at
one-based rank ``max(1, ceil(k * n / 100))``, computed in integers.

Exact selection stays distributed.  ``percentile_disc`` would gather every
distinct value of a group into one task; instead each wanted rank is located
by range refinement:

1. count the values of every group (and metric) per cell of a fixed
   signed-log grid, with one aggregate (partial aggregation, no sort), and
   keep the cell holding each wanted rank, narrowed to its own minimum and
   maximum;
2. while a kept cell is large, split it into equal sub-ranges on the same
   scale and count again;
3. once an interval holds at most ``finish_at`` values, count its distinct
   exact values and pick the rank among them.

Each pass shrinks an interval by about the bucket count, so a handful of
scans of the per-customer table suffice whatever its size.  Running counts
are windows over one group's cells (bounded by the grid or the bucket
count), and only one row per wanted rank crosses to the driver per pass.

Approximate mode uses ``percentile_approx`` (a Greenwald-Khanna sketch with
partial and final aggregation): one pass, rank error at most n / accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.config import ScoringConfig


def rank_of(k: int, n: int) -> int:
    """One-based rank of percentile boundary ``k`` among ``n`` values."""
    return max(1, (k * n + 99) // 100)


def _common_type(types) -> T.DataType:
    """A type every value column converts to exactly (decimal), else DOUBLE."""
    scale = 0
    for t in types:
        if isinstance(t, T.DecimalType):
            scale = max(scale, t.scale)
        elif not isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return T.DoubleType()
    return T.DecimalType(38, scale)


def _from_common(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(value)
    return value


def _signed_log(c):
    d = c.cast("double")
    return F.signum(d) * F.log1p(F.abs(d))


def _collect_rows(df: DataFrame) -> list[dict]:
    """Rows of a small, bounded frame as dicts, moved through Arrow."""
    return df.toArrow().to_pylist()


def select_ranks(
    values: DataFrame,
    specs: dict[str, Sequence[int]],
    by: Sequence[str] = (),
    resolution: int = 64,
    buckets: int = 1024,
    finish_at: int = 2048,
) -> tuple[dict, list]:
    """Exact boundary values of several columns per group, in shared passes.

    ``specs`` maps a column to the percents wanted from it.  Returns
    ``({(group_key, column, k): value}, group_keys)``.  The metric is handled
    as one more grouping column, so every pass scans ``values`` once for all
    columns.

    The first pass counts values per cell of a fixed signed-log grid
    (``resolution`` cells per unit of ln(1 + |x|)): its size is bounded by the
    value range, not by the row count, and it gives every group's count.  A
    running count over each group's cells (a window over at most a few
    thousand cells) locates the cell holding each wanted rank.  Later passes
    split a still-large cell into equal sub-ranges of the same scale; values
    equal to an interval's ends always land in its first and last sub-range,
    so each pass makes progress.  Only one row per wanted rank reaches the
    driver after each pass; group by columns with few values, such as run dates.
    """
    spark = values.sparkSession
    by = list(by)
    cols = list(specs)
    common = _common_type([values.schema[c].dataType for c in cols])
    # Passes run on the DOUBLE image of each value: the conversion never
    # reverses order, so counts by double range are exact.  The exact value
    # (_x) is only read when ranking the few values of a final cell.
    # Each metric keeps its exact value in its own column (_x0, _x1, ...) so
    # nothing is converted until a value survives the interval filter.
    exact_cols = [f"_x{i}" for i in range(len(cols))]
    integral = {
        i for i, c in enumerate(cols)
        if isinstance(values.schema[c].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    }

    def metric_rows(metrics):
        parts = [
            values.select(
                *by, F.lit(i).alias("_m"), F.col(cols[i]).cast("double").alias("_d"),
                *[
                    (F.col(cols[i]) if j == i else F.lit(None).cast(values.schema[cols[j]].dataType)).alias(x)
                    for j, x in enumerate(exact_cols)
                ],
            )
            for i in sorted(metrics)
        ]
        return reduce(lambda a, b: a.unionByName(b), parts).where(F.col("_d").isNotNull())

    v = metric_rows(range(len(cols)))
    by_fields = [values.schema[b] for b in by]
    keys = [*by, "_m"]

    wanted = spark.createDataFrame(
        [(m, int(k)) for m, c in enumerate(cols) for k in specs[c]], "_m INT, _k INT"
    )
    d = F.col("_d")
    log_grid = F.round(_signed_log(d) * F.lit(float(resolution))).cast("int")
    # Integer metrics below 4096 in magnitude get one cell per value, so
    # their ranks resolve exactly in this pass; beyond, a log grid continues
    # the order on both sides.
    wide = F.round((F.log(F.abs(d)) - F.lit(math.log(4096.0))) * F.lit(float(resolution))).cast("int")
    int_grid = (
        F.when(F.abs(d) < 4096, d.cast("int"))
        .when(d >= 4096, F.lit(4096) + wide)
        .otherwise(F.lit(-4096) - wide)
    )
    grid = F.when(F.col("_m").isin(list(integral)), int_grid).otherwise(log_grid) if integral else log_grid
    cells = v.groupBy(*keys, grid.alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_d").alias("_lo"), F.max("_d").alias("_hi")
    )
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cells.select(
        "*",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    ).join(F.broadcast(wanted), "_m")
    rank = F.greatest(F.lit(1).cast("long"), F.expr("(_k * _n + 99) div 100"))
    hits = ranked.withColumn("_rank", rank).where(
        (F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum"))
    )
    targets = [
        {"key": tuple(r[b] for b in by), "m": r["_m"], "k": r["_k"],
         "r": r["_rank"] - (r["_cum"] - r["_c"]), "lo": r["_lo"], "hi": r["_hi"], "c": r["_c"]}
        for r in _collect_rows(hits.select(*keys, "_k", "_rank", "_cum", "_c", "_lo", "_hi"))
    ]
    groups = {t["key"] for t in targets}

    interval_schema = T.StructType(
        by_fields
        + [T.StructField("_m", T.IntegerType()), T.StructField("_iid", T.IntegerType()),
           T.StructField("_ilo", T.DoubleType()), T.StructField("_ihi", T.DoubleType())]
    )

    def restrict(chosen):
        """Values inside the chosen targets' intervals, tagged with interval ids,
        and the frame of (target, interval, rank) rows.  Only the metrics of
        the chosen targets are scanned."""
        vm = metric_rows({t["m"] for _, t in chosen})
        ids: dict = {}
        for _, t in chosen:
            ids.setdefault((t["key"], t["m"], t["lo"], t["hi"]), len(ids))
        rows = [(*key, m, iid, lo, hi) for (key, m, lo, hi), iid in ids.items()]
        idf = spark.createDataFrame(rows, interval_schema)
        cond = F.col("_d").between(F.col("_ilo"), F.col("_ihi"))
        for b in keys:
            cond = cond & (vm[b] == idf[b])
        exact = F.coalesce(*[F.col(x).cast(common) for x in exact_cols])
        # One interval per wanted rank: sent to the values, which stay in place.
        joined = vm.join(F.broadcast(idf), cond).select(
            "_d", exact.alias("_x"), "_iid", "_ilo", "_ihi"
        )
        tdf = spark.createDataFrame(
            [(ti, ids[(t["key"], t["m"], t["lo"], t["hi"])], t["r"]) for ti, t in chosen],
            "_t INT, _iid INT, _r LONG",
        )
        return joined, tdf

    def locate(cells_df, order_col, tdf):
        """Per target: the cell of its interval (ordered) that holds its rank."""
        w = Window.partitionBy("_iid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
        cum = cells_df.withColumn("_cum", F.sum("_c").over(w))
        hit = cum.join(F.broadcast(tdf), "_iid").where(
            (F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum"))
        )
        return _collect_rows(hit.withColumn("_r2", F.col("_r") - (F.col("_cum") - F.col("_c"))))

    while True:
        chosen = [(i, t) for i, t in enumerate(targets) if t["lo"] != t["hi"] and t["c"] > finish_at]
        if not chosen:
            break
        joined, tdf = restrict(chosen)
        nb = buckets
        x, lo, hi = F.col("_d"), F.col("_ilo"), F.col("_ihi")
        lwidth = _signed_log(hi) - _signed_log(lo)
        pos = F.when(lwidth > 0, (_signed_log(x) - _signed_log(lo)) / lwidth).otherwise(
            (x - lo) / (hi - lo)
        )
        sub = F.least(F.lit(nb - 1), F.greatest(F.lit(0), F.floor(pos * nb))).cast("int")
        hist = joined.groupBy("_iid", sub.alias("_sb")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_d").alias("_smin"), F.max("_d").alias("_smax")
        )
        for row in locate(hist, "_sb", tdf):
            t = targets[row["_t"]]
            t["r"], t["lo"], t["hi"], t["c"] = row["_r2"], row["_smin"], row["_smax"], row["_c"]

    # An integer below 2^53 is exact as a double: a single-value cell is its value.
    for t in targets:
        if t["m"] in integral and t["lo"] == t["hi"] and abs(t["lo"]) < 2**53:
            t["value"] = int(t["lo"])
    # Final cells: rank the exact values (several may share one double).
    final = [(i, t) for i, t in enumerate(targets) if "value" not in t]
    if final:
        joined, tdf = restrict(final)
        exact_cells = joined.groupBy("_iid", "_x").agg(F.count(F.lit(1)).alias("_c"))
        for row in locate(exact_cells, "_x", tdf):
            targets[row["_t"]]["value"] = row["_x"]

    types = {i: values.schema[c].dataType for i, c in enumerate(cols)}
    found = {(t["key"], cols[t["m"]], t["k"]): _from_common(t["value"], types[t["m"]]) for t in targets}
    return found, sorted(groups, key=lambda g: tuple((x is None, x) for x in g))


def exact_quantiles(
    values: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = (33, 67),
) -> DataFrame:
    """``by..., k INT, <value_col>`` for each group and percent ``k``.

    NULL values are ignored; groups with no value give no rows.  ``values``
    is scanned once per refinement pass, so callers pass a materialized frame.
    """
    spark = values.sparkSession
    by = list(by)
    found, _ = select_ranks(values, {value_col: percents}, by)
    schema = T.StructType(
        [values.schema[b] for b in by]
        + [T.StructField("k", T.IntegerType(), False),
           T.StructField(value_col, values.schema[value_col].dataType)]
    )
    rows = [(*key, k, val) for (key, _, k), val in found.items()]
    return spark.createDataFrame(rows, schema)


def cutpoints(
    metrics: DataFrame,
    by: Sequence[str] = (),
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """``by..., r_low, r_high, m_low, m_high``: the four cut points per group.

    Recency cut points come from every group row; monetary ones from the
    non-NULL totals, the NULL-key row included.  A group with no monetary
    total has NULL monetary cut points.  Both metrics share the passes over
    the data: several in exact mode, one otherwise.
    """
    by = list(by)
    rl, rh = config.recency_percents
    ml, mh = config.monetary_percents
    if config.exact:
        spark = metrics.sparkSession
        found, groups = select_ranks(
            metrics, {"recency": sorted({rl, rh}), "monetary": sorted({ml, mh})}, by
        )
        schema = T.StructType(
            [metrics.schema[b] for b in by]
            + [T.StructField("r_low", metrics.schema["recency"].dataType),
               T.StructField("r_high", metrics.schema["recency"].dataType),
               T.StructField("m_low", metrics.schema["monetary"].dataType),
               T.StructField("m_high", metrics.schema["monetary"].dataType)]
        )
        rows = [
            (*g, found.get((g, "recency", rl)), found.get((g, "recency", rh)),
             found.get((g, "monetary", ml)), found.get((g, "monetary", mh)))
            for g in groups
        ]
        return spark.createDataFrame(rows, schema)
    sketches = metrics.groupBy(*by).agg(
        F.percentile_approx("recency", [rl / 100, rh / 100], config.approx_accuracy).alias("r"),
        F.percentile_approx("monetary", [ml / 100, mh / 100], config.approx_accuracy).alias("m"),
    )
    return sketches.select(
        *by,
        F.col("r")[0].alias("r_low"),
        F.col("r")[1].alias("r_high"),
        F.col("m")[0].alias("m_low"),
        F.col("m")[1].alias("m_high"),
    )
