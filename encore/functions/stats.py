"""Exact order statistics that stay distributed.

Quantiles are read off a histogram of distinct values (one row per value, built with
map-side partial aggregation), so the ordered pass runs over distinct values, not over
rows. The global rank uses block offsets so no window ever holds all items in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A table of distinct rows may carry the number of copies of each row in this column;
# counts and histograms then weight each row by it.
COPIES = "_copies"


def row_weight(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def weighted_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Rows meeting `condition` (all rows when None), counting copies when present."""
    if COPIES not in df.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    weight = F.col(COPIES) if condition is None else F.when(condition, F.col(COPIES))
    return F.coalesce(F.sum(weight), F.lit(0)).cast("long")


def value_histogram(df: DataFrame, value: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Rows per distinct non-null value (per group): columns *groups, value, _n."""
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(weighted_count(df).alias("_n"))


def _cumulative(hist: DataFrame, value: str, groups: tuple[str, ...]) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(value)
    everything = Window.partitionBy(*groups)
    return hist.withColumns(
        {
            "_upto": F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_total": F.sum("_n").over(everything),
        }
    )


def nearest_rank(df: DataFrame, value: str, q: float, alias: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Nearest-rank quantile: the value at 0-based position floor((n - 1) q + 0.5).

    With no groups the result is exactly one row (NULL when there are no values).
    """
    return nearest_rank_of_histogram(value_histogram(df, value, groups), value, q, alias, groups)


def nearest_rank_of_histogram(
    hist: DataFrame, value: str, q: float, alias: str, groups: tuple[str, ...] = ()
) -> DataFrame:
    """Nearest-rank quantile from a histogram of (value, _n) rows, which may be a sum of
    histograms of several parts of the data."""
    ranked = _cumulative(hist, value, groups)
    position = F.floor((F.col("_total") - 1).cast("double") * F.lit(float(q)) + F.lit(0.5))
    picked = F.min(F.when(F.col("_upto") > position, F.col(value)))
    return ranked.groupBy(*groups).agg(picked.alias(alias))


def interpolated_quantiles(
    df: DataFrame, value: str, qs: dict[str, float], groups: tuple[str, ...] = (), buckets: int = 1 << 12
) -> DataFrame:
    """Linear-interpolation quantiles at position (n - 1) q, plus the count `n`.

    One row per group that has values. The values of a group are first counted in
    `buckets` equal-width buckets between its minimum and maximum; the ordered pass runs
    over bucket counts, which finds the bucket and offset of every wanted position, and
    only those few buckets are then ordered by their distinct values. No task orders all
    values of a group.
    """
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    ranges = vals.groupBy(*groups).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("n"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / width * buckets), F.lit(buckets - 1))).otherwise(0)
    keyed = vals.join(ranges, list(groups), "inner").withColumn("_b", bucket.cast("long")).select(*groups, "_b", "_v")
    counts = keyed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*groups).orderBy("_b")
    counts = counts.withColumn("_upto", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    counts = counts.withColumn("_before", F.col("_upto") - F.col("_c"))
    # All positions are looked for in one pass over the bucket counts.
    wanted = []
    for name, q in qs.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(float(q))
        wanted += [F.struct(F.lit(f"{name}_{side}").alias("_tag"), p.alias("_p")) for side, p in (("lo", F.floor(pos)), ("hi", F.ceil(pos)))]
    counts = counts.join(ranges.select(*groups, "n"), list(groups)) if groups else counts.crossJoin(ranges.select("n"))
    targets = (
        counts.select(*groups, "_b", "_before", "_upto", F.inline(F.array(*wanted)))
        .where((F.col("_before") <= F.col("_p")) & (F.col("_p") < F.col("_upto")))
        .select(*groups, "_b", (F.col("_p") - F.col("_before")).alias("_offset"), "_tag")
    )
    # Distinct values of the target buckets only, with running counts inside each bucket.
    in_targets = keyed.join(targets.select(*groups, "_b").distinct(), [*groups, "_b"], "left_semi")
    hist = in_targets.groupBy(*groups, "_b", "_v").agg(F.count(F.lit(1)).alias("_n"))
    inner = Window.partitionBy(*groups, "_b").orderBy("_v")
    hist = hist.withColumn("_upto_v", F.sum("_n").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    picked = (
        hist.join(targets, [*groups, "_b"], "inner")
        .where(F.col("_upto_v") > F.col("_offset"))
        .groupBy(*groups, "_tag")
        .agg(F.min("_v").alias("_val"))
    )
    out = ranges.select(*groups, "n")
    values = picked.groupBy(*groups).pivot("_tag", [f"{n}_{side}" for n in qs for side in ("lo", "hi")]).agg(F.first("_val"))
    out = out.join(values, list(groups), "inner") if groups else out.crossJoin(values)
    for name, q in qs.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(float(q))
        frac = pos - F.floor(pos)
        out = out.withColumn(name, F.col(f"{name}_lo") + (F.col(f"{name}_hi") - F.col(f"{name}_lo")) * frac)
    return out.select(*groups, "n", *qs.keys())


def global_rank(
    df: DataFrame, desc_col: str, asc_col: str, rank_col: str = "rank", block_width: int = 1 << 16
) -> DataFrame:
    """1-based rank of every row by `desc_col` descending, then `asc_col` ascending.

    Rows fall in blocks (desc value, asc value div block_width). Block sizes are prefix
    summed in one small ordered pass over blocks, joined back, and a row_number inside
    each block (at most block_width rows) finishes the rank. Also adds `_items`, the
    number of ranked rows, so callers can derive rank cut-offs without another action.
    Both key columns must be non-null.
    """
    blk = F.expr(f"`{asc_col}` div {int(block_width)}")
    keyed = df.withColumn("_blk", blk)
    blocks = keyed.groupBy(desc_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(desc_col).desc(), F.col("_blk").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        desc_col,
        "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_items"),
    )
    within = Window.partitionBy(desc_col, "_blk").orderBy(F.col(asc_col).asc())
    return (
        keyed.join(blocks, [desc_col, "_blk"], "inner")
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
        .drop("_blk", "_offset")
    )


def top_share_ends(df: DataFrame, desc_col: str, asc_col: str, shares: dict[str, int], block_width: int = 1 << 16) -> DataFrame:
    """One row: the last row of the first max(1, ceil(N / k)) rows, for each name and k in `shares`.

    Rows are in the order of `global_rank` and each end is a struct of its two columns. Only the
    block that an end lies in is ordered, and no row is shuffled with its other columns. The
    cut-offs use integer arithmetic, (N + k - 1) div k, so they are exact for any N.
    """
    keyed = df.select(desc_col, asc_col, F.expr(f"`{asc_col}` div {int(block_width)}").alias("_blk"))
    before = Window.orderBy(F.col(desc_col).desc(), F.col("_blk").asc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = keyed.groupBy(desc_col, "_blk").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(desc_col).alias("_desc"), F.col("_blk").alias("_in"), "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_items"),
    )
    ends = [F.struct(F.lit(name).alias("_end"), F.expr(f"greatest(1, (_items + {k - 1}) div {k}) - _offset").alias("_nth")) for name, k in shares.items()]
    wanted = blocks.select("_desc", "_in", "_n", F.inline(F.array(*ends))).where("_nth BETWEEN 1 AND _n")
    within = Window.partitionBy("_end").orderBy(F.col(asc_col).asc())
    found = (
        keyed.join(F.broadcast(wanted), (F.col(desc_col) == F.col("_desc")) & F.col("_blk").eqNullSafe(F.col("_in")))
        .withColumn("_at", F.row_number().over(within))
        .where("_at = _nth")
    )
    return found.agg(*(F.max(F.when(F.col("_end") == name, F.struct(desc_col, asc_col))).alias(name) for name in shares))


def one_row_stack(row: DataFrame, entries: list[tuple], names: list[str]) -> DataFrame:
    """Turn a one-row frame of measures into labelled rows with `stack`.

    Each entry is a tuple of SQL expressions (literals or column names of `row`).
    """
    body = ", ".join(", ".join(e) for e in entries)
    return row.selectExpr(f"stack({len(entries)}, {body}) as ({', '.join(names)})")


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
