"""Exact global ranking without an unpartitioned window.

``ntile``, ``percent_rank`` and running totals over a whole table normally
need a window with no ``PARTITION BY``, which sends every row to one task. Here
the ordered rows are cut into balanced buckets at sampled key boundaries
(fixed as literals, so every evaluation agrees), each bucket is ranked by its
own window partition, and small per-bucket counts and sums turn local
positions into global ones.

The order must be total: callers add a unique tie-break (such as the customer
id) or group equal values first and pass the group size as a weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import conf_int, materialize

ROWS_PER_BUCKET_CONF = "tillroll.ranking.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
SAMPLES_PER_BUCKET = 64
SAMPLE_SEED = 20_211_201


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order.

    ``nulls_first`` defaults as in PostgreSQL: ascending puts NULLs last,
    descending puts them first. Descending order needs a numeric column.
    """

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return self.descending if self.nulls_first is None else self.nulls_first


@dataclass(frozen=True)
class Ranked:
    """Result of :func:`global_positions`."""

    frame: DataFrame
    rows: int
    total_weight: object


def _neutral(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    return F.lit(0).cast(dtype)


def _key_columns(df: DataFrame, keys: list[SortKey]) -> list[tuple[str, Column, T.DataType]]:
    """Ascending, NULL-free expressions whose lexicographic order is the sort order."""
    out = []
    for i, key in enumerate(keys):
        col = F.col(key.column)
        dtype = df.schema[key.column].dataType
        # A boolean that sorts NULLs to the requested end.
        flag = col.isNotNull() if key.nulls_go_first else col.isNull()
        value = F.coalesce(col, _neutral(dtype))
        if key.descending:
            if not isinstance(dtype, T.NumericType):
                raise TypeError(f"descending order needs a numeric column: {key.column}")
            value = -value
        out.append((f"_rk{i}_null", flag, T.BooleanType()))
        out.append((f"_rk{i}_value", value, dtype))
    return out


def _at_or_after(names: list[str], cut: tuple) -> Column:
    """Lexicographic ``(names...) >= cut`` over NULL-free key columns."""
    expr = None
    for name, value in reversed(list(zip(names, cut))):
        lit = F.lit(value)
        col = F.col(name)
        expr = (col >= lit) if expr is None else ((col > lit) | ((col == lit) & expr))
    return expr


def _bucket_expr(names: list[str], cuts: list[tuple], lo: int = 0, hi: int | None = None) -> Column:
    """Number of cut points at or below the row's key, as a binary-search CASE."""
    if hi is None:
        hi = len(cuts)
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(
        _at_or_after(names, cuts[mid]), _bucket_expr(names, cuts, mid + 1, hi)
    ).otherwise(_bucket_expr(names, cuts, lo, mid))


def global_positions(
    df: DataFrame,
    keys: list[SortKey],
    weight: str | None = None,
    position_col: str = "position",
    running_col: str = "running_weight",
    materialized: bool = False,
) -> Ranked:
    """Add the 1-based ``position`` of each row in the total order of ``keys``.

    With ``weight``, also add the running sum of that column through the row.
    Returns the frame, the row count and the total weight. The input is
    checkpointed first (unless ``materialized`` says it already is), so the
    counting, sampling and ranking passes all see the same rows.
    """
    spark = df.sparkSession
    rows_per_bucket = conf_int(spark, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET)
    base = df if materialized else materialize(df)
    key_cols = _key_columns(base, keys)
    names = [name for name, _, _ in key_cols]
    keyed = base.withColumns({name: expr for name, expr, _ in key_cols})
    weight_expr = F.col(weight) if weight else F.lit(0)

    totals = keyed.agg(F.count(F.lit(1)).alias("rows"), F.sum(weight_expr).alias("weight")).first()
    n = totals["rows"]
    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(n / rows_per_bucket))
    cuts: list[tuple] = []
    if buckets > 1 and n:
        fraction = min(1.0, buckets * SAMPLES_PER_BUCKET / n)
        sample = (
            keyed.select(*names).sample(fraction=fraction, seed=SAMPLE_SEED).orderBy(*names).collect()
        )
        picked = [tuple(sample[(len(sample) * j) // buckets]) for j in range(1, buckets)] if sample else []
        cuts = sorted(set(picked))
    bucketed = keyed.withColumn("_rk_bucket", _bucket_expr(names, cuts))

    stats = (
        bucketed.groupBy("_rk_bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(weight_expr).alias("weight"))
        .collect()
    )
    by_bucket = {row["_rk_bucket"]: row for row in stats}
    row_offsets, weight_offsets = [], []
    rows_before, weight_before = 0, None
    for b in range(len(cuts) + 1):
        row_offsets.append(rows_before)
        weight_offsets.append(weight_before)
        row = by_bucket.get(b)
        if row is not None:
            rows_before += row["rows"]
            if row["weight"] is not None:
                weight_before = row["weight"] if weight_before is None else weight_before + row["weight"]
    total_weight = weight_before

    ordered = Window.partitionBy("_rk_bucket").orderBy(*names)
    offset_rows = F.element_at(F.array(*[F.lit(o) for o in row_offsets]), F.col("_rk_bucket") + 1)
    result = bucketed.withColumn(position_col, (offset_rows + F.row_number().over(ordered)).cast("long"))
    if weight:
        wtype = base.schema[weight].dataType
        offsets = [F.lit(0 if o is None else o).cast(wtype) for o in weight_offsets]
        offset_weight = F.element_at(F.array(*offsets), F.col("_rk_bucket") + 1)
        running = F.sum(weight_expr).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        result = result.withColumn(running_col, offset_weight + F.coalesce(running, F.lit(0).cast(wtype)))
    result = result.drop("_rk_bucket", *names)
    return Ranked(result, n, total_weight)


def ntile_of(position: Column, n: int, k: int) -> Column:
    """NTILE(k) from a 1-based position among ``n`` rows; larger groups first."""
    q, r = divmod(n, k)
    if q == 0:
        return position.cast("int")
    big = r * (q + 1)
    return F.when(
        position <= big, F.floor((position - 1) / (q + 1)) + 1
    ).otherwise(F.floor((position - 1 - big) / q) + r + 1).cast("int")


def with_ntile(df: DataFrame, keys: list[SortKey], k: int, out: str, materialized: bool = False) -> DataFrame:
    """Add ``out`` = NTILE(k) over the whole frame in the order of ``keys``."""
    ranked = global_positions(df, keys, position_col="_ntile_pos", materialized=materialized)
    return ranked.frame.withColumn(out, ntile_of(F.col("_ntile_pos"), ranked.rows, k)).drop("_ntile_pos")


def with_ntiles_by(df: DataFrame, group: str, keys: list[SortKey], tiles: dict[str, int]) -> DataFrame:
    """Add NTILE(k) within each of few groups for every ``{name: k}`` of ``tiles``.

    All groups are ranked at once: a row's place in its group is its global
    position after the rows of smaller groups. ``df`` must be materialized.
    """
    ranked = global_positions(df, [SortKey(group), *keys], position_col="_ntile_pos", materialized=True).frame
    before = F.sum("_ntile_rows").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_ntile_rows")).withColumn("_ntile_before", F.coalesce(before, F.lit(0)))
    placed = ranked.join(sizes, group)
    position, rows = F.col("_ntile_pos") - F.col("_ntile_before"), F.col("_ntile_rows")
    tile = {}
    for name, k in tiles.items():
        small = F.floor(rows / k)
        large = (rows % k) * (small + 1)
        after = F.floor((position - 1 - large) / F.greatest(small, F.lit(1))) + rows % k + 1
        tile[name] = F.when(position <= large, F.floor((position - 1) / (small + 1)) + 1).otherwise(after).cast("int")
    return placed.withColumns(tile).drop("_ntile_pos", "_ntile_rows", "_ntile_before")


def exact_quantiles(values: DataFrame, column: str, probabilities: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles of a numeric column, NULLs skipped.

    Equal values are grouped first, so a value held by a third of all rows is
    one row of the ranking. Only the few values at the wanted positions reach
    the driver.
    """
    grouped = (
        values.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_q_value"))
        .agg(F.count(F.lit(1)).alias("_q_rows"))
    )
    ranked = global_positions(grouped, [SortKey("_q_value")], weight="_q_rows", running_col="_q_through")
    n = ranked.total_weight or 0
    if n == 0:
        return [None for _ in probabilities]
    wanted = {}
    for p in probabilities:
        h = (n - 1) * p
        wanted[p] = (h, math.floor(h), math.ceil(h))
    indexes = sorted({i for _, lo, hi in wanted.values() for i in (lo, hi)})
    frame = ranked.frame
    hit = reduce(
        lambda a, b: a | b,
        [(F.col("_q_through") - F.col("_q_rows") <= i) & (F.lit(i) < F.col("_q_through")) for i in indexes],
    )
    found = frame.where(hit).select("_q_value", "_q_rows", "_q_through").collect()
    value_at = {}
    for i in indexes:
        for row in found:
            if row["_q_through"] - row["_q_rows"] <= i < row["_q_through"]:
                value_at[i] = float(row["_q_value"])
    out = []
    for p in probabilities:
        h, lo, hi = wanted[p]
        out.append(value_at[lo] + (h - lo) * (value_at[hi] - value_at[lo]))
    return out
