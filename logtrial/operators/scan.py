"""Ordered scans and top-k that stay distributed when one group is very large.

A plain ``Window.partitionBy(file).orderBy(line_no)`` puts a whole file into
one task.  :func:`running_aggregate` instead splits each group into blocks of
consecutive order values, runs the window inside each block, and adds the
prefix of the earlier blocks, which is a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def running_aggregates(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    specs: list[tuple[str, str, str]],
    inclusive: bool = True,
    bucket_size: int = 1 << 20,
) -> DataFrame:
    """Add running aggregates over earlier rows of each group, in one pass.

    ``specs`` holds ``(value_col, agg, out)`` triples; ``agg`` is ``sum``,
    ``count``, ``max`` or ``min``.  Rows are ordered by ``order_col`` (an
    integer, unique within the group); ``inclusive`` also takes the current
    row.  Nulls are ignored; with no qualifying row the result is null for
    ``max``/``min`` and 0 for ``sum``/``count``.
    """
    block = F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")
    with_block = df.withColumn("_block", block)
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*part_cols, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    w_blk = Window.partitionBy(*part_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)

    inner = with_block.select("*", *[_AGGS[a](v).over(w_in).alias(f"_in_{o}") for v, a, o in specs])
    totals = with_block.groupBy(*part_cols, "_block").agg(*[_AGGS[a](v).alias(f"_blk_{o}") for v, a, o in specs])
    prefix = totals.select(
        *part_cols,
        "_block",
        *[(F.sum if a in ("sum", "count") else _AGGS[a])(f"_blk_{o}").over(w_blk).alias(f"_pre_{o}") for _, a, o in specs],
    )
    joined = inner.join(prefix, [*part_cols, "_block"], "left")
    outs = []
    for _, a, o in specs:
        pre, cur = F.col(f"_pre_{o}"), F.col(f"_in_{o}")
        if a in ("sum", "count"):
            outs.append((F.coalesce(pre, F.lit(0)) + F.coalesce(cur, F.lit(0))).alias(o))
        elif a == "max":
            outs.append(F.greatest(pre, cur).alias(o))
        else:
            outs.append(F.least(pre, cur).alias(o))
    return joined.select(*df.columns, *outs)


def running_aggregate(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    value_col: str,
    agg: str = "sum",
    inclusive: bool = True,
    bucket_size: int = 1 << 20,
    out: str = "running",
) -> DataFrame:
    """Single-column form of :func:`running_aggregates`."""
    return running_aggregates(df, part_cols, order_col, [(value_col, agg, out)], inclusive, bucket_size)


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most ``k`` rows per group.
    """
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    # Global top-k: a sorted limit takes the k best of each partition first.
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def fence(df: DataFrame) -> DataFrame:
    """``df`` unchanged, re-emitted through a one-row-per-row ``inline`` generator.

    Catalyst pushes a filter below projections and aggregates by inlining the
    expressions it references, so a filter on a parsed or aggregated column
    can end up re-running an expensive parser or regex on every input line.
    A filter on a generator's output is never pushed below the generator, so
    filters written after ``fence`` run on exactly these rows.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
