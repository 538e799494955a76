"""Shards cut from a Hilbert curve, so that each holds a small box of the metadata space."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import pinned, without
from tidemark.llm.ordering import with_running_totals

LEVELS = 5  # bits for each dimension


def _code(df: DataFrame, dimension: str) -> Column:
    """A number in the order of the column; of a text, its first six bytes."""
    value = F.col(dimension)
    if isinstance(df.schema[dimension].dataType, T.StringType):
        start = F.rpad(F.substring(F.hex(F.encode(F.coalesce(value, F.lit("")), "UTF-8")), 1, 12), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    return value.cast("double")


def quantised(df: DataFrame, dimensions: Sequence[str], levels: int = LEVELS) -> dict[str, Column]:
    """Each dimension as a whole number of ``levels`` bits; the cells hold similar numbers of rows.

    The borders are approximate quantiles over all rows. Nulls and NaN go to cell 0.
    """
    parts = 1 << levels
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    codes = {d: _code(df, d) for d in dimensions}
    borders = df.agg(
        *[F.percentile_approx(F.when(~F.isnan(c), c), shares, 10_000).alias(f"b{i}") for i, c in enumerate(codes.values())]
    ).first()
    cells = {}
    for (name, code), limits in zip(codes.items(), borders, strict=True):
        limits = sorted(set(limits or []))  # a value that fills several cells takes one
        cells[name] = F.when(code.isNull() | F.isnan(code), 0).otherwise(_borders_below(code, limits)).cast("int")
    return cells


def _borders_below(code: Column, limits: Sequence[float]) -> Column:
    """How many of the limits the code exceeds; the one-element array has the code computed once."""
    borders = F.array(*map(F.lit, limits)).cast("array<double>")
    return F.transform(F.array(code), lambda c: F.size(F.filter(borders, lambda limit: c > limit)))[0]


def cube_corners(cells: Sequence[Column], levels: int = LEVELS) -> Column:
    """An array with one number per level, from the highest: that level's bit of every dimension."""
    return F.array(
        *[
            reduce(
                lambda a, b: a.bitwiseOR(b),
                [F.shiftleft(F.shiftright(c, level).bitwiseAND(F.lit(1)), i) for i, c in enumerate(cells)],
            )
            for level in range(levels - 1, -1, -1)
        ]
    )


def hilbert_index(corners: str, dimensions: int) -> Column:
    """The place on the Hilbert curve of a cell, whose ``cube_corners`` are in the column named, as a long.

    Each step turns the corner into the curve's present pose (entry corner and axis), and
    reads off its place on the curve and the pose inside it.
    """
    n, size = dimensions, 1 << dimensions
    gray = [i ^ (i >> 1) for i in range(size)]
    place_of = [gray.index(i) for i in range(size)]
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, size)]

    def final_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    axis = [0] + [final_ones(i if i % 2 else i - 1) % n for i in range(1, size)]

    def table(values: Sequence[int]) -> str:
        return f"array({', '.join(map(str, values))})"

    def turned(value: str, towards: str, back: str) -> str:
        """The n bits of a value, rotated by one more than the present axis."""
        by = f"((s.axis + 1) % {n})"
        return f"(({towards}({value}, {by}) | {back}({value}, {n} - {by})) & {size - 1})"

    place = f"{table(place_of)}[{turned('(x ^ s.entry)', 'shiftright', 'shiftleft')}]"
    return F.expr(
        f"""aggregate({corners}, named_struct('h', 0L, 'entry', 0, 'axis', 0),
          (s, x) -> transform(array({place}), w -> named_struct(
            'h', s.h * {size} + w,
            'entry', s.entry ^ {turned(f"{table(entry)}[w]", "shiftleft", "shiftright")},
            'axis', (s.axis + {table(axis)}[w] + 1) % {n}))[0],
          s -> s.h)"""
    )


def hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], size: str, shards: int, levels: int = LEVELS
) -> DataFrame:
    """Put every row in one of ``shards`` shards of nearly equal total ``size``, along a Hilbert curve.

    Adds ``curve`` (the row's place on the curve over the quantised ``dimensions``), ``shard``
    (from 0) and ``slot`` (from 0 without gaps, in curve order). A shard is one run of the
    curve, so its minimum and maximum of each dimension are close together, and a reader that
    filters on any of them can skip most shards. A shard's total misses the mean by at most
    the largest row. Sizes must not be null or negative.

    Rows of equal dimensions are told apart by a hash of the row and its place in the input,
    so a value that a third of all rows share spreads over as many shards as its size asks
    for. The rows are shuffled twice: pass keys and metadata, and join the payload by shard
    and slot. Input columns named like a result are replaced.
    """
    df = without(df, ["curve", "shard", "slot", "position", "before"])
    cells = list(quantised(df, dimensions, levels).values())
    placed = pinned(df, _corners=cube_corners(cells, levels)).select(
        *df.columns,
        hilbert_index("_corners", len(dimensions)).alias("curve"),
        F.xxhash64(*dimensions).alias("_tie"),
        F.monotonically_increasing_id().alias("_row"),
    )
    ordered = with_running_totals(placed, ["curve", "_tie", "_row"], size)
    total = df.agg(F.sum(size)).first()[0] or 0
    # A row belongs where its middle lies; rows of no size at all go to the first shard.
    middle = (F.col("before") * 2 + F.col(size)) * shards / F.lit(max(2 * total, 1))
    dealt = ordered.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    starts = dealt.groupBy("shard").agg(F.min("position").alias("_start"))
    return (
        dealt.join(F.broadcast(starts), "shard")  # a row per shard
        .withColumn("slot", F.col("position") - F.col("_start"))
        .select(*df.columns, "curve", "shard", "slot")
    )
