"""Shards of equal row count, cut from a Hilbert curve over several columns.

Rows that are close in *all* chosen columns get close places on the curve, so
each shard covers a small box of values and a reader that filters on any of the
columns can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gdreg.llm.columns import stored

#: Bits of a value in ``monotonically_increasing_id`` that count rows in a partition.
_ROW_BITS = 33


def _gray(i: int) -> int:
    return i ^ (i >> 1)


def hilbert_steps(dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine: ``digit`` and ``next state`` by state and corner.

    A state is a pair (entry corner, direction) of a sub-cube; entry
    ``state * 2**dims + corner`` of the lists tells which sub-cube in curve
    order lies at that corner and in which state it is crossed.
    """
    corners, mask = 1 << dims, (1 << dims) - 1
    order = {_gray(i): i for i in range(corners)}

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    def trailing_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    digits, following = [], []
    for state in range(corners * dims):
        entry, direction = divmod(state, dims)
        for corner in range(corners):
            w = order[turn(corner ^ entry, dims - direction - 1)]
            start = 0 if w == 0 else _gray(2 * ((w - 1) // 2))
            bend = 0 if w == 0 else trailing_ones(w if w % 2 else w - 1) % dims
            digits.append(w)
            new_entry = entry ^ turn(start, direction + 1)
            following.append(new_entry * dims + (direction + bend + 1) % dims)
    return digits, following


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by ``bits``-bit coordinates."""
    dims = len(cells)
    digits, following = hilbert_steps(dims)
    digit_of = F.array(*[F.lit(x) for x in digits])
    state_after = F.array(*[F.lit(x) for x in following])
    levels = [
        sum((F.shiftright(c, level).bitwiseAND(F.lit(1)) * (1 << k) for k, c in enumerate(cells)), F.lit(0))
        for level in reversed(range(bits))
    ]

    def step(walk: Column, corner: Column) -> Column:
        at = walk["state"] * (1 << dims) + corner
        return F.struct(
            (walk["place"] * (1 << dims) + F.get(digit_of, at)).cast("long").alias("place"),
            F.get(state_after, at).alias("state"),
        )

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*levels), start, step, lambda walk: walk["place"])


def _string_bounds(df: DataFrame, name: str, shares: list[float]) -> list[str | None]:
    """The quantiles of a column of whole strings.

    Distinct values are counted first and then sorted over all tasks, so neither
    a common start nor the number of values matters.
    """
    values = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count("*").alias("n")).where("value is not null")
    values = values.repartitionByRange("value").sortWithinPartitions("value")
    ordered = stored(values.withColumn("at", F.monotonically_increasing_id()), "axis-values")

    part = F.shiftright("at", _ROW_BITS)
    sizes = ordered.groupBy(part.alias("part")).agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    in_part = F.sum("n").over(Window.partitionBy("part").orderBy("at"))
    ranked = ordered.withColumn("part", part).withColumn("up_to", in_part).join(F.broadcast(offsets), "part")
    reached = [F.col("offset") + F.col("up_to") >= F.col("total") * share for share in shares]
    return list(ranked.agg(*[F.min(F.when(r, F.col("value"))).alias(f"b{k}") for k, r in enumerate(reached)]).first())


def quantised(df: DataFrame, names: list[str], bits: int) -> list[Column]:
    """Each column's cell from 0 to ``2**bits - 1``, by quantiles of all rows.

    Null falls into cell 0.  The quantiles of all numbers are one aggregation over
    the named columns alone, those of strings one more sort of the distinct values
    for each column; only ``2**bits - 1`` bounds a column reach the driver.
    """
    cells = 1 << bits
    shares = [k / cells for k in range(1, cells)]
    strings = [name for name in names if isinstance(df.schema[name].dataType, T.StringType)]
    bounds = {name: _string_bounds(df, name, shares) for name in strings}
    axes = {name: F.col(f"`{name}`") if name in bounds else F.col(f"`{name}`").cast("double") for name in names}
    if numbers := [name for name in axes if name not in bounds]:
        found = df.agg(*[F.percentile_approx(axes[name], shares, 10_000).alias(f"a{k}") for k, name in enumerate(numbers)])
        bounds |= {name: x or [] for name, x in zip(numbers, found.first())}
    columns = []
    for name in names:
        over = [F.when(axes[name] > F.lit(b), 1).otherwise(0) for b in sorted({b for b in bounds[name] if b is not None})]
        columns.append(sum(over, F.lit(0)))
    return columns


def hilbert_shards(df: DataFrame, by: list[str], num_shards: int, key: str = "doc_id", bits: int = 4) -> DataFrame:
    """Append ``shard`` (0 to ``num_shards - 1``) and ``slot`` (from 0, gapless).

    The rows are quantised on the columns ``by``, sorted along the curve and cut
    into runs whose row counts differ by one at most.  Rows of one cell are
    ordered by ``key`` and then by all their values, so a value that holds many
    rows is spread over as many tasks and shards as it needs.

    Null values take the first cell of their axis, a null key comes first, and
    repeated rows lie side by side.  An empty table gives an empty result.  Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    hashable = [c for c in kept if "map<" not in df.schema[c].dataType.simpleString()]
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        hilbert_index(quantised(df, by, bits), bits).alias("place"),
        F.col(f"`{key}`").alias("key"),
        F.xxhash64(*[F.col(f"`{c}`") for c in hashable]).alias("tie"),
    )
    rows = rows.repartitionByRange("place", "key", "tie").sortWithinPartitions("place", "key", "tie")
    ordered = stored(rows.select("row", F.monotonically_increasing_id().alias("at")), "hilbert-order")

    # One row for each partition: how many rows lie before it, and in all.
    part = F.shiftright("at", _ROW_BITS)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    in_part = F.col("at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("part")).withColumn("rank", F.col("offset") + in_part)
    shard = F.expr(f"(rank * {int(num_shards)}) div total")
    # The first rank of shard s is the least r with r * num_shards >= s * total.
    first = F.expr(f"(shard * total + {int(num_shards) - 1}) div {int(num_shards)}")
    return ranked.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )
