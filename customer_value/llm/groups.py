"""Joins and components over groups of any size.

A group (copies of one text, one line found in many documents) may hold a
large share of all rows, so its rows must never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.llm.tables import keep

#: A group is heavy when it holds more than one in so many rows, so there can
#: never be more heavy groups than this, however large the input.
MOST_HEAVY_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key`` in ``groups``.

    ``size`` is the column of ``groups`` that counts a group's rows.  Rows of
    heavy groups are joined where they lie with the heavy groups' table,
    which has fewer than ``MOST_HEAVY_GROUPS`` rows; all others are joined by
    a shuffle on the key, in which no key stands out.  ``rows`` and
    ``groups`` are read twice, so pass stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_heavy = F.col(size) * MOST_HEAVY_GROUPS > F.lit(total)
    heavy = F.broadcast(groups.where(is_heavy))
    light = groups.where(~is_heavy)
    others = rows.join(heavy.select(key), key, "left_anti")
    return rows.join(heavy, key).unionByName(others.join(light, key))


def tiles(
    rows: DataFrame, groups: DataFrame, size: str, member: Column, block_rows: int, sorted_by: tuple[str, ...] = ()
) -> DataFrame:
    """The rows of each group in tiles, in which every two of them meet exactly once.

    ``groups`` has a row per ``key`` with the group's ``size``.  A group is
    dealt into blocks of about ``block_rows`` rows by a hash of ``member``; a
    tile holds one block or two, named ``one`` and ``two``.  A tile's rows lie
    together in one partition, sorted by block, so a task never holds more of
    a group than two blocks.  ``sorted_by`` names columns of the key to sort by first.
    """
    blocks = F.ceil(F.col(size) / block_rows).cast("int")
    return (
        join_groups(rows, groups, "key", size)
        .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("one", F.least("block", "other"))
        .withColumn("two", F.greatest("block", "other"))
        .drop(size, "other")
        .repartition("key", "one", "two")
        .sortWithinPartitions(*sorted_by, "key", "one", "two", "block")
    )


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Sorted tiles, many at a time, and the range of rows that each row is to be compared with."""

    def with_partners(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        key, one, two, block = (table.column(c).to_numpy() for c in ("key", "one", "two", "block"))
        found = []
        for starts in (_starts(key, one, two), _starts(key, one, two, block)):
            ends = np.append(starts[1:], len(key))
            found.append(np.repeat(ends, ends - starts))
        tile_end, block_end = found
        # between two blocks, only the first one's rows have partners: those of the second one
        return table, np.where(one == two, np.arange(len(key)) + 1, block_end), tile_end

    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table]).combine_chunks()
        if len(waiting):
            last = int(_starts(*(waiting.column(c).to_numpy() for c in ("key", "one", "two")))[-1])
            if last:  # the last tile may go on in the next batch
                yield with_partners(waiting.slice(0, last))
                waiting = waiting.slice(last)
    if waiting is not None and len(waiting):
        yield with_partners(waiting)


def row_pairs(first: np.ndarray, last: np.ndarray, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with rows ``first`` to ``last``, about ``at_once`` pairs at a time."""
    partners = np.maximum(last - first, 0)
    ends = np.cumsum(partners)
    row = 0
    while row < len(partners):
        done = ends[row] - partners[row]
        stop = max(row + 1, int(np.searchsorted(ends, done + at_once, "right")))
        some = partners[row:stop]
        a = np.repeat(np.arange(row, stop), some)
        b = np.arange(len(a)) - np.repeat(ends[row:stop] - some - done, some) + np.repeat(first[row:stop], some)
        yield a, b
        row = stop


#: Links that one task can unite by itself; about 200 bytes each.
LINKS_AT_ONCE = 500_000


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of a task."""
    above: dict[int, int] = {}

    def root(i: int) -> int:
        while (up := above.setdefault(i, i)) != i:
            above[i] = i = above[up]
        return i

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            one, two = root(a), root(b)
            above[max(one, two)] = min(one, two)
    ids = list(above)
    roots = [root(i) for i in ids]
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(roots, pa.int64())], names=["id", "component"])


def components(links: DataFrame) -> DataFrame:
    """Connected components: ``(id, component)`` for every id in ``links``.

    ``links`` has columns ``a`` and ``b``; the component is its smallest id.
    Alternates two steps that keep the components unchanged: every id's
    larger neighbours are linked to its smallest one, then its smaller ones
    are.  Each round lets chains shrink to a fraction, and each id sends
    every neighbour one row, so no neighbourhood is expanded into pairs.  No
    rounds are needed while the links are few enough for one task.
    """
    edges = keep(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while edges.count() > LINKS_AT_ONCE:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        hubs = keep(hubs.withColumn("low", F.least("a", "low")))
        larger = join_groups(both.where("b > a"), hubs, "a", "n").select(
            F.col("b").alias("a"), F.col("low").alias("b")
        )
        large = keep(larger.where("a <> b").distinct())
        lows = keep(large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")))
        smaller = join_groups(large, lows, "a", "n")
        stars = [
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")),
            lows.select("a", F.col("low").alias("b")),
        ]
        edges = keep(reduce(DataFrame.unionByName, stars).where("a <> b").distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            leaves = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
            return leaves.unionByName(roots.distinct())
        state = seen
    return edges.coalesce(1).mapInArrow(_united, "id long, component long")
