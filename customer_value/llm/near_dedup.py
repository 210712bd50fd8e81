"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Each shingle is hashed once, into one of the sketch's buckets.  A bucket
stores the smallest value it has seen in 16 bits: the number of leading zeros
and the bits after the first one.  Documents that share a band of registers
are compared by their sketches, and those that may be similar enough by their
whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from customer_value.llm.groups import components, join_groups, row_pairs, tiles, whole_tiles
from customer_value.llm.shingles import shingle_hashes
from customer_value.llm.tables import keep, texts

REGISTERS = 128
MANTISSA_BITS = 10
BAND_ROWS = 4
BANDS = REGISTERS // BAND_ROWS

#: Members of a bucket whose sketches are compared at once with each other or with as many others.
TILE_MEMBERS = 512

#: Pairs of sketches in memory at a time.
PAIRS_AT_ONCE = 50_000

#: Standard errors by which an estimate may miss the threshold.
MARGIN = 4.0

SKETCH = "doc_id long, n_shingles long, set_digest binary, registers binary"


@lru_cache(maxsize=1)
def _borrowing_order() -> np.ndarray:
    """For each register, the order in which an empty one looks at the others."""
    rng = np.random.default_rng(11)
    return np.stack([rng.permutation(REGISTERS) for _ in range(REGISTERS)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """A non-empty set's registers; an empty bucket repeats one that isn't."""
    shift = np.uint64(64 - int(math.log2(REGISTERS)))
    bucket = (shingles >> shift).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # hashes are sorted
    least = shingles[first] << np.uint64(64) - shift
    fraction, exponent = np.frexp(least.astype(np.float64))
    zeros = np.minimum(64 - exponent, 63)
    rest = np.maximum((2 * fraction - 1) * 2**MANTISSA_BITS, 0).astype(np.int64)
    values = (zeros << MANTISSA_BITS | np.minimum(rest, 2**MANTISSA_BITS - 1)).astype("<u2")
    filled = bucket[first]
    nearest = np.argmin(_borrowing_order()[:, filled], axis=1)
    nearest[filled] = np.arange(len(filled))
    return values[nearest]


def estimated_similarity(matching: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers of two sketches.

    Registers of different minima agree by chance: they need the same number
    of leading zeros (one in three) and the same following bits.
    """
    chance = 2.0**-MANTISSA_BITS / 3
    return (matching / REGISTERS - chance) / (1 - chance)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for text in batch.column("text"):
            found = shingle_hashes(text.as_py())
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            sketches.append(registers(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(sketches, pa.binary()),
            ],
            names=["doc_id", "n_shingles", "set_digest", "registers"],
        )


def _buckets(sketches: DataFrame) -> DataFrame:
    """Members of buckets that documents share: ``key, id, members``.

    A bucket holds the documents that agree in one band.
    """
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS))),
    )
    keys = sketches.select(F.col("doc_id").alias("id"), F.explode(bands).alias("key"))
    sizes = keep(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    return keep(join_groups(keys, sizes, "key", "members"))


def _documents_of(pairs: DataFrame) -> DataFrame:
    """The distinct ids in pairs, as ``doc_id``."""
    return pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each text."""
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            found = shingle_hashes(text.as_py()).view(np.int64)
            ids = np.full(len(found), doc_id.as_py(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], names=["doc_id", "shingle"])


def _linkable(source: DataFrame, sizes: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Members of buckets that may have a link: ``key, id, n, common, place``.

    ``common`` counts a document's shingles that another member of any bucket
    has too.  Changed words give a copy shingles of its own; counting them
    tells most documents that differ too much apart without comparing them
    one by one.  ``place`` orders the members: those in the fullest buckets
    overall are nearest to the text that a group of copies stems from.
    """
    involved = keep(shared.groupBy("id").agg(F.sum("members").alias("weight")))
    own = (
        source.join(involved.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    linkable = (
        involved.join(sizes, "id")
        .join(own, "id", "left")
        .withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
        .where(100 * F.col("common") >= percent * F.col("n"))
        .select("id", "n", "common", F.struct((-F.col("weight")).alias("weight"), "id").alias("place"))
    )
    return keep(shared.select("key", "id").join(linkable, "id"))


def _can_reach(percent: int, n_a, n_b, both):
    """Whether sets of these sizes are similar enough if they have ``both`` in common."""
    return 100 * both >= percent * (n_a + n_b - both)


def _with_hubs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of each bucket's first member and those that may be linked with it."""
    hub = F.min(F.struct("place", "n", "common")).alias("hub")
    hubs = keep(members.groupBy("key").agg(hub, F.count("*").alias("members")))
    both = F.least("common", "hub.common")
    may_link = (F.col("id") != F.col("hub.place.id")) & _can_reach(percent, F.col("n"), F.col("hub.n"), both)
    return (
        join_groups(members, hubs, "key", "members")
        .where(may_link)
        .select(F.least("id", "hub.place.id").alias("a"), F.greatest("id", "hub.place.id").alias("b"))
        .distinct()
    )


def _undecided(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members, each once, of buckets that links don't connect: ``id, n, component``."""
    placed = keep(
        members.join(found, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    )
    is_open = F.min("component") < F.max("component")
    sizes = keep(placed.groupBy("key").agg(F.count("*").alias("members"), is_open.alias("is_open")).where("is_open"))
    return join_groups(placed, sizes, "key", "members").select("id", "n", "component").dropDuplicates(["id"])


def _by_rare_shingles(source: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Members regrouped, so that texts in common don't bring them together.

    Similar sets share one of the rarest shingles of each, if no more than
    the dissimilar share of the set, and one, are taken.  These become the
    buckets, and passages that many documents have no longer do.  In the
    bucket of the rarest shingle that two sets share, they can have in common
    only what follows it, so ``common`` counts that.
    """
    members = keep(members)
    ids = members.select(F.col("id").alias("doc_id"))
    rows = keep(source.join(ids, "doc_id", "left_semi").mapInArrow(_shingles, "doc_id long, shingle long"))
    counts = keep(rows.groupBy("shingle").agg(F.count("*").alias("found")))
    rarest = F.row_number().over(Window.partitionBy("doc_id").orderBy("found", "shingle"))
    return keep(
        join_groups(rows, counts, "shingle", "found")
        .withColumn("nth", rarest)
        .where("found > 1")
        .select(F.col("shingle").alias("key"), F.col("doc_id").alias("id"), "nth")
        .join(members, "id")
        .where(100 * (F.col("nth") - 1) <= (100 - percent) * F.col("n"))
        .withColumn("common", F.col("n") - F.col("nth") + 1)
        .drop("nth")
    )


def _similar(one: np.ndarray, two: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Where two sketches don't rule out the wanted similarity; ``n`` is the smaller set's size."""
    wanted = percent / 100
    # small sets fill fewer registers, so fewer of them count
    error = np.sqrt(wanted * (1 - wanted) / np.minimum(n, REGISTERS))
    return estimated_similarity((one == two).sum(axis=1)) >= wanted - MARGIN * error


def _sketch_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _similar_pairs(percent: int):
    """Keeps the pairs whose sketches are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, two = (_sketch_matrix(batch.column(c)) for c in ("registers_a", "registers_b"))
                similar = _similar(one, two, batch.column("n").to_numpy(), percent)
                yield batch.select(["a", "b"]).filter(pa.array(similar))

    return run


def _similar_in_tiles(percent: int):
    """Pairs with similar sketches in tiles, but for those already connected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, last in whole_tiles(batches):
            ids, n, common, component = (table.column(c).to_numpy() for c in ("id", "n", "common", "component"))
            sketches = _sketch_matrix(table.column("registers"))
            for a, b in row_pairs(first, last, PAIRS_AT_ONCE):
                both = np.minimum(common[a], common[b])
                open_pairs = (component[a] != component[b]) & _can_reach(percent, n[a], n[b], both)
                a, b = a[open_pairs], b[open_pairs]
                similar = _similar(sketches[a], sketches[b], np.minimum(n[a], n[b]), percent)
                pair = ids[a[similar]], ids[b[similar]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(*pair)), pa.array(np.maximum(*pair))], names=["a", "b"]
                )

    return run


def _confirmed(percent: int):
    """Keeps the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}

        def shingles(doc_id: int, text: pa.Scalar) -> np.ndarray:
            if doc_id not in known:
                if len(known) >= 200:
                    known.clear()
                known[doc_id] = shingle_hashes(text.as_py())
            return known[doc_id]

        for batch in batches:
            linked = []
            columns = [batch.column(c) for c in ("a", "b", "text_a", "text_b")]
            for a, b, text_a, text_b in zip(*columns):
                one, two = shingles(a.as_py(), text_a), shingles(b.as_py(), text_b)
                both = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of both documents, as ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        own = values.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}"))
        pairs = pairs.join(own, side)
    return pairs


def _links(source: DataFrame, likely: DataFrame, percent: int) -> DataFrame:
    """The likely pairs that are similar by their whole texts."""
    likely = keep(likely)
    compared = keep(source.join(_documents_of(likely), "doc_id", "left_semi"))
    return _with_both(likely, compared, "text").mapInArrow(_confirmed(percent), "a long, b long")


def _connected(source: DataFrame, standing: DataFrame, percent: int) -> DataFrame:
    """Components ``(id, component)`` of documents that are linked, directly or not.

    First, all members of a bucket are compared with one of them, which
    connects most copies of a text, however many there are.  Members of
    buckets that this leaves unconnected are regrouped by rare shingles and
    compared with each other, tile by tile, unless they are connected already.
    """
    sizes = standing.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    members = _linkable(source, sizes, _buckets(standing), percent)
    sketched = _with_both(_with_hubs(members, percent), standing, "registers")
    with_size = sketched.join(sizes.withColumnRenamed("id", "a"), "a")
    first = keep(_links(source, with_size.mapInArrow(_similar_pairs(percent), "a long, b long"), percent))
    found = keep(components(first))
    regrouped = _by_rare_shingles(source, _undecided(members, found), percent)
    groups = keep(regrouped.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    registers = standing.select(F.col("doc_id").alias("id"), "registers")
    in_tiles = tiles(regrouped.join(registers, "id"), groups, "members", F.col("id"), TILE_MEMBERS)
    second = _links(source, in_tiles.mapInArrow(_similar_in_tiles(percent), "a long, b long").distinct(), percent)
    known = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return components(known.unionByName(second))


def near_duplicates(
    docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent``.  A component is everything reachable
    by links, named for its smallest id, whose document is kept.  Equal sets
    are one candidate, however many documents share them.  A text without
    words, or a null one, is a component of its own.
    """
    source = texts(docs, id_col, text_col)
    sketches = keep(source.mapInArrow(_sketches, SKETCH))
    filled = sketches.where("n_shingles > 0")
    classes = keep(
        filled.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
        )
    )
    found = _connected(source, classes.select("doc_id", "n_shingles", "registers"), percent)
    named = keep(
        classes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "set_digest", "copies", F.coalesce("component", "doc_id").alias("component_id")
        )
    )
    members = join_groups(filled.select("doc_id", "n_shingles", "set_digest"), named, "set_digest", "copies")
    empty = sketches.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (
        members.select(columns)
        .unionByName(empty.select(columns))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
