"""Packing token sequences of documents into training sequences of fixed length.

Every partition packs its own pieces by best fit and lets nearly full
sequences go.  What is left in underfull ones is merged into as few tasks as
can hold it and packed again, round by round, until a round saves no sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.llm.tables import keep, texts
from customer_value.llm.tokenizing import groups_of_texts, word_encoder

SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, "
    "sequence_id long, offset long, filled long"
)

#: Pieces that one task packs at a time; about 100 bytes each.
PIECES_AT_ONCE = 400_000

#: No round has as many tasks, so each can take every so many-th sequence number.
MOST_TASKS = 1 << 20

#: A sequence is nearly full when less than this share of it is free.
FREE_SHARE = 1 / 128


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first, where they leave the least room.

    Returns each piece's bin, numbered from 0, and its offset there.  Open
    bins are kept by free room, with one bit per room in use in ``rooms``, so
    the tightest one is the lowest bit from a piece's length up.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place, used = capacity, used, used + 1
        bins[i], offsets[i] = place, capacity - room
        if room > length:
            by_room[room - length].append(place)
            rooms |= 1 << (room - length)
    return bins, offsets


def _packed(pieces: pd.DataFrame, capacity: int, first_id: int, step: int = 1) -> pd.DataFrame:
    """Pieces with their sequences, numbered from ``first_id`` in steps, and how full those are."""
    bins, offsets = best_fit(pieces["length"].to_numpy(), capacity)
    filled = np.bincount(bins, weights=pieces["length"].to_numpy()).astype(np.int64)
    return pieces.assign(sequence_id=first_id + step * bins, offset=offsets, filled=filled[bins])


def _cut_and_pack(definition: str, capacity: int, end_id: int):
    """A partition's documents as pieces, packed by best fit."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = word_encoder(definition), TaskContext.get().partitionId() << 35
        pieces: list[tuple] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            table = pd.DataFrame(
                pieces, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
            ).astype({"doc_id": "Int64", "piece": "int32"})
            out = _packed(table, capacity, next_id)
            next_id = int(out["sequence_id"].max()) + 1
            pieces.clear()
            return pa.RecordBatch.from_pandas(out, preserve_index=False)

        for batch in batches:
            for ids, group in groups_of_texts(batch):
                for doc_id, words in zip(ids, encoder.ids(group)):
                    whole = words + end
                    for k, at in enumerate(range(0, len(whole), 4 * capacity)):
                        part = whole[at : at + 4 * capacity]
                        pieces.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
                if len(pieces) >= PIECES_AT_ONCE:
                    yield flush()
        if pieces:
            yield flush()

    return run


def _pack_again(capacity: int, first_id: int):
    """Pieces of underfull sequences packed anew, if that takes fewer sequences.

    New sequences are numbered from ``first_id`` on, above all earlier ones.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id, waiting, size = first_id + TaskContext.get().partitionId(), [], 0

        def flush() -> pd.DataFrame:
            nonlocal next_id, size
            before = pd.concat(waiting, ignore_index=True)
            after = _packed(before, capacity, next_id, MOST_TASKS)
            next_id = int(after["sequence_id"].max()) + MOST_TASKS
            waiting.clear()
            size = 0
            fewer = after["sequence_id"].nunique() < before["sequence_id"].nunique()
            return after if fewer else before

        for frame in frames:
            if len(frame):
                waiting.append(frame)
                size += len(frame)
            if size >= 2 * PIECES_AT_ONCE:
                yield flush()
        if waiting:
            yield flush()

    return run


def pack(
    docs: DataFrame,
    definition: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    ``definition`` is the contents of the JSON file of a tokenizer that drops
    white space.  A document is its ids and ``end_id``; a null or empty text
    is ``end_id`` alone.  Only documents longer than ``capacity`` are cut, into
    pieces of that length and a rest.  Returns ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset, filled``; ``filled`` is how many tokens the
    sequence holds.

    Two sequences that are both over half full can't be joined whole, so an
    underfull one enters the next round as its pieces.  The number of tasks
    in a round follows the number of pieces left, which bounds their memory.
    """
    nearly_full = capacity * (1 - FREE_SHARE)
    placed = keep(
        texts(docs, id_col, text_col).mapInArrow(_cut_and_pack(definition, capacity, end_id), SCHEMA)
    )
    done = placed.where(F.col("filled") >= nearly_full)
    left = placed.where(F.col("filled") < nearly_full)
    bins, pieces = left.agg(F.count_distinct("sequence_id"), F.count("*")).first()
    last_id = placed.agg(F.max("sequence_id")).first()[0]
    level = 0
    while bins > 1:
        level += 1
        tasks = -(-pieces // PIECES_AT_ONCE)
        # an odd multiplier per level lets other sequences meet in each round
        key = F.xxhash64("sequence_id", F.lit(level))
        merged = left.repartition(tasks, key) if tasks > 1 else left.coalesce(1)
        again = keep(merged.mapInPandas(_pack_again(capacity, last_id + 1), SCHEMA))
        now, last = again.agg(F.count_distinct("sequence_id"), F.max("sequence_id")).first()
        last_id = max(last_id, last)
        left = again.where(F.col("filled") < nearly_full)
        done = done.unionByName(again.where(F.col("filled") >= nearly_full))
        if now >= bins or tasks == 1:
            break
        bins, pieces = left.agg(F.count_distinct("sequence_id"), F.count("*")).first()
    return done.unionByName(left)
