"""Spelling variants: words that one edit tells apart, grouped under their most frequent form.

Two words differ by one inserted, deleted or replaced letter exactly when
their common prefix and their common suffix together reach the longer length
less one.  Words are compared as matrices of code points, tile by tile.  A tile
holds words of about one length that agree in all but one third: an edit
changes only one of three thirds, so near words always meet in a tile.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.llm.groups import row_pairs, tiles, whole_tiles
from customer_value.llm.tables import keep

#: Letters are A to Z in either case and the code points from U+00C0 to U+00FF.
#: In this table other bytes of a Latin-1 text become spaces, and A to Z lower case.
LETTERS = bytes(
    c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)

#: Distinct words that a task counts before it passes them on; about 100 bytes each.
COUNTED_WORDS = 500_000

#: Words in one side of a tile, at most on average.
TILE_WORDS = 1024

#: Code points of pairs of words that are compared at once.
CELLS_AT_ONCE = 4_000_000

THIRDS = 3


def letters_of(text: str) -> bytes:
    """A text's letters in their places as Latin-1 bytes, with spaces for all else."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's words and how often they occur, several rows for some."""
    found: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in found]
        out = pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
        )
        found.clear()
        return out

    for batch in batches:
        for text in batch.column("text"):
            found.update(letters_of(text.as_py()).split())
            if len(found) >= COUNTED_WORDS:
                yield flush()
    yield flush()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: every distinct word and its occurrences in all texts.

    A word is a maximal run of letters, with A to Z in lower case.  Null and
    empty texts have none.
    """
    source = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return source.mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tiles(words: DataFrame) -> DataFrame:
    """Each word in every tile that may hold near words of it.

    ``length`` is the longer length that a tile is for: it holds words of that
    length and one less.  ``third`` is the part in which its words may differ.
    """
    size = F.length("word")
    keys = []
    for length in (size, size + 1):
        for third in range(THIRDS):
            start, end = (F.floor(length * k / THIRDS).cast("int") for k in (third, third + 1))
            agreed = F.concat_ws(" ", F.left("word", start), F.right("word", length - end))
            keys.append(
                F.struct(
                    length.alias("length"),
                    F.lit(third).alias("third"),
                    F.concat_ws(" ", length, F.lit(third), agreed).alias("key"),
                )
            )
    rows = keep(words.select("word", "n", F.inline(F.array(*keys))))
    groups = keep(rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    return tiles(rows, groups, "members", F.col("word"), TILE_WORDS, ("length", "third"))


def _matrices(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, padded on the right and on the left."""
    left = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
    right = np.frombuffer(b"".join(w.rjust(width, b"\1") for w in words), np.uint8)
    return left.reshape(-1, width), right.reshape(-1, width)


def single_edits(
    words: list[bytes], length: int, third: int, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that one edit tells apart, each row compared with rows ``first`` to ``last``.

    All words have ``length`` letters or one less.  Pairs of two shorter words
    belong to another length, and those that first differ outside of the
    given third to another tile.
    """
    prefixes, suffixes = _matrices(words, length)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    found = []
    for a, b in row_pairs(first, last, CELLS_AT_ONCE // length):
        of_length = (sizes[a] == length) | (sizes[b] == length)
        a, b = a[of_length], b[of_length]
        # a last column that always differs ends the prefix and suffix of any two words
        prefix = np.pad(prefixes[a] != prefixes[b], ((0, 0), (0, 1)), constant_values=True).argmax(axis=1)
        suffix = np.pad(suffixes[a] != suffixes[b], ((0, 0), (1, 0)), constant_values=True)[:, ::-1].argmax(axis=1)
        near = (prefix + suffix >= length - 1) & (prefix < length)
        near &= (length * third // THIRDS <= prefix) & (prefix < length * (third + 1) // THIRDS)
        found.append((a[near], b[near]))
    return tuple(map(np.concatenate, zip(*found)))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in sorted tiles, both ways: ``word, other, other_n``."""
    for table, first, last in whole_tiles(batches):
        words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
        length, third, n = (table.column(c).to_numpy() for c in ("length", "third", "n"))
        starts = np.flatnonzero(np.diff(length * THIRDS + third, prepend=-1))
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(words)]):
            part = slice(start, stop)
            a, b = single_edits(
                words[part], int(length[start]), int(third[start]), first[part] - start, last[part] - start
            )
            one, two = np.concatenate([a, b]) + start, np.concatenate([b, a]) + start
            yield pa.RecordBatch.from_arrays(
                [
                    table.column("word").take(pa.array(one)).combine_chunks(),
                    table.column("word").take(pa.array(two)).combine_chunks(),
                    pa.array(n[two]),
                ],
                names=["word", "other", "other_n"],
            )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form that is reached from each word by following forms.

    Each round doubles the steps taken.  A form occurs more often than its
    word, so there are no circles and the rounds are few.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = keep(roots.join(after, "root", "left"))
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            return roots


def group_variants(counts: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words with their near words and the form each is likely a variant of.

    ``counts`` has ``word, n``, one row per distinct word of Latin-1 letters.
    Words shorter than ``least_length`` or rarer than ``least_count`` are left
    out.  Two words are near if one letter is inserted, deleted or replaced
    between them.  A word's ``form`` is its near word of largest ``n`` (the
    first in code-point order of several), if it occurs at least ``ratio``
    times as often, else null.  Following forms to the last gives ``root``, the
    word itself if it has no form.  Returns ``word, form, root, n, n_near,
    form_n``; an empty table gives an empty result.
    """
    frequent = F.length("word") >= least_length
    words = keep(counts.where(frequent & (F.col("n") >= least_count)).select("word", "n"))
    near = (
        _tiles(words)
        .mapInArrow(_near, "word string, other string, other_n long")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form"))).alias("best"),
        )
    )
    is_variant = -F.col("best.order") >= ratio * F.col("n")
    found = keep(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_variant, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, text_col: str = "text", **limits: int) -> DataFrame:
    """``group_variants`` of the words of all texts."""
    return group_variants(word_counts(docs, text_col), **limits)
