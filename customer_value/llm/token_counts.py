"""Exact token counts of texts of any length for byte-level tokenizers.

A huge text is encoded in overlapping chunks.  Two neighbouring chunks are
spliced where both have a token that begins at the same step from a visible
character to a space.  The tokenizer never joins text across such a step, so
the tokens on either side are those of the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from customer_value.llm.tables import texts
from customer_value.llm.tokenizing import groups_of_texts, load

SCHEMA = "doc_id long, n_bytes long, n_tokens long"

CHUNK = 32_768
OVERLAP = 512

#: A space or line end after a character that no notion of white space includes.
STABLE = re.compile(r"(?<=[^\s\x1c-\x1f\x85])[ \n]")


def _starts(tokenizer: Tokenizer, text: str, begin: int, end: int) -> list[int]:
    """Where the tokens of ``text[begin:end]`` begin in the text."""
    encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return [begin + start for start, _ in encoded.offsets]


def _common_boundary(text: str, left: list[int], right: list[int], begin: int, end: int) -> int:
    """A stable place in ``begin..end`` where both lists have a token, or -1."""
    both = set(left[bisect_left(left, begin) :]).intersection(right)
    for step in STABLE.finditer(text, begin + 1, end):
        if step.start() in both:
            return step.start()
    return -1


def spliced_count(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text, encoding some ``chunk`` characters at a time.

    Where two chunks share no stable boundary, the overlap is doubled, up to
    the whole rest of the text if it has none.
    """
    total, counted_to, begin = 0, 0, 0
    end = min(len(text), chunk + overlap)
    left = _starts(tokenizer, text, begin, end)
    width = overlap
    while end < len(text):
        next_begin = end - width
        next_end = min(len(text), end + chunk)
        right = _starts(tokenizer, text, next_begin, next_end)
        cut = _common_boundary(text, left, right, next_begin, end)
        if cut < 0:
            width *= 2
            end = min(len(text), end + width)
            left = _starts(tokenizer, text, begin, end)
            continue
        total += bisect_left(left, cut) - bisect_left(left, counted_to)
        counted_to, begin, end, left, width = cut, next_begin, next_end, right, overlap
    return total + len(left) - bisect_left(left, counted_to)


def count_tokens(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``.

    ``definition`` is the contents of a byte-level tokenizer's JSON file.  No
    special tokens are added; those written in a text count as the tokenizer
    reads them.  A null or empty text has none.  One pass, no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(definition)
        for batch in batches:
            for ids, group in groups_of_texts(batch):
                short = [t if len(t) <= chunk + overlap else "" for t in group]
                encoded = tokenizer.encode_batch_fast(short, add_special_tokens=False)
                counts = [
                    len(e.ids) if len(t) <= chunk + overlap else spliced_count(tokenizer, t, chunk, overlap)
                    for t, e in zip(group, encoded)
                ]
                sizes = [len(t.encode("utf-8")) for t in group]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    return texts(docs, id_col, text_col).mapInArrow(count, SCHEMA)
