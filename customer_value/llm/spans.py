"""Pattern matches with their places in a text, in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_TYPE = "array<struct<start:int,end:int,text:string,before:string>>"

#: How much of the text in front of a match is kept with it, in characters.
CONTEXT = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a pattern, in order.

    Each has ``start`` and ``end`` in code points, end exclusive, the matched
    ``text`` and up to ``CONTEXT`` characters ``before`` it since the match
    before.  The pieces between matches come from splitting the text at the
    same pattern, so summing lengths gives the places.  The pattern must not
    match an empty string.
    """

    def placed(found: Column) -> Column:
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))
        empty = F.struct(
            F.lit(0).alias("at"), F.array().cast(MATCH_TYPE).alias("spans")
        )

        def step(state: Column, piece: Column) -> Column:
            gap, hit = piece["gap"], piece["hit"]
            start = state["at"] + F.length(gap)
            end = start + F.length(hit)
            span = F.struct(
                start.alias("start"),
                end.alias("end"),
                hit.alias("text"),
                F.right(gap, F.lit(CONTEXT)).alias("before"),
            )
            return F.struct(
                end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")
            )

        # the last piece follows the last match and has none of its own
        return F.aggregate(
            F.slice(pieces, F.lit(1), F.size(found)), empty, step, lambda s: s["spans"]
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(
            F.array().cast(MATCH_TYPE)
        ),
    )


def labelled(by_kind: Mapping[str, Column]) -> Column:
    """Matches of several kinds as one array, by start, then in the order of the kinds.

    Elements are ``start, rank, end, kind, text, before``.
    """

    def named(rank: int, kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            s["text"].alias("text"),
            s["before"].alias("before"),
        )

    parts = [
        F.transform(spans, named(rank, kind))
        for rank, (kind, spans) in enumerate(by_kind.items())
    ]
    return F.array_sort(F.concat(*parts))


def listing(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with one of the others."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
