"""Removal of lines and sentences that another document, or an earlier place, already has."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.llm.groups import join_groups
from customer_value.llm.tables import keep, texts

#: Runs of fewer words ("Contents", "Read more") say too little to be a copy.
MIN_WORDS = 8

SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’)\]]*\s+(?=\S)")

RUNS = "doc_id long, unit int, n_units int, line int, digest binary"
REMOVED = "array<struct<start:int,end:int,first_doc_id:bigint,first_line:int>>"
SCHEMA = f"doc_id long, text string, n_lines int, n_removed int, removed {REMOVED}"


def _sentences(line: str) -> list[tuple[int, int]]:
    """Where a line's sentences begin and end, with the space after them; none in a blank line."""
    if not line.strip():
        return []
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    return list(zip([0, *ends], [*ends, len(line)]))


def _runs(words: list[str], min_words: int) -> set[tuple[int, int]]:
    """The shortest runs of neighbouring sentences, from each one on and up to each one,
    that have enough words: first sentence and the one after the last."""
    sizes = [w.count(" ") + 1 for w in words]
    found = set()
    for i, size in enumerate(sizes):
        end, total = i + 1, size
        while total < min_words and end < len(sizes):
            total += sizes[end]
            end += 1
        if total >= min_words:
            found.add((i, end))
        start, total = i, size
        while total < min_words and start > 0:
            start -= 1
            total += sizes[start]
        if total >= min_words:
            found.add((start, i + 1))
    return found


def _digests(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All runs of a text's sentences; case and the amount of white space don't count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
        names = ["doc_id", "unit", "n_units", "line", "digest"]
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words, lines = [], []
                for number, line in enumerate(text.as_py().split("\n")):
                    for start, end in _sentences(line):
                        words.append(" ".join(line[start:end].lower().split()))
                        lines.append(number)
                rows = [
                    (doc_id, i, end - i, lines[i], xxhash.xxh3_128_digest(" ".join(words[i:end]).encode()))
                    for i, end in _runs(words, min_words)
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without what is repeated, and where that was."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("text", pa.string()),
            ("n_lines", pa.int32()),
            ("n_removed", pa.int32()),
            (
                "removed",
                pa.list_(
                    pa.struct(
                        [
                            ("start", pa.int32()),
                            ("end", pa.int32()),
                            ("first_doc_id", pa.int64()),
                            ("first_line", pa.int32()),
                        ]
                    )
                ),
            ),
        ]
    )
    for batch in batches:
        rows = []
        for doc_id, text, repeats in zip(*(batch.column(c) for c in ("doc_id", "text", "repeats"))):
            doc_id, text = doc_id.as_py(), text.as_py()
            first: dict[int, tuple[int, int]] = {}
            for r in sorted(repeats.as_py() or [], key=lambda r: (r["unit"], r["n_units"])):
                source, end = r["first"], r["unit"] + r["n_units"]
                # a run may overlap its own first occurrence, which stays
                begin = max(r["unit"], source["unit"] + r["n_units"]) if source["doc_id"] == doc_id else r["unit"]
                for unit in range(begin, end):
                    first.setdefault(unit, (source["doc_id"], source["line"]))
            kept, removed, at, unit, n_removed = [], [], 0, 0, 0
            lines = text.split("\n")
            for line in lines:
                parts, last = [], None
                sentences = _sentences(line) if first else []
                for start, end in sentences:
                    if unit not in first:
                        parts.append(line[start:end])
                        last = None
                    elif last:
                        last["end"] = at + end
                    else:
                        last = dict(zip(("first_doc_id", "first_line"), first[unit]), start=at + start, end=at + end)
                        removed.append(last)
                    unit += 1
                if parts or not sentences:
                    rest = "".join(parts) if sentences else line
                    kept.append(rest.rstrip() if last else rest)
                else:
                    n_removed += 1
                at += len(line) + 1
            rows.append(
                {
                    "doc_id": doc_id,
                    "text": "\n".join(kept) if removed else text,
                    "n_lines": len(lines),
                    "n_removed": n_removed,
                    "removed": removed,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def remove_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, text, n_lines, n_removed, removed``.

    Of each run of neighbouring sentences with at least ``min_words`` words,
    within a line or over several, the occurrence with the smallest document
    id and place stays, everywhere.  ``removed`` lists the others, line by
    line: ``start`` and ``end`` in the original text, in code points, and the
    document and line where the run that stays begins.  ``n_removed`` lines
    are gone as a whole.  The rest stays as it is, so a text without repeats
    comes back unchanged; a null text is empty.  A passage that begins or ends
    inside a sentence keeps that sentence.
    """
    source = texts(docs, id_col, text_col)
    runs = keep(source.mapInArrow(_digests(min_words), RUNS))
    repeated = keep(
        runs.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "unit", "line")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    repeats = (
        join_groups(runs, repeated, "digest", "copies")
        .where(~F.struct("doc_id", "unit", "line").eqNullSafe(F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("unit", "n_units", "first")).alias("repeats"))
    )
    return source.join(repeats, "doc_id", "left").mapInArrow(_cut, SCHEMA)
