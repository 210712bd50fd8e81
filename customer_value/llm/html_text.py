"""Main text of web pages by wrappers learned from pages of the same host.

Every page is aligned with one reference page of its host.  Blocks that stay
the same from page to page are the host's template; the container that holds
most of what varies is where its texts are.  Pages are then read with the
wrapper of their host.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.llm.groups import join_groups
from customer_value.llm.page_tree import Container, align, containers, outline, read_page
from customer_value.llm.tables import keep

#: A block is template when so many pages were compared and this share has it.
LEAST_PAGES = 5
TEMPLATE_SHARE = 0.8

#: The text's container holds at least this share of what varies.
CONTENT_SHARE = 0.98

OUTLINES = "page_id long, host string, outline string"
VOTES = "host string, place int, block long, length long"


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [json.dumps(outline(read_page(h.as_py()))) for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("host"), pa.array(found, pa.string())],
            names=["page_id", "host", "outline"],
        )


@lru_cache(maxsize=64)
def _reference(text: str) -> tuple[list, list[frozenset[int]]]:
    """A reference page's outline, and the hashes of each container's blocks."""
    tree = json.loads(text)
    return tree, [frozenset(h for h, _ in node[1]) for node in containers(tree)]


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and matched container: the blocks it shares with the reference
    page, and under block -1 how many characters it doesn't share."""
    for batch in batches:
        rows: list[tuple] = []
        for host, page, reference in zip(*(batch.column(c).to_pylist() for c in ("host", "outline", "reference"))):
            tree, blocks = _reference(reference)
            own = json.loads(page)
            nodes = containers(own)
            for place, other in align(tree, own):
                same = {h for h, _ in nodes[other][1] if h in blocks[place]}
                rows += [(host, place, h, 0) for h in same]
                varying = sum(n for h, n in nodes[other][1] if h not in same)
                rows.append((host, place, -1, varying))
        columns = zip(*rows) if rows else ([], [], [], [])
        kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "place", "block", "length"]
        )


def content_place(tree: list, varying: dict[int, int]) -> int:
    """The innermost container that holds nearly all varying text of a host's pages.

    The search stops at an element that declares itself the text.
    """

    def mass(node: list, at: int) -> tuple[int, int]:
        total, after = varying.get(at, 0), at + 1
        for inner in node[2]:
            inside, after = mass(inner, after)
            total += inside
        return total, after

    node, place = tree, 0
    everything, _ = mass(tree, 0)
    while everything and not node[0].startswith(("article.", "main.")):
        at = place + 1
        for inner in node[2]:
            inside, after = mass(inner, at)
            if inside >= CONTENT_SHARE * everything:
                node, place = inner, at
                break
            at = after
        else:
            break
    return place


def _nodes(node: Container) -> list[Container]:
    """The containers of a page in the order in which ``outline`` lists them."""
    found = [node]
    if not node.surrounds:
        for inner in node.items:
            if isinstance(inner, Container):
                found += _nodes(inner)
    return found


def _blocks(node: Container, template: frozenset[int]) -> list[str]:
    """Text blocks in page order, without what surrounds the text or is template.

    Inside an article nothing is template: two articles may share a paragraph.
    """
    if node.surrounds:
        return []
    is_text = node.within or node.tag in ("main", "article")
    found = []
    for item in node.items:
        if isinstance(item, Container):
            found += _blocks(item, template)
        elif is_text or not template or zlib.crc32(item.encode("utf-8", "replace")) not in template:
            found.append(item)
    return found


def main_text(html: str, reference: str | None, varying: dict[int, int], template: frozenset[int]) -> str:
    """A page's text, read with its host's wrapper.

    All articles of a page that aren't in another one are its text.
    """
    page = read_page(html)
    nodes = [n for n in _nodes(page) if not n.surrounds]
    found = [n for n in nodes if n.tag == "article" and not n.within]
    found = found or [n for n in nodes if n.tag == "main"] or [n for n in nodes if n.tag == "article"]
    if not found:
        found = [page]
        if reference:
            tree, _ = _reference(reference)
            place = content_place(tree, varying)
            every = _nodes(page)
            found = [every[own] for at, own in align(tree, outline(page)) if at == place] or found
    return "\n\n".join(block for node in found for block in _blocks(node, template))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c) for c in ("html", "reference", "varying", "template")]
        found = [
            main_text(
                html.as_py(),
                reference.as_py(),
                {v["place"]: v["length"] for v in varying.as_py() or []},
                frozenset(template.as_py() or []),
            )
            for html, reference, varying, template in zip(*columns)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(found, pa.string())],
            names=["page_id", "url", "text"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text``.

    ``pages`` has ``page_id, url, html``.  Text blocks are joined by an empty
    line, with single spaces inside.  A null or empty page has an empty text;
    pages without a host share one.  A host with fewer than ``LEAST_PAGES``
    pages has no template, and its pages are read by their own markup.
    """
    source = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z]+://([^/?#]*)", 1)), F.lit("")).alias("host"),
    )
    outlines = keep(source.select("page_id", "host", "html").mapInArrow(_outlines, OUTLINES))
    is_empty = F.col("outline") == json.dumps(outline(read_page("")))
    hosts = keep(
        outlines.groupBy("host").agg(
            F.min_by("outline", F.struct(is_empty, "page_id")).alias("reference"), F.count("*").alias("n_pages")
        )
    )
    compared = join_groups(outlines, hosts, "host", "n_pages").where(F.col("n_pages") >= LEAST_PAGES)
    votes = (
        compared.select("host", "outline", F.coalesce("reference", "outline").alias("reference"))
        .mapInArrow(_votes, VOTES)
        .groupBy("host", "place", "block")
        .agg(F.count("*").alias("n"), F.sum("length").alias("length"))
    )
    of_host = votes.join(hosts.select("host", "n_pages"), "host")
    constant = (F.col("block") >= 0) & (F.col("n") >= TEMPLATE_SHARE * F.col("n_pages"))
    learned = of_host.groupBy("host").agg(
        F.collect_list(F.when(F.col("block") < 0, F.struct("place", "length"))).alias("varying"),
        F.collect_set(F.when(constant, F.col("block"))).alias("template"),
    )
    wrappers = keep(hosts.join(learned, "host", "left"))
    return join_groups(source, wrappers, "host", "n_pages").mapInArrow(
        _read, "page_id long, url string, text string"
    )
