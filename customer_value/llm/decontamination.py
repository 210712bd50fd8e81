"""Documents that hold benchmark items, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become placeholders.
A word that is capitalised only because it may begin a sentence is read both
ways, as a name and as itself.  Windows of template words are looked up by
hash, and where an item's windows are found, the placeholders' values must
have been exchanged consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.llm.tables import keep

#: Template words in a window.
WINDOW = 5

#: Share of an item's windows that a document must hold.
COVERAGE = 0.8

#: Items' windows are broadcast up to this many, some 50 MB; beyond, both sides are shuffled.
MOST_BROADCAST_WINDOWS = 1_000_000

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
#: Stands on both sides of a word that may be a name.
MAYBE = "\u0004"
SLOTS = (NUMBER, NAME, UNIT)

UNITS = (
    "mm|cm|m|km|miles?|feet|foot|inch(?:es)?|meters?|metres?|kilometers?|kilometres?|mg|g|kg|"
    "grams?|kilograms?|pounds?|tons?|ml|l|liters?|litres?|gallons?|seconds?|minutes?|hours?|"
    "days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|kmh|mph"
)


def _spaced(text: Column) -> Column:
    """The text's words with single spaces between them."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _marked(spaced: Column) -> Column:
    """A text with placeholders, in which possible names are marked.

    A capitalised word is a name after a word or comma and a possible name
    elsewhere, as at the start of a sentence; a unit follows a number.  Other
    words lose case and punctuation.
    """
    named = F.regexp_replace(spaced, r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+(?![\p{L}\p{N}])", NAME)
    opened = F.regexp_replace(named, r"(?<![\p{L}\p{N}'’-])\p{Lu}\p{Ll}+(?![\p{L}\p{N}])", f"{MAYBE}$0{MAYBE}")
    counted = F.regexp_replace(F.lower(opened), r"(?<![\p{L}\p{N}])[$€£+-]?[0-9]+(?:[.,:/][0-9]+)*%?", NUMBER)
    measured = F.regexp_replace(
        counted, rf"(?<={NUMBER} ){MAYBE}?(?:{UNITS})(?![\p{{L}}\p{{N}}]){MAYBE}?", UNIT
    )
    return F.regexp_replace(measured, r"\p{Punct}+", "")


def _plain(marked: Column) -> Column:
    """Template words, one for each word of the text, with possible names as they are."""
    return F.split(F.replace(marked, F.lit(MAYBE), F.lit("")), " ")


def _open(marked: Column) -> Column:
    """Template words, one for each word of the text, with placeholders for possible names."""
    return F.split(F.regexp_replace(marked, f"{MAYBE}[^{MAYBE}]*{MAYBE}", NAME), " ")


def _windows(table: DataFrame, window: int, place: str) -> DataFrame:
    """One row per window of words and template, with the window's ``place`` and ``hash``.

    Where both templates agree, there is one row.
    """
    last = F.size("plain") - window + 1
    pairs = F.transform(
        F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.slice("plain", i, window)).alias("plain"),
            F.xxhash64(F.slice("named", i, window)).alias("named"),
        ),
    )
    others = [c for c in table.columns if c not in ("text", "plain", "named")]
    one, two = F.col("pair.plain"), F.col("pair.named")
    return (
        table.select(*others, F.posexplode(pairs).alias(place, "pair"))
        .select(*others, place, F.explode(F.when(one == two, F.array(one)).otherwise(F.array(one, two))).alias("hash"))
    )


def _values(spaced: Column) -> Column:
    """The words of a text without case and surrounding punctuation; numbers keep their sign."""
    bare = r"(?<![^ ])(?:(?![+-][0-9])\p{Punct})+|\p{Punct}+(?![^ ])"
    return F.split(F.regexp_replace(F.lower(spaced), bare, ""), " ")


def _templates(table: DataFrame) -> DataFrame:
    """Adds both templates of a table's texts, as ``plain`` and ``named``."""
    marked = table.withColumn("marked", _marked(F.col("text")))
    return marked.withColumns({"plain": _plain(F.col("marked")), "named": _open(F.col("marked"))}).drop("marked")


def _slots(items: DataFrame) -> DataFrame:
    """``item_id, word, theirs, sure`` of every number, name, unit and possible name in an item.

    A possible name is sure if the item also has it as a name, and none if
    the item also has it in lower case.
    """
    words = F.arrays_zip("plain", "named", _values(F.col("text")).alias("theirs"))
    names = F.transform(F.filter("words", lambda w: w["plain"] == NAME), lambda w: w["theirs"])
    return (
        items.select("item_id", "named", words.alias("words"))
        .select("item_id", "named", names.alias("names"), F.posexplode("words").alias("word", "of"))
        .withColumn("sure", F.col("of.plain").isin(*SLOTS) | F.array_contains("names", F.col("of.theirs")))
        .where(F.col("sure") | (F.col("of.named") == NAME) & ~F.array_contains("named", F.col("of.theirs")))
        .select("item_id", "word", "of.theirs", "sure")
    )


def _consistent(slots: Column, doc: Column) -> Column:
    """Whether each value in an item's slots became one and the same value in the document.

    A possible name counts once it was exchanged.
    """
    pairs = F.transform(slots, lambda s: F.struct(s["theirs"], F.get(doc, s["at"]).alias("ours"), s["sure"]))
    pairs = F.filter(pairs, lambda p: p["sure"] | (p["ours"] != p["theirs"]))
    pairs = F.array_distinct(F.transform(pairs, lambda p: F.struct(p["theirs"], p["ours"])))
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p["theirs"]))) == F.size(pairs)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    coverage: float = COVERAGE,
) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id, item_id, share, at_word``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; more
    columns don't matter.  ``share`` of the item's windows are in the document,
    at least ``coverage``; ``at_word`` is the document's word, from 0, where
    the item begins.  Null and empty texts hold nothing, and an item of fewer
    words than a window is in no document.  Documents without an id are left out.
    """
    spaced = docs.where("doc_id is not null and text is not null").select("doc_id", _spaced(F.col("text")).alias("text"))
    items = keep(
        _templates(benchmark.where("text is not null").select("item_id", _spaced(F.col("text")).alias("text")))
        .withColumn("n_windows", F.size("plain") - window + 1)
        .where("n_windows > 0")
    )
    wanted = keep(_windows(items, window, "place"))
    if wanted.count() <= MOST_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    found = (
        _windows(_templates(spaced), window, "at")
        .join(wanted, "hash")
        .groupBy("doc_id", "item_id", "n_windows")
        .agg(
            F.count_distinct("place").alias("n_found"),
            F.mode(F.col("at") - F.col("place"), True).alias("at_word"),
        )
        .where(F.col("n_found") >= coverage * F.col("n_windows"))
    )
    held = keep(found.select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("share"), "at_word"))
    holding = keep(spaced.join(held.select("doc_id").distinct(), "doc_id", "left_semi"))

    # Words may have been added or left out, so a slot's place follows from the
    # window around it that moved least; another copy of the item lies farther off.
    moved = F.abs(F.col("at") - F.col("place") - F.col("at_word"))
    within = F.explode(F.sequence(F.lit(0), F.lit(window - 1))).alias("nth")
    around = _slots(items).select("*", within).withColumn("place", F.col("word") - F.col("nth"))
    slots = (
        _windows(_templates(holding), window, "at")
        .join(wanted, "hash")
        .join(held, ["doc_id", "item_id"])
        .where(2 * moved <= F.col("n_windows") + window)
        .join(around, ["item_id", "place"])
        .groupBy("doc_id", "item_id", "word", "theirs", "sure")
        .agg(F.min(F.struct(moved.alias("moved"), (F.col("at") + F.col("nth")).alias("at")))["at"].alias("at"))
        .groupBy("doc_id", "item_id")
        .agg(F.collect_list(F.struct("theirs", "sure", "at")).alias("slots"))
    )
    exchanged = (
        slots.join(holding.select("doc_id", _values(F.col("text")).alias("doc")), "doc_id")
        .where(~_consistent(F.col("slots"), F.col("doc")))
        .select("doc_id", "item_id")
    )
    return held.join(exchanged, ["doc_id", "item_id"], "left_anti").select("doc_id", "item_id", "share", "at_word")
