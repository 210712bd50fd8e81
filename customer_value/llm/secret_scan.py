"""Secrets in texts: known forms, and strings too random to be words.

Assignments, access keys and long hexadecimal strings are found by pattern.
Any other long unbroken string is scored by the Shannon entropy of its
characters in a sliding window, against the threshold of the character class
it is written in, unless an allow-listed pattern explains it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.llm.spans import labelled, let, matches, overlaps
from customer_value.llm.tables import texts

ASSIGNMENT = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
    r"([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEXADECIMAL = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``members`` only; ``threshold`` is in bits a character."""

    members: str
    threshold: float


#: Narrowest first: a string belongs to the first class that covers it.
CLASSES = (
    CharacterClass("[0-9]", 3.2),
    CharacterClass("[0-9a-fA-F]", 3.0),
    CharacterClass("[0-9a-z]|[0-9A-Z]", 3.6),
    CharacterClass("[A-Za-z0-9+/_=-]", 3.8),
)

#: Strings that look random but are no secrets: words, also joined ones, in which
#: single small letters hardly ever stand between capitals; placeholders, alphabets
#: and counting sequences; UUIDs.
ALLOWED = (
    r"^(?!.*[A-Z][a-z](?=[A-Z]).*[A-Z][a-z](?=[A-Z]))[A-Za-z_/=+-]*$",
    r"(?i)example|placeholder|changeme|xxxx",
    r"(?i)abcdefgh|0123456789|1234567890",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)

#: The name of a key's kind in front of the key, whose letters would blur the key's own class.
PREFIX = r"^[A-Za-z]{2,10}[_-]+(?=[A-Za-z0-9]{20,}$)"

WINDOW = 20


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any window of an ASCII string.

    The window's character counts are kept from step to step: one character
    enters, one leaves, and only their two terms of the sum of n*log2(n)
    change.  Strings shorter than the window are scored whole.
    """

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def moved(state: Column, char: Column, by: int) -> Column:
        code = F.ascii(char)
        return let(
            F.element_at(state["counts"], code + 1),
            lambda n: F.struct(
                F.transform(
                    state["counts"], lambda c, i: F.when(i == code, c + by).otherwise(c)
                ).alias("counts"),
                (state["total"] - term(n) + term(n + by)).alias("total"),
                state["best"].alias("best"),
            ),
        )

    def step(state: Column, i: Column) -> Column:
        entered = moved(state, F.substring(text, i, F.lit(1)), 1)
        slid = F.when(
            i > window,
            let(entered, lambda s: moved(s, F.substring(text, i - window, F.lit(1)), -1)),
        ).otherwise(entered)
        size = F.least(F.length(text), F.lit(window))
        return let(
            slid,
            lambda s: F.struct(
                s["counts"].alias("counts"),
                s["total"].alias("total"),
                F.when(
                    i >= size, F.greatest(s["best"], F.log2(size) - s["total"] / size)
                )
                .otherwise(s["best"])
                .alias("best"),
            ),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("best"),
    )
    places = F.sequence(F.lit(1), F.length(text))
    return F.when(
        F.length(text) > 0, F.aggregate(places, start, step, lambda s: s["best"])
    ).otherwise(F.lit(0.0))


def looks_random(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a string passes its class's entropy threshold and no allow-list entry."""

    def is_above(key: Column) -> Column:
        threshold = F.lit(math.inf)
        for c in reversed(CLASSES):
            whole = "|".join(f"(?:{part})+" for part in c.members.split("|"))
            threshold = F.when(key.rlike(f"^(?:{whole})$"), F.lit(c.threshold)).otherwise(threshold)
        return peak_entropy(key) >= threshold

    explained = F.lit(False)
    for pattern in allowed:
        explained = explained | text.rlike(pattern)
    # most long strings are words, which no count of characters need settle
    return F.when(explained, F.lit(False)).otherwise(let(F.regexp_replace(text, PREFIX, ""), is_above))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """One row per document: ``doc_id, base, extra``, arrays of spans.

    ``base`` holds assignments with a value of 6 or more characters, access
    keys of 20 or more and lower-case hexadecimal strings of 24 or more, each
    kind's matches leftmost and non-overlapping.  ``extra`` holds the random
    strings that no base span touches; the allow-list applies to these alone.
    A null or empty text has no spans.  One pass, no shuffle.
    """
    text = F.col("text")
    value = rf"^{ASSIGNMENT}$"
    base = labelled(
        {
            "assign": F.filter(
                matches(text, ASSIGNMENT),
                lambda s: F.length(F.regexp_extract(s["text"], value, 2)) >= 6,
            ),
            "access": F.filter(matches(text, ACCESS_KEY), lambda s: F.length(s["text"]) >= 20),
            "hex": matches(text, HEXADECIMAL),
        }
    )
    random = labelled({"entropy": matches(text, CANDIDATE)})
    return texts(docs, id_col, text_col).select(
        "doc_id",
        F.inline(
            F.array(
                let(
                    base,
                    lambda b: F.struct(
                        b.alias("base"),
                        F.filter(
                            random, lambda s: ~overlaps(s, b) & looks_random(s["text"])
                        ).alias("extra"),
                    ),
                )
            )
        ),
    )
