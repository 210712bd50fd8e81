"""Personal data in texts: strict patterns, plus spans that weak labelers agree on.

Mail addresses, IP addresses, card numbers and international phone numbers
are found by pattern.  Looser candidates (numbers written like a phone
number, disguised mail addresses) are judged without labelled data: a form,
a gazetteer and a context labeler vote on every candidate, expectation
maximisation estimates how reliable each one is, and the resulting
probabilities train a span classifier that has the final say.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from customer_value.llm.spans import labelled, let, matches, overlaps
from customer_value.llm.tables import keep, texts

# A run can only begin where it is not already under way, or where the last
# match ended; without that, a long run would be tried from each character.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_NUMBER = r"(?<![0-9A-Za-z.+])\(?[0-9]{2,5}\)?[\x20./-]?[0-9]{2,5}(?:[\x20.-][0-9]{2,5}){1,3}(?![0-9A-Za-z])"
LOOSE_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(](?i:at)[\])]\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:\.|[\[(](?i:dot)[\])])\x20?[A-Za-z]{2,24}){1,4}"
)

KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("number", "mailbox")

#: Country calling codes of one to three digits, by their leading digits.
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2}"
#: Endings that mail hosts commonly have.
HOST_ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|ch|at|eu|us|au|jp"
#: First digits of the large card networks.
CARD_NETWORKS = "4|5[1-5]|2[2-7]|3[47]|6011|65|35|62"
#: Words that announce personal data, and words that announce another number.
CUES = "phone|tel|call|mobile|fax|mail|contact|reach|card|visa|address|ip|telefon|anruf|correo|courriel"
OTHER_CUES = "version|isbn|license|page|figure|table|chapter|article|order|invoice|no|nr|id|doi"

LABELERS = ("form", "gazetteer", "context")


def _part_values_fit(text: Column) -> Column:
    """Whether all four parts of an IP address are at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return text.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _votes(span: Column) -> Column:
    """Each labeler's vote on a span: 1 personal, 0 not, -1 no opinion."""
    kind, text, before = span["kind"], span["text"], F.lower(span["before"])
    digits = _digits(text)
    form = (
        F.when(text.rlike(r"^(19|20)[0-9]{2}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}$"), 0)
        .when(text.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"), 1)
        .when(kind == "number", F.when(F.length(digits).between(9, 13), -1).otherwise(0))
        .otherwise(1)
    )
    gazetteer = (
        F.when(
            kind.isin("email", "mailbox"),
            F.when(F.lower(text).rlike(rf"(?:{HOST_ENDINGS})$"), 1).otherwise(-1),
        )
        .when(kind == "ip", F.when(text.rlike(r"^(0|127|255)\."), 0).otherwise(1))
        .when(kind == "card", F.when(digits.rlike(f"^(?:{CARD_NETWORKS})"), 1).otherwise(0))
        .when(kind == "phone", F.when(digits.rlike(f"^(?:{CALLING_CODES})"), 1).otherwise(0))
        .otherwise(F.when(digits.rlike("^(?:00|0[1-9]|[2-9][0-9]{2}[2-9])"), 1).otherwise(0))
    )
    context = (
        F.when(before.rlike(rf"\b(?:{CUES})\b[^\n]{{0,20}}$"), 1)
        .when(before.rlike(rf"\b(?:{OTHER_CUES})\b[^\n]{{0,6}}$"), 0)
        .otherwise(-1)
    )
    return F.struct(form.alias("form"), gazetteer.alias("gazetteer"), context.alias("context"))


def _features(span: Column) -> Column:
    """What the classifier sees of a span: few values each, and no vote."""
    text = span["text"]
    return F.array(
        F.concat(F.lit("digits="), F.least(F.length(_digits(text)), F.lit(20)).cast("string")),
        F.concat(F.lit("length="), F.least(F.length(text) / 4, F.lit(12)).cast("int").cast("string")),
        F.concat(F.lit("hyphen="), text.contains("-").cast("string")),
        F.concat(F.lit("dot="), text.contains(".").cast("string")),
        F.concat(F.lit("space="), text.contains(" ").cast("string")),
        F.concat(F.lit("bracket="), text.rlike(r"[\[(]").cast("string")),
        F.concat(F.lit("letters="), text.rlike("[A-Za-z]").cast("string")),
        F.concat(F.lit("line_start="), span["before"].rlike("(^|\n)$").cast("string")),
    )


def label_model(patterns: list[Row], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of personal data for each combination of votes.

    ``patterns`` has one row per combination with its ``count``: at most
    3 to the power of the number of labelers.  Expectation maximisation over
    labelers taken as independent given the truth, started at the majority.
    """
    counts = {tuple(r[v] for v in LABELERS): r["count"] for r in patterns}
    belief = {
        votes: (1 + votes.count(1)) / (2 + votes.count(1) + votes.count(0)) for votes in counts
    }
    for _ in range(rounds):
        mass = [1.0, 1.0]
        seen = [defaultdict(lambda: 0.1), defaultdict(lambda: 0.1)]
        for votes, n in counts.items():
            for truth, p in ((0, 1 - belief[votes]), (1, belief[votes])):
                mass[truth] += n * p
                for labeler in enumerate(votes):
                    seen[truth][labeler] += n * p
        for votes in counts:
            odds = math.log(mass[1] / mass[0])
            for labeler in enumerate(votes):
                odds += math.log(seen[1][labeler] / (mass[1] + 0.3))
                odds -= math.log(seen[0][labeler] / (mass[0] + 0.3))
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _lookup(values: dict, default: float):
    """A function from a key column to the number that ``values`` has for it."""
    if not values:
        return lambda key: F.lit(default)
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return lambda key: F.coalesce(F.try_element_at(table, key), F.lit(default))


def _vote_key(votes: Column) -> Column:
    return F.concat_ws("/", *[votes[v].cast("string") for v in LABELERS])


def train_classifier(candidates: DataFrame):
    """Learn from unlabelled spans; return a function from a span to its log-odds.

    ``candidates`` has a column ``span``.  Only counts by vote combination
    and by feature value leave the cluster, both of which have a fixed bound.
    """
    voted = keep(
        candidates.select(_votes(F.col("span")).alias("v"), _features(F.col("span")).alias("f"))
    )
    belief = label_model(voted.groupBy(*[F.col(f"v.{v}") for v in LABELERS]).count().collect())
    probability = _lookup({"/".join(map(str, k)): p for k, p in belief.items()}, 0.5)
    weighted = voted.select(F.explode("f").alias("f"), probability(_vote_key(F.col("v"))).alias("p"))
    rows = weighted.groupBy("f").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    sums = {r["f"]: (r["yes"], r["no"]) for r in rows.collect()}
    one = [v for k, v in sums.items() if k.startswith("hyphen=")]
    yes, no = (1 + sum(v[i] for v in one) for i in (0, 1))
    odds = _lookup(
        {k: math.log((a + 0.5) / (yes + 1)) - math.log((b + 0.5) / (no + 1)) for k, (a, b) in sums.items()},
        0.0,
    )
    prior = math.log(yes / no)

    def score(span: Column) -> Column:
        return F.aggregate(_features(span), F.lit(prior), lambda total, f: total + odds(f))

    return score


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, base, extra``, arrays of spans.

    ``base`` holds every match of the strict patterns that passes its check
    (IP parts up to 255, 14 to 19 card digits with a valid check digit, 10 to
    15 phone digits).  ``extra`` holds loose candidates that touch no base
    span and that the trained classifier takes for personal data.  A null or
    empty text has no spans; a table without candidates trains nothing.
    """
    text = F.col("text")
    base = labelled(
        {
            "email": matches(text, EMAIL),
            "ip": F.filter(matches(text, IP), lambda s: _part_values_fit(s["text"])),
            "card": F.filter(
                matches(text, CARD),
                lambda s: let(
                    _digits(s["text"]), lambda d: F.length(d).between(14, 19) & F.call_function("luhn_check", d)
                ),
            ),
            "phone": F.filter(
                matches(text, PHONE), lambda s: F.length(_digits(s["text"])).between(10, 15)
            ),
        }
    )
    loose = labelled(
        {"number": matches(text, LOOSE_NUMBER), "mailbox": matches(text, LOOSE_EMAIL)}
    )
    found = keep(
        texts(docs, id_col, text_col).select(
            "doc_id",
            F.inline(
                F.array(
                    let(
                        base,
                        lambda b: F.struct(
                            b.alias("base"),
                            F.filter(loose, lambda s: ~overlaps(s, b)).alias("loose"),
                        ),
                    )
                )
            ),
        )
    )
    score = train_classifier(found.select(F.explode(F.concat("base", "loose")).alias("span")))
    return found.select(
        "doc_id", "base", F.filter("loose", lambda s: score(s) > 0).alias("extra")
    )
