"""Near words against a plain edit distance, and the forms and roots that follow."""

import random
import re
from collections import Counter

import pytest

from customer_value.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o), default=None) for w, others in near.items()}
    form = {w: o if o and counts[o] >= 5 * counts[w] else None for w, o in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def made_up_counts() -> dict[str, int]:
    """Random words of few letters, so that many are near each other, and long ones."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abÿé", k=rng.choice((6, 7, 8)))) for _ in range(900)}
    words |= {"a" * n for n in range(6, 14)} | {"z" * 400 + "a", "z" * 400 + "b", "z" * 400}
    return {word: rng.choice((5, 6, 40, 300, 2000)) for word in sorted(words)}


@pytest.mark.parametrize("tile_words", [1024, 5])
def test_near_words_equal_edit_distance_one(spark, made_up_counts, monkeypatch, tile_words):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    counts = spark.createDataFrame(list(made_up_counts.items()), "word string, n long")
    rows = spelling.group_variants(counts).collect()
    assert len(rows) == len(made_up_counts)
    assert {tuple(r) for r in rows} == expected(made_up_counts)


def test_words_are_runs_of_letters(spark, odd_docs):
    texts = [r.text or "" for r in odd_docs.collect()] + ["Ärger×2 ÄRGER naïve—naïve ąb÷c I'm 日本 ퟿"]
    docs = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    want = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == want


def test_forms_of_odd_rows(odd_docs, no_docs):
    rows = {r.word: r for r in spelling.spelling_variants(odd_docs).collect()}
    assert rows["nobody"].n == 6000 and rows["nobody"].root == "nobody"
    assert all(len(w) >= 6 for w in rows)
    assert spelling.spelling_variants(no_docs).count() == 0
