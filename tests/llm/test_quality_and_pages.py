import random

import pytest
from pyspark.sql import functions as F

from customer_value.llm import html_text, quality


def test_quality_of_unseen_texts(spark):
    rng = random.Random(5)
    words = "the of and house river walks slowly toward evening light".split()

    def good():
        return " ".join(rng.choices(words, k=40)) + "."

    def bad():
        return rng.choice(["$$$ ### %%% ", "BUY NOW!! ", "same "]) * 30

    docs = [(i, good() if i % 3 else bad()) for i in range(240)]
    table = spark.createDataFrame([*docs, (None, None), (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(160)] + [(161, None), (None, 1)], "doc_id long, quality int"
    )
    model = quality.fit(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", quality.score_column(table, model).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(160, 240))
    assert all(0 <= s <= 1 for s in scores.values())


def test_quality_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(odd_docs, labels)
    assert {r.s for r in odd_docs.select(quality.score_column(odd_docs, model).alias("s")).collect()} == {0.5}
    assert no_docs.select(quality.score_column(no_docs, model)).count() == 0


def page(i, body):
    return (i, f"https://host.example/{i}", body)


def test_article_without_its_surroundings(spark):
    body = (
        "<title>t</title><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><header><h1>Head &amp; line</h1></header><p><b>One\n two<br>three<p>Four&nbsp;five"
        "<script>var t='</p>'</script><form>Search</form><aside>More</aside></article>"
        "<section class='comments'><p>First!</p></section><footer>&copy; us</footer>"
    )
    rows = spark.createDataFrame(
        [page(1, body), page(2, None), (3, None, ""), page(4, "<p>"), page(5, "<div>" * 5000 + "deep")],
        "page_id long, url string, html string",
    )
    got = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert got == {1: "Head & line\n\nOne two three\n\nFour five", 2: "", 3: "", 4: "", 5: "deep"}
    assert html_text.extract_text(rows.where("false")).count() == 0


def test_template_is_learned_from_pages_without_markup(spark):
    pages = [
        page(
            i,
            f"<div id=top>Site name</div><div id=x><div class=c><p>Text {i} says {'a lot ' * i}</p>"
            f"<p>and {i} more</p></div></div><div>Made by us</div>",
        )
        for i in range(1, 12)
    ]
    rows = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    for r in rows.collect():
        i = r.page_id
        assert r.text == " ".join(f"Text {i} says {'a lot ' * i}".split()) + f"\n\nand {i} more"


@pytest.mark.parametrize(
    "body, text",
    [
        ("<div class='content no-sidebar'><nav>Menu</nav><article><p>One</article></div>", "One"),
        ("<form><div class=menu>Menu</div><article><p>One</p><p>Two</article></form>", "One\n\nTwo"),
        ("<article><p>One<section id=related-work><p>Two</section><div class=related>More</div></article>", "One\n\nTwo"),
        ("<article><p>One</article><div class=ad>Buy</div><article><p>A longer two</article>", "One\n\nA longer two"),
        ("<div>" * 61 + "<div class=menu>Menu</div><p>One" + "</div>" * 61, "One"),
        ("<div>" * 200 + "<div class=menu>Menu</div><p>One" + "</div>" * 200 + "<p>Two", "One\n\nTwo"),
        ("<form id=search><p>One is the text</p><ul class=menu><li>Menu</ul></form><p>End", "One is the text\n\nEnd"),
        ("<article><p>One<section class=comments><p>A long comment of a reader</section></article>", "One"),
        ("<main><p>One<article class=comment><p>First!</article></main>", "One"),
    ],
)
def test_text_within_unusual_markup(body, text):
    assert html_text.main_text(f"<html><body>{body}</body></html>", None, {}, frozenset()) == text


def test_an_empty_first_page_does_not_hide_a_template(spark):
    pages = [page(0, "")] + [page(i, f"<div>Site name</div><div><p>Text {i} of {i * 7}</p></div>") for i in range(1, 12)]
    docs = spark.createDataFrame(pages + pages[3:4], "page_id long, url string, html string").withColumn("host", F.lit(1))
    rows = html_text.extract_text(docs).collect()
    assert sorted((r.page_id, r.text) for r in rows) == sorted(
        [(0, ""), (3, "Text 3 of 21"), *((i, f"Text {i} of {i * 7}") for i in range(1, 12))]
    )
