"""Credentials and personal data in these tests are made up."""

import random
import re
from collections import Counter

from customer_value.llm import decontamination, pii, secret_scan

KEY = "AKIA" + "Q7" * 9
HEX = "0f3b9c2a71de" * 3


def spans(row, part):
    return [(s.kind, s.start, s.end) for s in row[part]]


def test_secrets_have_code_point_places(spark):
    text = f"é𝄞 Password = 'hunter22' api-key:no api_key=short secret: \"longer-value\" {KEY} and {HEX}!"
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = {text[a:b] for _, a, b in spans(row, "base")}
    assert found == {"Password = 'hunter22", 'secret: "longer-value', KEY, HEX}


def test_random_strings_are_found_and_explained_ones_are_not(spark):
    token = "gh9Zk2LxQ7vTn4RbW8mYc3Pd"
    texts = [
        f"key {token} end",
        "an averylongcompoundwordwithoutanydigits here",
        "id 123e4567-e89b-12d3-a456-426614174000 is a number",
        "EXAMPLEgh9Zk2LxQ7vTn4RbW8mY",
        "aaaaaaaaaaaaaaaaaaaaaaaa1",
    ]
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    extra = {r.doc_id: spans(r, "extra") for r in rows.collect()}
    assert extra == {0: [("entropy", 4, 4 + len(token))], 1: [], 2: [], 3: [], 4: []}


def test_entropy_equals_the_best_window(spark):
    import math

    from pyspark.sql import functions as F

    texts = ["", "a", "abcabc", "a1b2c3d4e5f6g7h8i9j0aaaaaaaaaaaa", "zz" * 30 + "Qw3rTy9"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.e for r in docs.select("text", secret_scan.peak_entropy(F.col("text"), 20).alias("e")).collect()}

    def entropy(part):
        return -sum(n / len(part) * math.log2(n / len(part)) for n in Counter(part).values())

    for t in texts:
        windows = [t[i : i + 20] for i in range(max(1, len(t) - 19))] if t else []
        assert abs(got[t] - max(map(entropy, windows), default=0)) < 1e-9


def test_personal_data_matches_plain_patterns(spark):
    text = (
        "mail a.b@c.example.org or x@y, from 10.0.0.300 and 192.168.001.20, card 4111 1111 1111 1111, "
        "not 4111 1111 1111 1112, call +1 (777) 555-7427 now. " + "1" * 20_000 + "." * 20_000 + " a@b.c.d_e@f.g"
    )
    row = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    mail = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text[:200])]
    found = Counter(kind for kind, *_ in spans(row, "base"))
    assert found == {"email": 3, "ip": 1, "card": 1, "phone": 1}
    assert ("email", *mail[0]) in spans(row, "base")


def test_votes_find_loose_phone_numbers(spark):
    rows = [(i, f"please call 555 {200 + i} {4000 + i} or phone +1 (777) 555-7{100 + i}") for i in range(60)]
    rows += [(100 + i, f"made on 2021-03-{10 + i % 20} in version 12.34.56") for i in range(60)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    extra = {r.doc_id: len(r.extra) for r in found}
    assert all(extra[i] == 1 for i in range(60)) and not any(extra[100 + i] for i in range(60))


def test_label_model_trusts_labelers_that_agree():
    votes = [(1, 1, 1, 40), (1, 1, -1, 30), (0, 0, 1, 20), (0, 0, 0, 60), (1, 0, 0, 2)]
    rows = [dict(zip((*pii.LABELERS, "count"), v)) for v in votes]
    belief = pii.label_model(rows)
    assert belief[1, 1, 1] > 0.9 and belief[1, 1, -1] > 0.9
    assert belief[0, 0, 0] < 0.1 and belief[0, 0, 1] < 0.5


def test_odd_rows_have_defined_spans(odd_docs, no_docs):
    for find in (secret_scan.find_secrets, pii.find_personal_data):
        rows = find(odd_docs).collect()
        assert len(rows) == odd_docs.count()
        assert not any(r.base or r.extra for r in rows)
        assert find(no_docs).count() == 0


ITEM = "Tom has 12 apples and gives Anna 5 of them, so how many apples does Tom have after 3 days?"


def test_leaks_with_other_numbers_and_names(spark):
    docs = [
        (1, "Intro words. " + ITEM + " And more."),
        (2, "Here Bob has 99 apples and gives Jane 7 of them, so how many apples does Bob have after 4 days?"),
        (3, "Here Bob has 99 apples and gives Jane 7 of them, so how many apples does Jim have after 4 days?"),
        (4, "Tom has 12 apples and nothing else of note happens to him in this story about orchards."),
        (5, None),
    ]
    items = [(7, "Here " + ITEM), (8, None), (9, "too short"), (7, "Here " + ITEM)]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items[:3], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}


def leaks(spark, item, *texts):
    """Which of the texts hold the item."""
    found = decontamination.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string"),
    )
    return sorted(r.doc_id for r in found.collect())


def test_leaks_with_added_words_and_punctuation(spark):
    item = (
        "On the market Tom has 12 apples and 30 pears, then sells some of the fruit to a friend who pays "
        "with coins, and in the evening Tom counts 12 apples again while the pears are all gone by now."
    )
    texts = [
        item,
        item.replace("12 apples again", "12, apples again"),
        item.replace("then sells", "then quickly sells"),
        item.replace("evening Tom", "evening, Tom,"),
        item.replace("12 apples again", "17 apples again"),
    ]
    assert leaks(spark, item, *texts) == [0, 1, 2, 3]


def test_leaks_of_items_with_names_at_the_start_of_sentences(spark):
    item = "Tom has 5 apples. Anna has 7 apples. How many apples do they have together in all?"
    texts = [
        "Bob has 3 apples. Jane has 9 apples. How many apples do they have together in all?",
        "A question: Bob has 3 apples. Jane has 9 apples. How many apples do they have together in all?",
        "Here Bob has 3 apples, Jane has 9 apples. How many apples do they have together in all?",
        "Bob likes 3 pears. Jane eats 9 plums. How many of them do they have left in the end?",
    ]
    assert leaks(spark, item, *texts) == [0, 1, 2]
    again = "Tom has 12 apples and gives 5 of them away, so how many apples does Tom have after 3 days?"
    other = again.replace("Tom", "Bob").replace("12", "40")
    assert leaks(spark, again, other, other.replace("does Bob", "does Jim")) == [0]


def test_leaks_without_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "nothing of this is in any of those documents")], "item_id long, text string")
    assert decontamination.contaminated(odd_docs, items).count() == 0
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.contaminated(odd_docs, items.where("false")).count() == 0


def test_keys_of_letters_and_prefixed_keys(spark):
    """Random keys, made up for the test, and long names that are none."""
    rng = random.Random(12)
    letters = "".join(chr(c) for c in (*range(65, 91), *range(97, 123)))
    keys = ["".join(rng.choices(letters, k=34)) for _ in range(60)]
    keys += ["ghp_" + "".join(rng.choices("abcdef0123456789", k=36)).upper() for _ in range(20)]
    keys += ["ghp_" + "".join(rng.choices("abcdefabcdefg0123456789", k=36)) for _ in range(20)]
    names = [
        "getUserNameFromRequestContext", "convertToBaseCurrency", "Donaudampfschifffahrtsgesellschaft",
        "some_module/path-to/another_file", "INTERNATIONALIZATION", "AbstractSingletonProxyFactoryBean",
    ]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + names)], "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(docs).collect() if r.base or r.extra}
    assert len(found & set(range(len(keys)))) >= 0.9 * len(keys)
    assert not found & set(range(len(keys), len(keys + names)))


def test_base_secrets_equal_plain_patterns(spark):
    rng = random.Random(7)
    parts = ["password", "Api_Key", "TOKEN", "=", ":", " ", '"', "'", "AKIA", "ABCD1234", "deadbeef01", "x/y+z", "é", "\n", ";"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    patterns = {
        "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        want = {
            (kind, m.start(), m.end())
            for kind, (pattern, group, least) in patterns.items()
            for m in re.finditer(pattern, texts[r.doc_id])
            if len(m[group]) >= least
        }
        assert set(spans(r, "base")) == want


def plain_personal_data(text):
    """Spans of ``text`` by plain patterns and checks, one kind after the other."""
    mail = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    found = {("email", *m.span()) for m in re.finditer(mail, text)}
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.add(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        if 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.add(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.add(("phone", *m.span()))
    return found


def test_base_personal_data_equals_plain_patterns(spark):
    pick = random.Random(5)
    parts = ["1", "4", "25", "255", "256", "4111", "1111", " ", "-", ".", "+", "(", ")", "a", "@", "b.c", "é𝄞", "_", "\n"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(2500)]
    texts += ["".join(pick.choices(["4111", "1111", "0", " ", "-"], k=pick.randrange(4, 9))) for _ in range(1500)]
    texts += ["".join(pick.choices(["10.", "255.", "256.", "007.", "9", "x"], k=pick.randrange(3, 9))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pii.find_personal_data(docs).collect()
    expected = [plain_personal_data(text) for text in texts]
    assert {kind for found in expected for kind, *_ in found} == {"email", "ip", "card", "phone"}
    wrong = [texts[r.doc_id] for r in rows if set(spans(r, "base")) != expected[r.doc_id]]
    assert len(rows) == len(texts) and not wrong
