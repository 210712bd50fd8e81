import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from customer_value.llm import exact_dedup, line_dedup, near_dedup
from customer_value.llm.groups import components
from customer_value.llm.queries import exact_copies, new_index
from customer_value.llm.shingles import shingle_hashes
from tests.compare import data_dir


def test_second_load_is_held_against_the_index(spark):
    index = new_index(spark)
    first = index.load(spark.createDataFrame([(5, "a"), (6, "b"), (7, "a")], "doc_id long, text string"))
    second = index.load(spark.createDataFrame([(8, "a"), (9, "c")], "doc_id long, text string"))
    assert index.rows().count() == 3
    rows = exact_dedup.groups_of_equal_texts(first.unionByName(second), index).collect()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert got == {
        5: (7, 3, False),
        6: (6, 1, True),
        7: (7, 3, True),
        8: (7, 3, False),
        9: (9, 1, True),
    }


def test_index_is_found_again_in_its_folder(spark, tmp_path):
    one = exact_dedup.DigestIndex(spark, "first_index", str(tmp_path / "index"), 4)
    one.load(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    two = exact_dedup.DigestIndex(spark, "same_index", str(tmp_path / "index"), 4)
    two.load(spark.createDataFrame([(2, "a"), (3, "b")], "doc_id long, text string"))
    assert sorted(r.keep_id for r in two.rows().collect()) == [1, 3]


def test_exact_copies_of_odd_rows(spark, odd_docs, no_docs):
    index = new_index(spark)
    rows = exact_dedup.groups_of_equal_texts(index.load(odd_docs), index).collect()
    assert len(rows) == odd_docs.count()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows if r.doc_id in (1, 2, 3, 4)} == {
        (1, 2, 3),
        (2, 2, 3),
        (3, 4, 2),
        (4, 4, 2),
    }
    empty = new_index(spark)
    assert exact_dedup.groups_of_equal_texts(empty.load(no_docs), empty).count() == 0


def brute_force_components(texts, percent=85):
    sets = {i: set(shingle_hashes(t or "").tolist()) for i, t in texts}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 7, 40, 150]))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            texts.append((len(texts), " ".join(copy)))
    texts += [(len(texts), None), (len(texts) + 1, ""), (len(texts) + 2, "\n ")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force_components(texts)


def test_the_corpus_keeps_one_of_texts_that_are_80_percent_alike(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [f"other{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # 86 of 106 shingles are in both 1 and 2
    assert sorted(r.doc_id for r in corpus_pipeline.dissimilar_documents(spark, docs, "").collect()) == [1, 3]


def test_links_beyond_the_first_members_of_a_bucket_are_found(spark):
    """Many texts share half of their words; the few links between them are all found."""
    rng = random.Random(8)
    shared = [f"s{i}" for i in range(60)]
    texts = []
    for _ in range(90):
        own = [f"o{rng.randrange(10**6)}" for _ in range(30)]
        for ending in ("one", "two"):
            texts.append((len(texts), " ".join(shared + own + [ending])))
    rng.shuffle(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force_components(texts)
    assert sum(r.kept for r in rows) == 90


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: r.component_id for r in rows}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, None: None}
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        both, own = rng.integers(0, 2**63, 800, np.uint64), rng.integers(0, 2**63, 200, np.uint64)
        one = near_dedup.registers(np.unique(both))
        two = near_dedup.registers(np.unique(np.concatenate([both[:700], own])))
        errors.append(near_dedup.estimated_similarity((one == two).sum()) - 700 / 1000)
    assert abs(np.mean(errors)) < 0.03


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100) | {200: 200, 201: 200}
    assert {r.id: r.component for r in rows} == want and len(rows) == len(want)


def test_repeated_lines_keep_the_first_and_the_offsets(spark):
    line = "One line of nine words that two documents share"
    other = "Another line of words that occurs twice in one text"
    docs = spark.createDataFrame(
        [(1, f"short\n{line}\né"), (2, f"é {other}\n{line.upper()} \nshort\né  {other}"), (3, None)],
        "doc_id long, text string",
    )
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows[1].text == f"short\n{line}\né" and rows[1].removed == []
    assert rows[2].text == f"é {other}\nshort"
    text = f"é {other}\n{line.upper()} \nshort\né  {other}"
    assert [text[s.start : s.end] for s in rows[2].removed] == [line.upper() + " ", f"é  {other}"]
    assert [(s.first_doc_id, s.first_line) for s in rows[2].removed] == [(1, 1), (2, 0)]
    assert rows[3].text == ""


def test_repeated_passages_inside_lines_are_removed(spark):
    passage = (
        "The river rose by two metres within one single night. Nobody slept.\n"
        "In the morning all of the boats were gone. Why?"
    )
    text = f"Nobody slept. Second text. {passage} More follows."
    docs = spark.createDataFrame(
        [(1, f"First text. {passage} It ends."), (2, text), (3, "Why? Nobody slept.")], "doc_id long, text string"
    )
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows[1].text == f"First text. {passage} It ends." and rows[3].text == "Why? Nobody slept."
    assert rows[2].text == "Nobody slept. Second text.\nMore follows."
    assert " ".join(text[s.start : s.end] for s in rows[2].removed).split() == passage.split()


def test_repeated_lines_of_odd_rows(odd_docs, no_docs):
    rows = line_dedup.remove_repeated_lines(odd_docs, min_words=4).collect()
    assert len(rows) >= odd_docs.count()
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "b", "é", " ", "x y"]), max_size=12))
def test_shingle_count(words):
    lowered = [w.lower() if w.isascii() else w for w in words]
    want = {tuple(lowered[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    assert len(shingle_hashes("\t ".join(words))) == len(want)


def test_exact_copies_equal_grouping_by_text(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    ids = {}
    for doc in docs:
        ids.setdefault(doc.text or "", []).append(doc.doc_id)
    expected = {
        (doc_id, max(same), len(same), doc_id == max(same), hashlib.sha256(text.encode()).hexdigest())
        for text, same in ids.items()
        for doc_id in same
    }
    found = exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(docs) and {tuple(r) for r in found} == expected
