"""Token ids and decoded texts against the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from customer_value.llm import bpe, tokenizing
from customer_value.llm.tokenizing import tokenizer_file

TEXTS = [
    "<|endoftext|>foo<|startoftext|>bar <|ENDOFTEXT|> <| x",
    "it's don't'll 's'S Ⅷ ²³ \U0001f642\U0001f642\U0001f44d\U0001f3fd",
    "İstanbul ΑΣ ﬁ x≠= ̸ a≠b é \x1c\x1d a\xa0b",
    "a" * 5000,
    "日本語" * 50,
    "hahahahahahaha aaaabbbbaaaabbbb",
    "",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_file("word_bpe_49k.json")


def whole(definition: str, texts: list[str]) -> list[tuple[bytes, str]]:
    tokenizer = Tokenizer.from_str(definition)
    found = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return [(np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)) for ids in found]


def test_random_words_equal_merging(definition):
    rng = random.Random(8)
    letters = "aabbeeinnstthé'1!-"
    texts = TEXTS + ["".join(rng.choices(letters + "  ", k=rng.randrange(300))) for _ in range(400)]
    assert list(bpe.Encoder(definition).ids(texts)) == [ids for ids, _ in whole(definition, texts)]


def test_odd_rows(odd_docs, no_docs, definition):
    docs = odd_docs.collect()
    want = {(r.doc_id, *pair) for r, pair in zip(docs, whole(definition, [r.text or "" for r in docs]))}
    rows = bpe.decode(bpe.encode(odd_docs, definition), definition).collect()
    assert len(rows) == len(docs)
    assert {(r.doc_id, bytes(r.ids), r.decoded) for r in rows} == want
    assert bpe.decode(bpe.encode(no_docs, definition), definition).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="without a decoder"):
        bpe.Vocabulary(tokenizer_file("byte_bpe_50k.json"))


def test_rarely_used_entries_are_forgotten():
    known = tokenizing.Remembered(limit=100 * (tokenizing.ENTRY_BYTES + 8))
    for i in range(1000):
        for key in known.recall([b"used", b"%03d" % i]):
            known.add(key, key)
        assert known.recent[b"used"] == b"used"
    assert len(known.recent) + len(known.older) <= 102
    assert known.recall([b"000"]) == [b"000"]
