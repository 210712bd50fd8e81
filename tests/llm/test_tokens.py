import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from customer_value.llm import packing, token_counts
from customer_value.llm.tokenizing import tokenizer_file

TEXTS = [
    "a" * 3000 + " b",
    "x  y\n\n z " * 400,
    "<|endoftext|> hé 12 it's " * 300,
    "ab　c d" * 500,
    " " * 2000 + "q",
    "日本語" * 900 + " end",
    "",
]


@pytest.mark.parametrize("chunk, overlap", [(64, 8), (100, 3), (1000, 50)])
def test_spliced_count_equals_whole(chunk, overlap):
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    for text in TEXTS:
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.spliced_count(tokenizer, text, chunk, overlap) == whole


def test_counts_of_odd_rows(odd_docs, no_docs):
    definition = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in token_counts.count_tokens(odd_docs, definition).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode())
    assert token_counts.count_tokens(no_docs, definition).count() == 0


def test_packed_pieces_restore_every_document(spark, no_docs):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    texts = TEXTS + ["Some words, more words... and 3 ends!? " * n for n in range(60)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = packing.pack(docs, definition, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = [ids[at : at + 256] for at in range(0, len(ids), 256)]
        want = [(k, 256 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)]
        assert sorted(pieces[i]) == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / 256 + 1
    assert packing.pack(no_docs, definition).count() == 0


def test_best_fit_takes_the_tightest_room():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]
