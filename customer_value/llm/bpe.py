"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The last token of a prefix's encoding is the same whatever follows within
the prefix: among the tokens that end there, exactly one is compatible with the
last token of the prefix before it.  An automaton finds the tokens that end at
each place, so one pass over a word stores the last token of every prefix, and
following those from the end back gives the word's tokens.  No merge is ever
carried out, and the work grows with a word's length only.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from customer_value.llm.tables import texts
from customer_value.llm.tokenizing import ChunkEncoder, groups_of_texts, load

#: Stands for a word's end in the automaton; no byte has this letter.
END = "\0"

#: Compatible pairs of tokens that a worker remembers before it starts anew.
REMEMBERED_PAIRS = 500_000

#: Tokens that are decoded at once.
TOKENS_AT_ONCE = 1_000_000


@lru_cache(maxsize=1)
def token_strings(definition: str) -> list[str]:
    """A tokenizer file's tokens by id."""
    file = json.loads(definition)
    named = file["model"]["vocab"] | {token["content"]: token["id"] for token in file["added_tokens"]}
    strings = [""] * (1 + max(named.values()))
    for token, i in named.items():
        strings[i] = token
    return strings


class Vocabulary:
    """The tokens of a tokenizer file and how merges build them.

    Reads byte-pair encodings whose tokenizer drops white space and has no
    decoder of its own, with or without a suffix that marks a word's end.
    """

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        extras = ("continuing_subword_prefix", "ignore_merges", "dropout", "unk_token", "byte_fallback")
        if model["type"] != "BPE" or any(map(model.get, extras)) or file.get("decoder"):
            raise ValueError("only plain byte-pair encodings without a decoder can be read")
        ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        if not all(name.startswith("<|") and len(name.split()) == 1 for name in self.special):
            raise ValueError("special tokens must begin with <| and have no spaces")
        self.size = 1 + max({**ids, **self.special}.values())
        #: When a merge makes a token, and from which two.
        self.made: dict[int, tuple[int, int, int]] = {}
        #: When two neighbouring tokens are merged.
        self.merged: dict[tuple[int, int], int] = {}
        for when, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.made[ids[left + right]] = (when, ids[left], ids[right])
            self.merged[ids[left], ids[right]] = when
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if self._arises(i):
                at_end = self.suffix and token.endswith(self.suffix)
                letters = token.removesuffix(self.suffix) + END if at_end else token
                self.automaton.add_word(letters, (i, len(letters)))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}

    def _arises(self, token: int) -> bool:
        """Whether merging a token's own letters ends in the token."""
        if token not in self.made:
            return True
        when, left, right = self.made[token]
        return self.stay_apart(left, right, when)

    def stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge before ``until`` joins two neighbouring tokens or parts of them.

        Goes back in time: the token made last is split, and the parts at the
        border are looked at.  They were neighbours until that token was made.
        Equal merges happen from left to right, so one across the border comes
        before the same one on its right and after the one on its left.
        """
        while True:
            if self.merged.get((left, right), math.inf) < until:
                return False
            one, two = self.made.get(left), self.made.get(right)
            if one and (not two or one[0] > two[0]):
                until, left = one[0], one[2]
            elif two:
                until, right = two[0] + 0.5, two[1]
            else:
                return True

    def encode_word(self, letters: str) -> list[int]:
        """The ids of one word, given in the letters that the vocabulary is written in."""
        if self.suffix:
            letters += END
        last = [-1] * (len(letters) + 1)
        before = [0] * (len(letters) + 1)
        known, width = self.compatible, self.size
        for at, (token, size) in self.automaton.iter(letters):
            if last[at + 1] >= 0:
                continue
            start = at + 1 - size
            if start:
                pair = last[start] * width + token
                fits = known.get(pair)
                if fits is None:
                    if len(known) >= REMEMBERED_PAIRS:
                        known.clear()
                    fits = known[pair] = last[start] >= 0 and self.stay_apart(last[start], token)
                if not fits:
                    continue
            last[at + 1], before[at + 1] = token, start
        ids, at = [], len(letters)
        while at:
            if last[at] < 0:
                raise ValueError(f"the vocabulary has no tokens for {letters!r}")
            ids.append(last[at])
            at = before[at]
        return ids[::-1]


class Encoder(ChunkEncoder):
    """Encodes texts; the file's own rules normalise a chunk and split it into words."""

    def __init__(self, definition: str):
        super().__init__()
        self.vocabulary = Vocabulary(definition)
        self.rules = load(definition)
        names = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None

    def _words(self, text: str) -> list[str]:
        """The words of a text without special tokens, in the vocabulary's letters."""
        normal = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def _encode(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for part in self.special.split(chunk) if self.special else [chunk]:
            if part in self.vocabulary.special:
                ids.append(self.vocabulary.special[part])
            elif part:
                ids += chain.from_iterable(map(self.vocabulary.encode_word, self._words(part)))
        return ids

    def _learn(self, unknown: list[bytes]) -> None:
        """Remember the ids of new chunks.

        Chunks of letters are mostly one word each, so they are split
        together; if that gives another number of words, one by one.
        """
        decoded = {chunk: chunk.decode() for chunk in unknown}
        together = [chunk for chunk in unknown if decoded[chunk].isalpha()]
        words = self._words(" ".join(map(decoded.pop, together)))
        if len(words) == len(together):
            found = zip(together, map(self.vocabulary.encode_word, words))
        else:
            found = ((chunk, self._encode(chunk.decode())) for chunk in together)
        for chunk, ids in chain(found, ((chunk, self._encode(text)) for chunk, text in decoded.items())):
            self.known.add(chunk, np.array(ids, "<u4").tobytes())


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's own encoder for a tokenizer file."""
    return Encoder(definition)


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: every text's token ids as little-endian unsigned 32-bit numbers.

    ``definition`` is the contents of a tokenizer file.  Names of special
    tokens in a text become those tokens.  A null or empty text has no ids;
    repeated rows and null ids stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, group in groups_of_texts(batch):
                ids = pa.array(encoder(definition).ids(group), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), ids], names=["doc_id", "ids"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the tokens that ``encode`` gave, with spaces between them.

    Such a tokenizer drops white space and case, so the original text can't
    be had back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = token_strings(definition).__getitem__
        for batch in batches:
            start, size = 0, 0
            found: list[str] = []
            for row, ids in enumerate(batch.column("ids"), 1):
                tokens = np.frombuffer(ids.as_buffer() or b"", "<u4")
                found.append(" ".join(map(string, tokens.tolist())))
                size += len(tokens)
                if size >= TOKENS_AT_ONCE or row == batch.num_rows:
                    some = batch.slice(start, row - start)
                    yield pa.RecordBatch.from_arrays(
                        [*some.columns, pa.array(found, pa.string())], names=["doc_id", "ids", "decoded"]
                    )
                    start, size, found = row, 0, []

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")
