"""Tokenizers on executors: loaded once per Python worker, with words remembered."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Memory for the chunks of text whose ids a worker remembers.
REMEMBERED_BYTES = 120_000_000

#: What Python needs for one remembered chunk beside its letters and ids.
ENTRY_BYTES = 170

#: Texts are encoded together up to so many characters.
BATCH_CHARS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file, by default from the folder in TOKENIZER_DIR.

    They travel to the executors with the task, so only the driver reads the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """The tokenizer, once per worker; it uses the task's own core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def groups_of_texts(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """The ids and texts of a batch with columns ``doc_id, text``, some characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= BATCH_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


#: A letter and the punctuation mark after it, but for apostrophes, which may belong to the word.
_WORD_END = r"([A-Za-z])([!-&(-/:;=-@\[-`{-~])"


#: Words that stay one word whatever a tokenizer does to letters' case and accents.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Remembered:
    """Byte strings by key, those not used for long forgotten first.

    There are two generations.  Once the recent one fills half of the limit,
    it becomes the older one, whose entries return when they are used and are
    dropped otherwise.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.size = 0
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def add(self, key: bytes, value: bytes) -> None:
        self.recent[key] = value
        self.size += len(key) + len(value) + ENTRY_BYTES

    def recall(self, keys: list[bytes]) -> list[bytes]:
        """Put the known ones of some distinct keys among the recent ones; returns the others."""
        if self.size > self.limit // 2:
            self.older, self.recent, self.size = self.recent, {}, 0
        unknown = []
        for key in filterfalse(self.recent.__contains__, keys):
            value = self.older.pop(key, None)
            if value is None:
                unknown.append(key)
            else:
                self.add(key, value)
        return unknown


def chunks(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts cut at white space and where punctuation follows a word.

    Returns the distinct chunks, the places of all chunks among those in page
    order, and how many chunks there are up to each text's end.
    """
    whole = pa.array(texts, pa.string())
    cut = pc.replace_substring_regex(whole, _WORD_END, r"\1 \2")
    # a special token's name must stay in one piece
    split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(whole, "<|"), whole, cut))
    found = split.flatten().dictionary_encode()
    distinct = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    return distinct, found.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy())


class ChunkEncoder:
    """Ids of texts, put together from those of their chunks, which are encoded once each.

    For tokenizers that drop white space and split off punctuation: none of
    their tokens spans a chunk's end.
    """

    def __init__(self) -> None:
        self.known = Remembered(REMEMBERED_BYTES)

    def _learn(self, unknown: list[bytes]) -> None:
        """Add the ids of new chunks to the known ones."""
        raise NotImplementedError

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        distinct, places, ends = chunks(texts)
        self._learn(self.known.recall(distinct))
        found = list(map(self.known.recent.__getitem__, distinct))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        ids_until = np.concatenate([[0], np.cumsum(sizes[places])])
        # where each id of the texts lies among those of the distinct chunks
        shift = np.repeat(starts[places] - ids_until[:-1], sizes[places])
        ids = np.frombuffer(b"".join(found), "<u4")[shift + np.arange(len(shift))]
        bounds = ids_until[np.concatenate([[0], ends])]
        return (ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:]))


class WordEncoder(ChunkEncoder):
    """Encodes chunks with the tokenizers library, new words together."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        ends = [i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends_word = np.zeros(1 + max(tokenizer.get_vocab().values(), default=0), bool)
        self.ends_word[ends] = True

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Words of letters only are encoded in one go and told apart by the
        tokens that end a word; others may have several of those.
        """
        together = [word for word in words if _LETTERS.fullmatch(word.decode("utf-8"))]
        ids = self._encoded([b" ".join(together)])[0]
        ends = 4 * (1 + np.flatnonzero(self.ends_word[ids]))
        if len(ends) == len(together):
            raw, start = ids.tobytes(), 0
            for word, end in zip(together, ends.tolist()):
                self.known.add(word, raw[start:end])
                start = end
        alone = [word for word in words if word not in self.known.recent]
        for word, ids in zip(alone, self._encoded(alone)):
            self.known.add(word, ids.tobytes())

    def _encoded(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode("utf-8") for text in texts]
        found = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's own word encoder for a tokenizer."""
    return WordEncoder(load(definition))
