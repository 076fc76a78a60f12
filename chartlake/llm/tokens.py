"""Token ids of whole texts, encoded word by word with a cache.

The vocabulary's splitting rule never joins characters across white space, so a text's ids are the
ids of its words in order. Corpora repeat their words, so each is looked up once for many texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Words in each of the cache's two halves, about 200 bytes each, unless an encoder is given another number.
CACHED_WORDS = 500_000
#: Characters of the texts whose words are looked up together; a longer text stands alone.
CHARS_AT_ONCE = 20_000_000

#: The vocabulary spells a word by its UTF-8 bytes, one character each: the byte's own, or one from 256 on for those
#: without a visible sign.
_SPELLING = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
#: Letters up to here are composed and change to lower case one by one.
_LAST_LATIN = "\u024f"
#: A run of these at the end of a word is a piece of its own.
_MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def _spelling(word: bytes) -> str | None:
    """How the vocabulary spells a word of Latin letters; null for other words, which need the whole tokenizer."""
    if word.isalpha():
        return word.decode()
    text = word.decode()
    if text.isalpha() and max(text) <= _LAST_LATIN:
        text = text.lower()
        if text.isalpha() and max(text) <= _LAST_LATIN:
            return text.encode().decode("latin-1").translate(_SPELLING)
    return None

_encoders: dict[str, "WordEncoder"] = {}


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Memory is bounded by the word cache."""

    def __init__(self, path: str, cached_words: int | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cached_words = cached_words or CACHED_WORDS
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> Iterable[bytes]:
        """Ids of each text as bytes, without an end id; a null text counts as empty."""
        held, n_chars = [], 0
        for text in texts:
            if held and n_chars + len(text or "") > CHARS_AT_ONCE:
                yield from self._ids(held)
                held, n_chars = [], 0
            held.append(text or "")
            n_chars += len(held[-1])
        yield from self._ids(held)

    def _pack(self, ids: Sequence[int]) -> bytes:  # array("I") has the 4 little-endian bytes asked for
        return array("I", ids).tobytes()

    def _ids(self, texts: Sequence[str]) -> Iterator[bytes]:
        # Special tokens are matched in the text as it stands, case included.
        special = ["<|" in text for text in texts]
        plain = pa.array(["" if whole else text for text, whole in zip(texts, special)], pa.large_string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(plain))
        coded = words.flatten().dictionary_encode()
        known = self._look_up(coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
        # The ids of all words in their order are one buffer, from which each text has a slice.
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1)[words.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        for text, whole, start, end in zip(texts, special, ends, ends[1:]):
            yield self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids) if whole else bytes(data[start:end])

    def _look_up(self, words: Sequence[bytes]) -> list[bytes]:
        """Ids of different words. New ones are added to the cache. When it is full, it becomes the older half, from
        which words in use come back, and a new one starts."""
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            learned = self._learn([words[i] for i in missing])
            for i in missing:
                found[i] = learned[words[i]]
            items = iter(learned.items())
            self.known.update(islice(items, self.cached_words - len(self.known)))
            if rest := dict(islice(items, self.cached_words)):
                self.older, self.known = self.known, rest
        return found

    def _learn(self, words: Sequence[bytes]) -> dict[bytes, bytes]:
        """Ids of words that ``known`` lacks, and of the stems and marks that some are made of."""
        known, older, learned = self.known, self.older, {}
        pieces, pack, other = self.model.tokenize, self._pack, []
        for w in words:
            ids = learned.get(w) or older.get(w)
            if ids is None:
                stem = w.rstrip(_MARKS)
                if not stem or not (stem.isalnum() or stem.decode().lower()[-1].isalnum()):
                    stem = w
                ids = learned.get(stem) or known.get(stem) or older.get(stem)
                if ids is None:
                    spelling = _spelling(stem)
                    if spelling is None:
                        other.append(w)
                        continue
                    ids = learned[stem] = pack([t.id for t in pieces(spelling)])
                if stem != w:
                    marks = w[len(stem):]
                    after = learned.get(marks) or known.get(marks) or older.get(marks)
                    if after is None:
                        after = learned[marks] = pack(self.tokenizer.encode(marks.decode(), add_special_tokens=False).ids)
                    ids += after
            learned[w] = ids
        found = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        learned.update((w, pack(e.ids)) for w, e in zip(other, found))
        return learned


def word_encoder(path: str, cached_words: int | None = None) -> WordEncoder:
    """The encoder of this process for the vocabulary at ``path``; its cache outlives one task.

    Fewer ``cached_words`` take less memory and more time; the ids are the same."""
    encoder = _encoders.get(path)
    if encoder is None or encoder.cached_words != (cached_words or CACHED_WORDS):
        encoder = _encoders[path] = WordEncoder(path, cached_words)
    return encoder
