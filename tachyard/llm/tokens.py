"""Token ids of whole texts, with the encoding of each word kept and reused.

Encoding dominates the cost of token jobs, and texts repeat their words. For a
tokenizer that drops white space and marks word ends, the ids of a text are
those of its words one after the other, so each worker encodes a word once.
Other tokenizers get every whole text.
"""

from __future__ import annotations

import json
import os
import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Entries of the cache. A full one keeps the older half, which has the frequent words.
CACHED_WORDS = 500_000
#: Bytes of text for one call of the encoder: more share the lookup of a word, fewer take less memory.
ENCODED_AT_ONCE = 1 << 22
#: Marks that end a word are a token group of their own after a letter or digit.
#: Those that contractions or special tokens can hold are left out.
_TRAILING = r"""([\pL\pN])([!"#$%&()*+,\-./:;?@\[\\\]^_`{}~]+)([ \t\n\f\r]|$)"""
#: Arrow splits words at these, the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Special tokens are matched before lower-casing, and a sigma's lower case depends on its place.
_CASED = re.compile("[<\u03a3]")
_CHUNK = 64


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        suffix = settings["model"].get("end_of_word_suffix")
        self.lower = '"Lowercase"' in json.dumps(settings["normalizer"])
        self.by_word = bool(suffix)
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode words of letters only, many in one text, and cut the ids at word ends."""
        letters = [w for w in words if w.isalpha()]
        other = [w for w in words if not w.isalpha()]
        for at in range(0, len(letters), _CHUNK * 256):
            part = letters[at:at + _CHUNK * 256]
            chunks = [part[k:k + _CHUNK] for k in range(0, len(part), _CHUNK)]
            encoded = self.tokenizer.encode_batch_fast([" ".join(c) for c in chunks], add_special_tokens=False)
            for chunk, e in zip(chunks, encoded):
                ids = np.array(e.ids, "<u4")
                cuts = (np.flatnonzero(self.ends[ids]) * 4 + 4).tolist()
                if len(cuts) == len(chunk):
                    raw = ids.tobytes()
                    self.words.update(zip(chunk, map(raw.__getitem__, map(slice, [0, *cuts], cuts))))
                else:
                    other += chunk
        self.words.update(zip(other, self._direct(other)))

    def _known(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, from the cache or learned now."""
        new = {w for w in words if w not in self.words}
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
            new = {w for w in words if w not in self.words}
        self._learn(new)
        return list(map(self.words.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Memory grows with the given texts, so callers
        pass slices of a few MB."""
        if not self.by_word:
            return self._direct(texts)
        whole = {k for k, t in enumerate(texts) if _SEPARATORS.search(t)}
        ready = pa.array(["" if k in whole else t.lower() if self.lower and not _CASED.search(t) else t
                          for k, t in enumerate(texts)], pa.string())
        words = pc.utf8_split_whitespace(pc.replace_substring_regex(ready, _TRAILING, r"\1 \2\3"))
        distinct = words.flatten().dictionary_encode()
        ids = pa.array(self._known(distinct.dictionary.to_pylist()), pa.binary()).take(distinct.indices)
        _, ends, raw = ids.buffers()
        cuts = np.frombuffer(ends, np.int32)[words.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        raw = memoryview(raw or b"")
        return [self._direct([texts[k]])[0] if k in whole else bytes(raw[a:b])
                for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, which keeps its caches between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def text_groups(column: pa.Array, most: int = 1 << 20):
    """Cut a string column into lists of about ``most`` bytes of text; null counts as empty.

    Yields the place of the first text and the list. Only one list exists at a
    time, which keeps the workers small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, [text or "" for text in column.slice(start, end - start).to_pylist()]
        start = end


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
