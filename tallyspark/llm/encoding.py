"""Fast, exact encoding of long texts with a word-level cache in front of a tokenizer.

Real text repeats its words, so a worker that has seen a few hundred thousand words looks
up almost every word instead of running BPE merges again. This is exact for tokenizers
whose pre-tokenizer never lets a token cross white space and that ignore letter case, like
the CLIP-style ``word_bpe`` vocabularies: the ids of a text are the ids of its
white-space-separated words, one after the other.
"""

from __future__ import annotations

import os
import string
from codecs import charmap_decode
from unicodedata import is_normalized

import numpy as np

from tallyspark.llm.common import split_words

TOKENIZER_FILE = "word_bpe_49k.json"
_MARKS = string.punctuation.encode()
# Byte-level vocabularies write each byte as one visible character: itself where it is visible in
# Latin-1, else the next one from U+0100.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = "".join(chr(b if b in _VISIBLE else 0x100 + sum(x not in _VISIBLE for x in range(b))) for b in range(256))


def default_tokenizer_path() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _WordIds(dict):
    """Token ids of UTF-8 words, packed into bytes. A word is encoded when it is first asked for.

    Most new words are letters, maybe with marks after them. They go straight to the tokenizer's
    merges, and "word," shares what is known of "word". All others take the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        size = max(self._tokenizer.get_vocab().values()) + 1
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._packed = [i.tobytes() for i in np.arange(size, dtype=self.kind)]

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_MARKS)
        text = core.decode("utf-8", "replace")
        if text.isalpha() and len(core) < len(word):
            ids = self[core] + self[word[len(core):]]
        elif text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
            letters = text.lower() if text.isascii() else charmap_decode(core, "strict", BYTE_LETTERS)[0]
            ids = b"".join([self._packed[t.id] for t in self._model.tokenize(letters)])
        else:
            ids = b"".join([self._packed[i] for i in self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids])
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes UTF-8 texts to token ids, keeping about ``max_words`` distinct words.

    When the cache is full it is emptied and filled again, so memory stays bounded on any
    corpus (about 200 bytes a word). Words are split at ASCII white space only.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        self._words = _WordIds(path)
        self._max_words = max_words

    def encode_text(self, text: bytes) -> np.ndarray:
        """Token ids (unsigned, 16 or 32 bits) of a text, without special tokens."""
        known, parts = self._words, []
        for words in split_words(text if b"<|" in text else text.lower()):
            if len(known) > self._max_words:
                known.clear()
            parts.append(b"".join(map(known.__getitem__, words)))
        return np.frombuffer(b"".join(parts), known.kind)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids (uint32) of the texts, one after the other, and the number of ids of each text."""
        found = [self.encode_text(t) for t in texts]
        return np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.uint32), np.array([len(f) for f in found], np.int64)


_encoders: dict[str, WordEncoder] = {}


def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker; its cache is kept from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
