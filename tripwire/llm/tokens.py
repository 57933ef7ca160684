"""Token ids of whole texts, encoded word by word.

Tokenizers that drop white space encode every word of a text on its own, so a
worker keeps the ids of the words it has met and encodes only new ones.
"""

from __future__ import annotations

import functools
import os
import unicodedata

import numpy as np
from tokenizers import Tokenizer

WORDS_KEPT = 400_000  # per worker; beyond it the memory of words starts afresh
WORD_END = "</w>"
PUNCTUATION = ".,;:!?"

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def stays_letters(word: str) -> bool:
    """Whether a word is all letters, also once the tokenizer has normalised it.

    Some letters, such as U+0130 and U+09DF, then become a letter and a mark,
    and marks join the punctuation after them.
    """
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Encodes texts with a tokenizer that marks the last token of each run of letters.

    Such a tokenizer joins nothing across white space and keeps letters apart
    from the punctuation after them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.punctuation = functools.cache(self._encode_one)
        self.known: dict[bytes, bytes] = {}

    def _encode_one(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, from one text that joins them."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        raw, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):  # the tokenizer sees more than letters in some word
            return [self._encode_one(word) for word in words]
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: set[bytes]) -> None:
        known, letters, ended = self.known, {}, []
        for word in words:
            text = word.decode()
            if stays_letters(text):
                letters[word] = text
            elif stays_letters(stem := text.rstrip(PUNCTUATION)):
                own = stem.encode()
                ended.append((word, own, text[len(stem) :]))
                if own not in known:
                    letters[own] = stem
            else:
                known[word] = self._encode_one(text)
        if letters:
            known.update(zip(letters, self._encode_letters(list(letters.values()))))
        for word, stem, end in ended:
            known[word] = known[stem] + self.punctuation(end)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers; a null text has none."""
        raw = (text or "").encode("utf-8", "replace")
        # The tokenizer lower-cases anyway, but only special tokens such as
        # <|endoftext|> in their own case are special.
        words = (raw if b"<|" in raw else raw.lower()).split()
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        ids = list(map(self.known.get, words))
        if None in ids:
            self._learn({word for word, found in zip(words, ids) if found is None})
            ids = map(self.known.__getitem__, words)
        return b"".join(ids)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for ``path``, kept between tasks."""
    return WordEncoder(path)
