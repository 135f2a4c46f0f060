"""Token ids of texts, from a public tokenizer's file."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID = np.dtype("<u4")
MOST_KNOWN = 1_000_000
# Special tokens end with ">", so that one is never cut off a word.
ENDINGS = string.punctuation.replace(">", "")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Ids of words, packed, each worked out when first asked for. A word's case
    and the punctuation after it don't change the ids of the rest."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        # How the vocabulary writes the letters that take one byte in Latin-1.
        letters = [chr(code) for code in range(256) if chr(code).isalpha()]
        self.written = {ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in letters}

    def __missing__(self, word: str) -> bytes:
        if len(self) > MOST_KNOWN:
            self.clear()
        stem = word.rstrip(ENDINGS)
        if stem and stem != word and stem[-1].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif word.isalpha() and max(word) < "\u0100":
            # Such a word needs no more than lower case and the vocabulary's letters, so the slower general steps are left out.
            lower = word.lower()
            ids = self.ids_of(lower) if lower == word else self[lower]
        else:
            ids = encode(self.tokenizer, word)
        self[word] = ids
        return ids

    def ids_of(self, word: str) -> bytes:
        letters = word if word.isascii() else word.translate(self.written)
        return np.array([token.id for token in self.tokenizer.model.tokenize(letters)], ID).tobytes()


def encode(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()


class Encoder:
    """Encodes texts as packed 32-bit ids. A tokenizer that drops white space and
    case gives each word the same ids everywhere, so its words are looked up;
    any other encodes whole texts."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        apart = encode(self.tokenizer, "one") + encode(self.tokenizer, "two") + encode(self.tokenizer, ".")
        self.words = WordIds(self.tokenizer) if encode(self.tokenizer, " One \n TWO. ") == apart else None

    def __call__(self, text: str) -> bytes:
        if self.words is None:
            return encode(self.tokenizer, text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per process."""
    return Encoder(path)
