"""Token ids of many texts by a word-level tokenizer file, each distinct word encoded once.

The files meant here lower-case a text, split it into words and give every
word its own ids, so the ids of a text are those of its words in order.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 250_000

_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?#$%&*]*")
_MARKS = re.compile("([.,;:!?#$%&*]+)")


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer:
    """Encodes texts to little-endian 32-bit ids, with the same result as the tokenizer on whole texts.

    Most words are plain: Latin letters and perhaps marks after them.  In lower
    case they go straight to the merges, which skips the tokenizer's slow
    normalization; all other words take the full way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full, self.merges = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.full.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        plain, others = [], []
        for word in words:
            (plain if _PLAIN.fullmatch(word) else others).append(word)
        runs = [plain[at : at + 200] for at in range(0, len(plain), 200)]
        texts = [_MARKS.sub(r" \1", " ".join(run).lower()) for run in runs]
        for run, found in zip(runs, self.merges.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            parts = np.cumsum([2 - w[-1].isalpha() for w in run])  # marks after a word close on their own
            ends = (np.flatnonzero(self.closes[ids]) + 1)[parts - 1] * 4
            data, start = ids.tobytes(), 0
            for word, end in zip(run, ends.tolist(), strict=True):
                self.words[word] = data[start:end]
                start = end
        for word, found in zip(others, self.full.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.words[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        missing = {w for words in split for w in words if w not in self.words}
        if missing and len(self.words) + len(missing) > CACHED_WORDS:
            self.words = {"": b""}
            missing = {w for words in split for w in words if w}
        if missing:
            self._learn(missing)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@cache
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python process."""
    return WordTokenizer(path)
