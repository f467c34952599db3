"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Works with tokenizers that drop white space and mark the ends of words: their ids of a text are the
ids of its words, one after the other. The library encodes each distinct word of a slice of texts
once, which is many times faster than encoding every text anew and gives the same ids. A bounded
number of words is remembered, in flat arrays, so a worker's memory stays small however long it runs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from regiopanel.llm.bpe import FIRST_SPECIAL, WordEndBpe

WORDS_AT_ONCE = 20000  # the library takes longer per word for longer texts


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer of this file; Spark's Python workers run many tasks with one."""
    return WordTokenizer(path)


class WordTokenizer(WordEndBpe):
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens are not added."""

    def __init__(self, path: str):
        super().__init__(path)
        # Encodes words that are normalized already and stand between spaces.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.array([t.endswith(self.word_end) for t in self.tokens.to_pylist()])

    def _fragments(self, symbols: np.ndarray) -> np.ndarray:
        """Where a word begins: after the end of the one before."""
        return np.flatnonzero(np.append(True, symbols[:-1] >= 256))

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, and how many each has; exactly one id of a word ends it."""
        data = (symbols & 0xFF).astype(np.uint8)
        special = np.flatnonzero(data >= FIRST_SPECIAL)  # words of their own, encoded as another of one id
        data[special] = ord("!")
        owner = np.repeat(np.arange(len(sizes)), sizes)
        text = np.full(len(data) + len(sizes), ord(" "), np.uint8)
        text[np.arange(len(data)) + owner] = data
        starts = np.append(0, np.cumsum(sizes + 1))[::WORDS_AT_ONCE].tolist()
        parts = [text[start:end].tobytes().decode() for start, end in zip(starts, [*starts[1:], len(text)], strict=True)]
        ids = np.concatenate([np.array(self.words.encode_batch_fast([part], add_special_tokens=False)[0].ids, np.int32)
                              for part in parts])
        ends = np.flatnonzero(self.ends_word[ids])
        ids[ends[owner[special]]] = self.first_ids[symbols[special]]
        return ids, np.diff(ends, prepend=-1)

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null is empty."""
        ids, counts = self.encode(texts)
        data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]
