"""Token ids of whole texts through the tokenizers library.

Most words of a corpus repeat, so a worker encodes each distinct word once and
assembles documents from the stored ids.  That is exact for vocabularies whose
pre-tokenizer never joins characters across white space and separates letters
from punctuation, which ``WordEncoder`` requires of its file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from trendlens.llm.common import split_words

END_ID = 1
CACHED_WORDS = 300_000
VOCABULARY_FILE = "word_bpe_49k.json"
# Latin letters, then ASCII punctuation that the pre-tokenizer splits off as one piece.
PLAIN_WORD = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-&(-/:;=?@\[-`{-~]*)$"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class PieceStore:
    """Ids of word pieces already encoded, emptied when it holds ``CACHED_WORDS``."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All stored ids, and where each word's ids start and how many they are."""
        if len(self.number) + len(words) > CACHED_WORDS:
            self.clear()
        number = self.number
        new = [w for w in dict.fromkeys(words) if w not in number]
        if new:
            number.update(zip(new, range(len(number), len(number) + len(new))))
            ids, sizes = self.encode(new)
            self.ends = np.concatenate([self.ends, len(self.flat) + np.cumsum(sizes)])
            self.flat = np.concatenate([self.flat, ids])
        at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        return self.flat, self.ends[at], self.ends[at + 1] - self.ends[at]


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``flat[start:start + size]`` one after another."""
    ends = np.cumsum(sizes)
    source = np.repeat(starts - ends + sizes, sizes)
    source += np.arange(len(source))
    return flat[source]


def strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts word by word with a bounded store of words already seen."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case Latin words need none of the file's normalizing steps, and each
        # ends in a token that is marked as a word end, so many can share one call.
        self.latin = Tokenizer(self.tokenizer.model)
        self.latin.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in self.latin.get_vocab().items() if token.endswith("</w>")]] = True
        self.full, self.plain = PieceStore(self.any_words), PieceStore(self.latin_words)

    def any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(coded), "<u4"), np.fromiter(map(len, coded), np.int64, len(coded))

    def latin_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [" ".join(words[i : i + 64]) for i in range(0, len(words), 64)]
        coded = self.latin.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in coded), "<u4")
        return ids, np.diff(np.flatnonzero(self.is_end[ids]), prepend=-1)

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, and each word's start and number of ids."""
        parts = pc.extract_regex(words, PLAIN_WORD)
        plain = pc.is_valid(parts)
        chosen, mask = parts.filter(plain), plain.to_numpy(zero_copy_only=False)
        stem_flat, stem_at, stem_size = self.plain(strings(pc.utf8_lower(pc.struct_field(chosen, "stem"))))
        tails = pc.struct_field(chosen, "tail").dictionary_encode()
        rest = strings(tails.dictionary)
        other_flat, other_at, other_size = self.full(rest + strings(words.filter(pc.invert(plain))))
        tail = tails.indices.to_numpy()

        # Every word is a stem and a tail; a word outside the pattern is all tail.
        at, size = np.zeros((2, len(words), 2), np.int64)
        at[mask, 0], size[mask, 0] = stem_at, stem_size
        at[mask, 1], size[mask, 1] = other_at[tail] + len(stem_flat), other_size[tail]
        at[~mask, 1], size[~mask, 1] = other_at[len(rest) :] + len(stem_flat), other_size[len(rest) :]
        flat = gathered(np.concatenate([stem_flat, other_flat]), at.ravel(), size.ravel())
        sizes = size.sum(axis=1)
        return flat, np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``END_ID``, and the n + 1 offsets."""
        words, offsets = split_words(texts)
        flat, starts, sizes = self.word_ids(words.dictionary)
        codes = words.indices.to_numpy()
        ids = gathered(flat, starts[codes], sizes[codes])
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[offsets]
        return np.insert(ids, ends[1:], END_ID).astype("<u4", copy=False), ends + np.arange(len(ends))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder a worker process and file, so its word store serves all tasks."""
    return WordEncoder(path)


def crc32_of(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False).data)
