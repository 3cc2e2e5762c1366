"""Token ids of whole texts with a tokenizer file, encoding each distinct word once.

Byte-pair tokenizers split a text before they merge, and never merge across a space
between two visible characters. So a text can be cut there, and a word's ids looked up
once it has been encoded.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

_GAP = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r"\s\s")
_encoders: dict[tuple[str, bool], WordEncoder] = {}

#: Words that go through the tokenizer as one text.
WORDS_AT_ONCE = 64


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a memory of at most about ``max_words`` words.

    Where it is full, words met once since the last time are forgotten, and of the others at
    most half as many are kept as it may hold. With ``specials_as_text`` the names of special
    tokens in a text are plain text, otherwise they give the special ids.
    """

    def __init__(self, path: str, max_words: int = 500_000, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.max_words = max_words
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spaced = np.array([(name or "").startswith("\u0120") for name in names])
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.sizes, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def forget(self) -> None:
        """Keep the most used words only."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > self.max_words // 2:
            kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[: self.max_words // 2]])
        words, sizes = list(self.known), self.sizes[kept]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[kept] - ends[:-1], sizes)]
        self.known = {words[k]: i for i, k in enumerate(kept.tolist())}
        self.starts, self.sizes, self.uses = ends, sizes, np.zeros(len(kept), np.int64)

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and sizes of words encoded many at a time. Their borders are the ids that begin
        with a space; None where the tokenizer marks none."""
        runs = [" " + " ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        found = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        flat = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        first = np.flatnonzero(self.spaced[flat])
        return (flat, np.diff(np.append(first, len(flat)))) if len(first) == len(words) else None

    def _singly(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())), sizes

    def learn(self, words: list[str]) -> None:
        """A key with a leading space stands for the text's first word, any other key for
        a word after a space."""
        plain = [w for w in words if w and " " not in w] if self.spaced.any() else []
        together = self._together(plain) if plain else None
        if together:
            self._add(plain, *together)
            words = [w for w in words if not w or " " in w]
        if words:
            self._add(words, *self._singly([w[1:] if w[:1] == " " else " " + w for w in words]))

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offset of each text (one more than texts).

        A null text counts as empty; ``end_id`` is added to each text.
        """
        if len(self.known) > self.max_words:
            self.forget()
        words: list[str] = []
        counts = []
        for text in texts:
            before = len(words)
            if text:
                plain = text[0] != " " and text[-1] != " " and not _WIDE.search(text)
                parts = text.split(" ") if plain else _GAP.split(text)
                parts[0] = " " + parts[0]
                words += parts
            counts.append(len(words) - before)
        get = self.known.get
        which = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(which < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            self.learn(list(dict.fromkeys(new)))
            which[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        self.uses += np.bincount(which, minlength=len(self.uses))
        sizes = self.sizes[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[which] - ends[:-1], sizes)]
        if end_id is None:
            return ids, at
        return np.insert(ids, at[1:], end_id).astype(np.uint32), at + np.arange(len(at))


def encoder(path: str, specials_as_text: bool = False) -> WordEncoder:
    """This process's encoder for a tokenizer file; it keeps its words between tasks."""
    key = (path, specials_as_text)
    if key not in _encoders:
        _encoders[key] = WordEncoder(path, specials_as_text=specials_as_text)
    return _encoders[key]


def encode_column(path: str, texts: pa.Array, end_id: int | None = None, specials_as_text: bool = False) -> tuple[np.ndarray, np.ndarray]:
    return encoder(path, specials_as_text).encode(texts.to_pylist(), end_id)
