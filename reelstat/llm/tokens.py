"""Token ids of whole texts from a word-level BPE vocabulary file.

Written for vocabularies that lower-case and never join tokens over white
space: a text's ids are then the ids of its words one after another, and most
words have been seen before. Remembering them makes encoding several times
faster than running the tokenizer over every text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

WORDS_REMEMBERED = 700_000
# Combining marks can join with a letter before it is lower-cased, and special
# tokens are found before lower-casing; such texts go to the tokenizer whole.
_MARKS = re.compile(rb"\xcc[\x80-\xbf]|\xcd[\x80-\xaf]")
_STOPS = b".,;:!?"
_WORD_END, _MARK = "</w>", "\0"


def _needs_whole(text: bytes) -> bool:
    return b"<|" in text or (not text.isascii() and _MARKS.search(text) is not None)


def _letters(word: bytes) -> str | None:
    """The word in lower case if it consists of Latin letters, which the tokenizer keeps as they are."""
    if word.isascii():
        return word.decode() if word.isalpha() else None
    text = word.decode()
    return text.lower() if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text else None


def default_vocabulary() -> str:
    """The vocabulary file used when a caller names none, below TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class LetterWords:
    """Merges words of letters by a vocabulary whose tokens mark the end of a word.

    A zero byte stands for that mark. Token ids must be in the order of the
    merges that make them, so that they serve as priorities.
    """

    def __init__(self, model: dict):
        import tiktoken

        # The printable stand-ins that byte-level vocabularies use for bytes.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks, self.ends = {}, np.zeros(max(model["vocab"].values()) + 1, bool)
        for token, i in model["vocab"].items():
            ends = token.endswith(_WORD_END)
            if not token.startswith("<|"):
                ranks[bytes(byte[c] for c in token.removesuffix(_WORD_END)) + _MARK.encode() * ends] = i
                self.ends[i] = ends
        self.encoding = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def suits(model: dict) -> bool:
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model.get("merges", [])]
        return model["type"] == "BPE" and model.get("end_of_word_suffix") == _WORD_END and made == sorted(set(made))

    def encode(self, words: list[str], dtype: np.dtype) -> list[bytes]:
        ids = np.array(self.encoding.encode_ordinary((_MARK + " ").join(words) + _MARK), dtype)
        ends = ((np.flatnonzero(self.ends[ids]) + 1) * dtype.itemsize).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class WordTokenizer:
    """Encodes texts to little-endian ids of type ``dtype``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.letter_words = LetterWords(model) if LetterWords.suits(model) else None
        self.known: dict[bytes, bytes] = {}

    def _encode_all(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _learn(self, words: set[bytes]) -> None:
        letters, other, stopped = {}, set(), []
        for word in words:
            head = word.rstrip(_STOPS)
            text = _letters(head)
            if text is None:
                other.add(word)
                continue
            if head not in self.known:
                letters[head] = text
            if len(head) < len(word):
                stop = word[len(head):]
                stopped.append((word, head, stop))
                if stop not in self.known:
                    other.add(stop)
        if letters:
            encode = self.letter_words.encode if self.letter_words else lambda w, _: self._encode_all(
                [x.encode() for x in w])
            self.known.update(zip(letters, encode(list(letters.values()), self.dtype), strict=True))
        self.known.update(zip(other, self._encode_all(list(other)), strict=True))
        for word, head, stop in stopped:
            self.known[word] = self.known[head] + self.known[stop]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text (none for a null text)."""
        whole = [i for i, t in enumerate(texts) if t and _needs_whole(t)]
        apart = set(whole)
        words = [t.lower().split() if t and i not in apart else [] for i, t in enumerate(texts)]
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        self._learn(set().union(*words).difference(self.known))
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for i, ids in zip(whole, self._encode_all([texts[i] for i in whole]), strict=True):
            out[i] = ids
        return out


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this file, loaded once per process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
