"""Encode texts with a byte-pair tokenizer, each distinct word once.

A byte-pair tokenizer cuts a text into pre-tokens (words, numbers, punctuation,
white space) and encodes each on its own, so what a word between two spaces
becomes depends on that word alone.  A task that remembers its words therefore
encodes each of them once, however often and in however many texts it stands.
Texts with unusual characters or spacing go through the tokenizer as a whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: What a byte-level pre-tokenizer splits by when its file names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of texts that are encoded by words: those whose classes no Unicode version changes and which
#: lower-case one by one.
USUAL = frozenset("\t\n\r") | {chr(code) for first, last in (
    (0x20, 0x7E), (0xA1, 0x12F), (0x132, 0x2FF), (0x386, 0x3A1), (0x3A4, 0x3FF), (0x400, 0x52F), (0x2010, 0x2027),
    (0x2030, 0x205E)) for code in range(first, last + 1)}
#: White space other than line feeds and spaces, and control characters.
CONTROLS = re.compile("[\x00-\x09\x0b-\x1f\x7f]")
#: Ends a word in the texts that are given to the encoder; usual texts have none.
END = "\x00"

#: Words that one task remembers before it starts over; bounds its memory.
REMEMBERED = 500_000


class WordEncoder(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit bytes.

    ``tokenizer_json`` is the text of the tokenizer's file, so that a task needs no
    file of its own.  Two kinds of byte-level BPE tokenizers are known: those that
    keep white space, and lower-casing ones that drop it and mark word ends.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        settings = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = settings["model"].get("end_of_word_suffix")
        self._drops_spaces = bool(suffix)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [byte for byte in range(256) if byte not in printable]
        alphabet = {chr(256 + others.index(byte) if byte in others else byte): bytes([byte]) for byte in range(256)}
        special = {t["content"] for t in settings["added_tokens"]}
        ranks: dict[bytes, int] = {}
        for token, number in settings["model"]["vocab"].items():
            if token in special:
                continue
            ends = self._drops_spaces and token.endswith(suffix)
            symbols = token[: -len(suffix)] if ends else token
            ranks[b"".join(map(alphabet.__getitem__, symbols)) + END.encode() * ends] = number
        if self._drops_spaces:
            (pattern,) = (s["pattern"]["Regex"] for s in settings["pre_tokenizer"]["pretokenizers"] if "pattern" in s)
            self._pieces = re.compile(pattern.replace(r"[\p{L}]", r"[^\W\d_²³¹¼½¾]")
                                      .replace(r"[\p{N}]", r"[\d²³¹¼½¾]")
                                      .replace(r"[^\s\p{L}\p{N}]", r"(?:[^\w\s]|_)"))
            split = r"\n|[^\x00\n]+\x00"
            self._border = ranks[b"\n"]
        else:
            split = r"\x00|" + BYTE_LEVEL_PATTERN.replace(r"[^\s\p{L}\p{N}]", r"[^\s\p{L}\p{N}\x00]")
            self._border = ranks[b"\x00"]
        self._encoding = tiktoken.Encoding("words", pat_str=split, mergeable_ranks=ranks, special_tokens={})

    def _words(self, text: str) -> list[str] | None:
        """The words of a usual text, each encoded alike wherever it stands; None for other texts."""
        if "<|" in text or not (text.isascii() and END not in text or USUAL.issuperset(text)):
            return None
        if self._drops_spaces:
            usual = not CONTROLS.search(text) and unicodedata.is_normalized("NFC", text)
            return text.lower().split() if usual else None
        if text != text.strip() or any(pair in text for pair in ("  ", "\n ", " \n", "\n\n")) or CONTROLS.search(text):
            return None
        words = text.split(" ")
        words[0] = END + words[0]  # the only one without a space before it
        return words

    def _learn(self, new: list[str]) -> None:
        if self._drops_spaces:
            joined = self._pieces.sub(r"\g<0>" + END, "\n".join(new))
        else:
            joined = END.join([word[1:] if word[0] == END else " " + word for word in new])
        ids = np.array(self._encoding.encode_ordinary(joined), dtype="<u4")
        borders = 4 * np.flatnonzero(ids == self._border)
        data = ids.tobytes()
        self.update(zip(new, map(data.__getitem__, map(slice, [0, *(borders + 4).tolist()],
                                                       [*borders.tolist(), len(data)]))))

    def by_words(self, texts: list[str]) -> list[list[bytes] | None]:
        """The ids of each usual text, word by word; None for a text that the tokenizer takes as a whole."""
        split = [self._words(text) for text in texts]
        found = [words and list(map(self.get, words)) for words in split]
        new = {word for words, known in zip(split, found) if words
               for word, ids in zip(words, known) if ids is None}
        if new:
            if len(self) > REMEMBERED:
                self.clear()
                new.update(word for words in split if words for word in words)
            self._learn(list(new))
            found = [words and [self[word] if ids is None else ids for word, ids in zip(words, known)]
                     for words, known in zip(split, found)]
        return found

    def whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        return [np.array(self.whole(text), dtype="<u4") if words is None else np.frombuffer(b"".join(words), dtype="<u4")
                for text, words in zip(texts, self.by_words(texts))]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that a worker process keeps from task to task."""
    return WordEncoder(tokenizer_json)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
