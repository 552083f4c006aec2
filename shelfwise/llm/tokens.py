"""Fast encoding of whole texts with a tokenizer file.

Both supported kinds of byte-pair vocabularies never merge across the border
between a word and the white space after it, nor between the letters of a word
and the marks that end it. A text therefore encodes to the joined ids of its
chunks, and most chunks have been seen before. New words of Latin letters go
straight to the tokenizer's model; anything else takes its full way.
"""

from __future__ import annotations

import re
from array import array
from functools import cache, cached_property

# Unicode white space, as tokenizer split patterns understand it.
_WS = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNKS = re.compile(f"[{_WS}]*[^{_WS}]+|[{_WS}]+")
_SPACE_RUN = re.compile(r" \s|\n\n(?!\S)")       # white space that splits in another way
_SEPARATORS = re.compile("[\x1c-\x1f]")        # white space for str.split, but not for tokenizers
# Latin letters, then ASCII marks other than the apostrophe, which can open a suffix.
_WORD = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write visible bytes as that character and the others,
# in order, as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
ID_BYTES = 4


def encoded(tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class ChunkTable(dict):
    """Chunk -> its ids as little-endian 32-bit integers, filled on demand, for
    chunks that follow ``before`` in the text.

    ``most`` bounds the memory: a full table becomes the old one, from which
    chunks that are still in use come back.
    """

    def __init__(self, tokenizer, before: str = "", no_case: bool = False, most: int = 250_000):
        super().__init__()
        self.tokenizer, self.model, self.before, self.no_case, self.most = tokenizer, tokenizer.model, before, no_case, most
        self.start = before.translate(BYTE_CHARS)
        self.old: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        found = self.old.get(chunk)
        if found is None:
            found = self._word(chunk) if chunk.isascii() and chunk.isalpha() else self._find(chunk)
        self[chunk] = found
        return found

    def _word(self, letters: str) -> bytes:
        if self.no_case and (lower := letters.lower()) != letters:
            return self[lower]
        return array("I", [t.id for t in self.model.tokenize(self.start + letters)]).tobytes()

    def _find(self, chunk: str) -> bytes:
        if not (word := _WORD.fullmatch(chunk)):
            return self._encode(self.before + chunk)
        letters, marks = word.groups()
        if marks:
            if marks not in self.marks:
                self.marks[marks] = self._encode(marks)
            return self[letters] + self.marks[marks]
        if self.no_case and (lower := letters.lower()) != letters:
            return self[lower]
        shown = letters.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [t.id for t in self.model.tokenize(self.start + shown)]).tobytes()

    def _encode(self, text: str) -> bytes:
        return encoded(self.tokenizer, text)


class TextEncoder:
    """Encodes texts as the tokenizer library does, without adding special
    tokens. ``plain`` says what the string of a special token inside a text is:
    ordinary text, or (the library's own way) that token."""

    def __init__(self, tokenizer_file: str, plain: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer_file, self.tokenizer = tokenizer_file, Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        a, upper, spaced = (encoded(self.tokenizer, t) for t in ("a", "A", "\n a"))
        self.no_case, self.no_space = a == upper, a == spaced
        self.line_break = encoded(self.tokenizer, "\n")
        self.first = ChunkTable(self.tokenizer, "", self.no_case)
        self.spaced = self.first if self.no_space else ChunkTable(self.tokenizer, " ", self.no_case)

    @cached_property
    def library(self):
        """The tokenizer as its file says, loaded when a text holds a special token."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.tokenizer_file)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian 32-bit integers; a null text is empty."""
        if not text:
            return b""
        for special in self.special:
            if special in text:
                return encoded(self.library, text)
        if self.no_space and not _SEPARATORS.search(text):
            return b"".join(map(self.spaced.__getitem__, (text.lower() if self.no_case and text.isascii() else text).split()))
        if self.no_space or _SPACE_RUN.search(text):
            return b"".join(map(self.first.__getitem__, _CHUNKS.findall(text)))
        return self.line_break.join(map(self._line, text.split("\n")))

    def _line(self, line: str) -> bytes:
        first, *rest = line.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))


@cache
def text_encoder(tokenizer_file: str, plain: bool = False) -> TextEncoder:
    """One encoder for all tasks of a worker process, so that what one task has
    learned serves the next."""
    return TextEncoder(tokenizer_file, plain)
