"""Token ids of whole texts, as the tokenizer libraries give them, with a memory of words.

A tokenizer file (``.json``) describes a byte-pair encoding whose splitting rule
never lets a token cross a single space between two visible characters.  Texts
are cut there, and each distinct piece is encoded once per Python worker.  Other
tokenizers, and texts with unusual white space, go through the library whole.
"""

from __future__ import annotations

import json
import os
import re
from struct import pack

import numpy as np

#: Pieces remembered per worker; beyond it the memory starts afresh, which changes no result.
MAX_PIECES = 1_000_000

#: Splitting rules under which a space starts a new token and letters part from punctuation.
WORD_RULE = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"

ODD_SPACE = re.compile(r"\s\s|^\s|\s$")
SPACE_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: Punctuation that may end a word; the apostrophe is missing, as it starts contractions.
WORD_ENDS = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"

_loaded: dict[tuple[str, int], "TextEncoder"] = {}


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Pieces(dict):
    """From a piece of text to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode, letters, most: int, ends: "Pieces | None" = None):
        super().__init__()
        self.most = most
        self.encode, self.letters, self.ends = encode, letters, self if ends is None else ends

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(WORD_ENDS)
        if len(word) < len(piece) and word.isalpha():
            ids = self[word] + self.ends[piece[len(word):]]
        elif "\n" in piece and piece != "\n" and not ODD_SPACE.search(piece):
            first, *lines = piece.split("\n")
            ids = self[first] + b"".join(self.ends["\n"] + self.ends[line] for line in lines)
        else:
            ids = self.letters(piece) if piece.isalpha() else None
            if ids is None:
                ids = self.encode(piece)
        if len(self) >= self.most:
            self.clear()
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts with one tokenizer file, without added special tokens."""

    def __init__(self, path: str, most_pieces: int = MAX_PIECES):
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._whole = lambda text: _packed(model.encode(text, num_threads=1))
            self._first = None
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self._whole = lambda text: _packed(tokenizer.encode(text, add_special_tokens=False).ids)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        kind = _kind(rules)
        self._first = None
        if kind:
            model, table = tokenizer.model, byte_characters()

            def letters(lead: str):
                def ids(word: str) -> bytes | None:
                    """Ids of a word of Latin letters, for which case and composition are simple."""
                    if not word.isascii():
                        if max(word) > "ÿ":
                            return None
                        word = (word.lower() if kind == "lower" else word).encode().decode("latin-1").translate(table)
                    elif kind == "lower":
                        word = word.lower()
                    return _packed([t.id for t in model.tokenize(lead + word)])
                return ids

            self._first = Pieces(self._whole, letters(""), most_pieces)
            self._rest = self._first if kind == "lower" else Pieces(
                lambda piece: self._whole(" " + piece), letters(table[0x20]), most_pieces, self._first)

    def packed(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self._first is None:
            return self._whole(text)
        if self._rest is self._first:  # white space is dropped, so any of it may be cut at
            return b"".join(map(self._first.__getitem__, text.replace("\n", " ").split(" ")))
        pieces = SPACE_BETWEEN.split(text) if ODD_SPACE.search(text) else text.split(" ")
        return self._first[pieces[0]] + b"".join(map(self._rest.__getitem__, pieces[1:]))

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(self.packed(text), "<u4")


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _kind(rules: dict) -> str | None:
    """'lower' or 'exact' for the two splitting rules known to start tokens at spaces."""
    before, norm = rules.get("pre_tokenizer") or {}, rules.get("normalizer")
    if (rules.get("model") or {}).get("type") != "BPE" or rules.get("truncation") or rules.get("padding"):
        return None
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not norm:
        return "exact"
    steps = before.get("pretokenizers") or [{}]
    names = [n.get("type") for n in (norm or {}).get("normalizers", [])]
    if steps[0].get("pattern") == {"Regex": WORD_RULE} and names == ["NFC", "Replace", "Lowercase"]:
        return "lower"
    return None


def text_encoder(path: str, most_pieces: int = MAX_PIECES) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    if (path, most_pieces) not in _loaded:
        _loaded[path, most_pieces] = TextEncoder(path, most_pieces)
    return _loaded[path, most_pieces]
