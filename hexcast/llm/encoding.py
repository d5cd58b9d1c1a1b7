"""Token ids of whole texts by a ``tokenizers`` file, with a cache of the units between spaces.

Byte-pair merges never cross a pre-token, so a text's ids are those of its pre-tokens one after
another.  Natural text repeats its words: each distinct unit is merged once per worker by the
library's own model, and looked up afterwards.  Texts that hold a special token's string go through
the library as a whole, which treats such strings in its default way.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import regex
from tokenizers import Tokenizer

#: The split pattern that byte-level files imply when they ask for "use_regex".
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A worker forgets its units beyond this many, which bounds the cache to some 160 MB.
CACHED_UNITS = 800_000


def _byte_symbols() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(byte if byte in shown else next(hidden)) for byte in range(256))


_SYMBOLS = _byte_symbols()
_BYTES = {symbol: byte for byte, symbol in enumerate(_SYMBOLS)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Units(dict):
    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, unit: str):
        if len(self) >= CACHED_UNITS:
            self.clear()
        value = self[unit] = self.make(unit)
        return value


class Encoder:
    """Ids of a text as little-endian unsigned 32-bit integers, equal to the library's."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.model = self.tokenizer.model
        self.special = [token["content"] for token in spec["added_tokens"]]
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        normal = spec["normalizer"] or {}
        kinds = [step["type"] for step in normal.get("normalizers", [normal] if normal else [])]
        self.folds = kinds == ["NFC", "Replace", "Lowercase"]
        if self.folds and [step["type"] for step in steps] == ["Split", "ByteLevel"]:
            self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        elif not kinds and [step["type"] for step in steps] == ["ByteLevel"] and not steps[0]["add_prefix_space"]:
            self.pattern = regex.compile(BYTE_LEVEL_PATTERN)
        else:
            raise ValueError(f"{path}: neither a plain byte-level nor a lower-casing word-end vocabulary")
        self.cache = _Units(self._merge_unit)

    def merge(self, piece: str) -> list[int]:
        """The ids of one pre-token, by the library's merges."""
        symbols = piece.encode("utf-8").decode("latin-1").translate(_SYMBOLS)
        return [token.id for token in self.model.tokenize(symbols)]

    def spelled(self, token: str) -> str | None:
        """The text that a vocabulary entry stands for; None where its bytes are no whole text."""
        symbols = token.removesuffix("</w>") if self.folds else token
        try:
            return bytes(_BYTES[symbol] for symbol in symbols).decode("utf-8")
        except (KeyError, UnicodeDecodeError):
            return None

    def _merge_unit(self, unit: str) -> bytes:
        ids = [i for piece in self.pattern.findall(unit) for i in self.merge(piece)]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def units(self, text: str) -> list[str] | None:
        """Parts of the text that encode independently; None where a special token's string occurs."""
        if self.folds:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            if any(mark in text for mark in self.special):
                return None
            return self.pattern.findall(text) if _SEPARATORS.search(text) else text.split()
        if any(mark in text for mark in self.special):
            return None
        if _INNER_SPACE.search(text):
            return self.pattern.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        units = self.units(text)
        if units is None:
            return b"".join(i.to_bytes(4, "little") for i in self.whole(text))
        return b"".join(map(self.cache.__getitem__, units))


#: Control characters that Python's split() takes for white space and the split pattern does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: A space inside a longer run of white space: the run's pre-tokens then reach over the space.
_INNER_SPACE = regex.compile(r"\s \s")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker process's encoder for a vocabulary file."""
    return Encoder(path)
