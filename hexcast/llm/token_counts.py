"""Token counts of whole texts without encoding most of their words.

The whole-token shortcut: a vocabulary string that the library's merges leave as one token counts
as one wherever it stands as a pre-token.  Which strings those are is proved once per worker, over
the vocabulary alone.  Only the other pre-tokens are merged, each distinct one once while cached.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .encoding import Encoder, _Units, encoder
from .words import batches_of, text_rows

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                     ("over_limit", pa.bool_())])


class TokenCounter:
    """Counts tokens as the library does, for one vocabulary file."""

    def __init__(self, encode: Encoder):
        self.encode = encode
        self.whole = frozenset(self._whole_tokens())
        self.counts = _Units(self._count_unit)

    def _whole_tokens(self) -> Iterator[str]:
        """Pre-token strings for which the vocabulary's own merges end in exactly one token."""
        for token in self.encode.tokenizer.get_vocab(with_added_tokens=False):
            text = self.encode.spelled(token)
            if text and self.encode.pattern.findall(text) == [text] and len(self.encode.merge(text)) == 1:
                yield text

    def _count_unit(self, unit: str) -> int:
        if unit in self.whole:
            return 1
        return sum(1 if piece in self.whole else len(self.encode.merge(piece))
                   for piece in self.encode.pattern.findall(unit))

    def count(self, text: str) -> int:
        units = self.encode.units(text)
        if units is None:
            return len(self.encode.whole(text))
        return sum(map(self.counts.__getitem__, units))


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """This worker process's counter for a vocabulary file."""
    return TokenCounter(encoder(path))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty
    (0 bytes, 0 tokens); null and repeated ids keep one row each.  ``tokenizer`` is a vocabulary
    file that every executor can open.  No shuffle: each task counts the texts that it reads.
    """
    def count(batches):
        count_text = counter(tokenizer).count
        for batch in batches:
            texts = text_rows(batch)
            tokens = [count_text(text.decode("utf-8")) for text in texts]
            yield from batches_of(_SCHEMA, [{
                "doc_id": batch.column("doc_id").to_pylist(), "n_bytes": list(map(len, texts)),
                "n_tokens": tokens, "over_limit": [n > limit for n in tokens]}])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
