"""Which URLs to keep: rules for hosts and paths, and for all others a logistic regression on character n-grams.

The n-grams of host and path are hashed to ``WEIGHTS`` weights, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled_urls import LABELLED_URLS
from .words import batches_of, mix, text_rows

WEIGHTS = 1 << 14
SIZES = 3, 4, 5
_VERDICT = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()),
                      ("verdict", pa.string()), ("score", pa.float64())])


def split_url(url: bytes) -> tuple[bytes, bytes]:
    """The host, A-Z in lower case, and the path up to a query or fragment; both empty without ``://``."""
    rest = url.partition(b"://")[2].partition(b"#")[0].partition(b"?")[0]
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path


def features(host: bytes, path: bytes) -> np.ndarray:
    """The places of a URL's distinct n-grams among the weights; hosts and paths have n-grams of their own."""
    found = []
    for kind, part in enumerate((host, path), 1):
        letters = np.frombuffer(b"^%b$" % part.lower(), np.uint8).astype(np.uint64)
        grams = letters
        for size in range(2, max(SIZES) + 1):
            grams = grams[:-1] * np.uint64(256) + letters[size - 1:]
            if size in SIZES:
                found.append(grams + np.uint64((kind * 8 + size) << 48))
    return np.unique(mix(np.concatenate(found)) % np.uint64(WEIGHTS)).astype(np.int64)


class UrlModel:
    """Log odds that a URL is to be blocked."""

    def __init__(self, labelled: Iterable[tuple[str, int]], steps: int = 300, rate: float = 4.0, decay: float = 1e-4):
        rows = [(features(*split_url(url.encode())), blocked) for url, blocked in labelled]
        table = np.zeros((len(rows), WEIGHTS), np.float32)
        for row, (places, _) in zip(table, rows):
            row[places] = len(places) ** -0.5
        labels = np.array([blocked for _, blocked in rows], np.float32)
        self.weights, self.bias = np.zeros(WEIGHTS, np.float32), 0.0
        for _ in range(steps if rows else 0):
            slope = (1 / (1 + np.exp(-(table @ self.weights + self.bias))) - labels) / len(rows)
            self.weights -= rate * (slope @ table + decay * self.weights)
            self.bias -= rate * float(slope.sum())

    def score(self, host: bytes, path: bytes) -> float:
        places = features(host, path)
        odds = float(self.weights[places].sum()) * max(1, len(places)) ** -0.5 + self.bias
        return 1 / (1 + np.exp(-odds))


class UrlRules:
    """Verdicts for hosts with all their subdomains, below a path."""

    def __init__(self, rules: dict[str, str]):
        self.by_host = defaultdict(list)
        for rule, verdict in rules.items():
            host, slash, path = rule.encode().partition(b"/")
            self.by_host[host.lower()].append((slash + path, rule, verdict))

    def find(self, host: bytes, path: bytes) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict; of equally long ones that with the longer host."""
        best, size = (None, None), 0
        while host:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and len(rule) > size:
                    best, size = (rule, verdict), len(rule)
            host = host.partition(b".")[2]
        return best


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: Iterable[tuple[str, int]] = LABELLED_URLS) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits (or null), the verdict and the model's score.

    ``rules`` maps a host with a path, such as ``example.net/en/``, to ``allow`` or ``block``.  ``labelled`` holds URLs
    and whether to block them (1) or not (0); it is trained from on the driver and meant for thousands of rows at most.
    Null URLs and those without ``://`` have an empty host and path, which no rule fits.  Repeated rows are judged alike.
    """
    model = pages.sparkSession.sparkContext.broadcast((UrlModel(labelled), UrlRules(rules)))

    def judge(batches):
        scorer, ruler = model.value
        for batch in batches:
            urls = [split_url(url) for url in text_rows(batch, "url")]
            found = [ruler.find(*url) for url in urls]
            scores = [scorer.score(*url) for url in urls]
            yield from batches_of(_VERDICT, [{
                "page_id": batch.column("page_id"), "host": [host for host, _ in urls], "path": [path for _, path in urls],
                "rule": [rule for rule, _ in found], "score": scores,
                "verdict": [verdict or ("block" if score >= 0.5 else "allow") for (_, verdict), score in zip(found, scores)]}])

    return pages.select("page_id", "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, score double")
