"""Multinomial Naive Bayes in plain Python, to compare results with."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def label_of(key: str) -> str:
    return key.split(":", 1)[0]


def doc_id_of(key: str) -> str:
    return key.split(":", 1)[1] if ":" in key else key


def tokens(body) -> list[str]:
    return TOKEN.findall(body or "")


class PlainModel:
    """Multinomial Naive Bayes in plain Python, the direct formula."""

    smoothing = 1.0

    def __init__(self, labelled: list[tuple[str, str]]):
        self.n = defaultdict(Counter)
        for label, body in labelled:
            self.n[label].update(tokens(body))
        self.totals = {c: sum(w.values()) for c, w in self.n.items() if sum(w.values()) > 0}
        self.total = sum(self.totals.values())
        self.vocab = {w for c in self.totals for w in self.n[c]}

    def score(self, body, c) -> float:
        denom = self.totals[c] + self.smoothing * len(self.vocab)
        s = math.log(self.totals[c] / self.total)
        for w in tokens(body):
            s += math.log((self.n[c].get(w, 0) + self.smoothing) / denom)
        return s

    def predict_keys(self, rows: list[tuple[str, str]]) -> dict[str, str]:
        best: dict[str, tuple[float, str]] = {}
        for key, body in rows:
            for c in self.totals:
                s = self.score(body, c)
                cur = best.get(key)
                if cur is None or s > cur[0] + 1e-9 or (abs(s - cur[0]) <= 1e-9 and c < cur[1]):
                    best[key] = (s, c)
        return {k: v[1] for k, v in best.items()}


def records_of(df: pd.DataFrame) -> list[tuple[str, str]]:
    return [(k, None if pd.isna(b) else b) for k, b in zip(df["record_key"], df["body"])]
