"""Personal data found by weak supervision.

Simple labelers vote on every candidate span: its shape, its checksum or value
range, a gazetteer of known endings and prefixes, the words before it, what it
touches, and how varied its characters are.  No span is labelled by hand.
Expectation-maximisation estimates how reliable each labeler is for each kind
of data from how they agree over the whole corpus, and a logistic classifier
is trained on the resulting probabilities.  It decides about the candidates
that the strict patterns miss; what the strict patterns find always counts.

Votes are discrete, so the corpus is summed up as counts of vote patterns: at
most a few thousand rows, however many spans there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
STRICT_KINDS = KINDS[:4]
LABELERS = ("shape", "value", "gazetteer", "context", "edges", "variety")

# Endings of mail domains, first digits of payment cards, and dialling codes.
_DOMAIN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"}
_CARD_STARTS = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6")
_DIALLING_CODES = ("1", "33", "34", "44", "49")
# Words that announce each kind of data.
_CONTEXT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "host", "address", "server"),
    "card": ("card", "visa", "account", "carte", "karte", "tarjeta"),
    "phone": ("phone", "tel", "call", "fax", "mobile"),
    "secret": ("token", "key", "secret", "password", "passwd", "bearer"),
}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Addresses, cards and phone numbers lie inside such a stretch.
_NUMERIC = re.compile(r"[0-9+][0-9+\x20().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]{14,19}")
_LOCAL_PHONE = re.compile(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}")
_TOKEN = re.compile(r"[A-Za-z0-9_-]+")
_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])
)
_SPAN_DDL = "array<struct<kind string, start int, end int, strict boolean>>"


class Span(NamedTuple):
    """A piece of text: code points ``start`` to ``end``, exclusive."""

    kind: str
    start: int
    end: int
    strict: bool


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    odd = sum(int(d) for d in digits[-1::-2])
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _valid_ip(value: str) -> bool:
    parts = [part.lstrip("0") for part in value.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _valid_card(value: str) -> bool:
    digits = _digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _valid_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


def _emails(text: str) -> list[Span]:
    """Mail addresses from left to right; each is looked for around its ``@``."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(Span("email", start, done, True))
        at = text.find("@", at + 1)
    return found


def _word_at(text: str, at: int) -> tuple[int, int]:
    """The whole word of letters, digits, ``_`` and ``-`` around a position."""
    start = at
    while start > 0 and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "_-"):
        start -= 1
    word = _TOKEN.match(text, start)
    return (start, word.end()) if word else (at, at)


def candidates(text: str | None) -> list[Span]:
    """Strict matches and looser candidates, by start and then kind.

    Strict matches of a kind are the leftmost ones that do not overlap; a match
    that fails its checksum or range is dropped.  Looser candidates are single
    numbers of card length, phone numbers without a country code, and long
    mixed words that may be keys.
    """
    if not text:
        return []
    found, word_end = _emails(text), 0
    for stretch in _NUMERIC.finditer(text):
        start, end = stretch.span()
        if end - start >= 7:
            strict = []
            for kind, pattern, valid in (
                ("ip", _IP, _valid_ip),
                ("card", _CARD, _valid_card),
                ("phone", _PHONE, _valid_phone),
            ):
                for match in pattern.finditer(text, start, end):
                    if valid(match.group()):
                        strict.append(Span(kind, *match.span(), True))
            found += strict
            for kind, pattern in (("card", _DIGITS), ("phone", _LOCAL_PHONE)):
                for match in pattern.finditer(text, start, end):
                    if not any(s.start < match.end() and match.start() < s.end for s in strict):
                        found.append(Span(kind, *match.span(), False))
        # Only the first and the last number of a stretch can belong to a word with letters.
        for at in (start, end - 1):
            if at >= word_end:
                word_start, word_end = _word_at(text, at)
                if word_end - word_start >= 20 and any(map(str.isalpha, text[word_start:word_end])):
                    found.append(Span("secret", word_start, word_end, False))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def votes(text: str, span: Span) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for, -1 against, 0 for no opinion."""
    value = text[span.start : span.end]
    digits = _digits(value)
    if span.kind == "email":
        shape, checked = 1, 1 if len(value) <= 254 else -1
        known = 1 if value.rpartition(".")[2].lower() in _DOMAIN_ENDINGS else 0
    elif span.kind == "ip":
        shape, checked = 1, 1 if _valid_ip(value) else -1
        known = -1 if value.startswith(("0.", "127.", "255.")) else 1
    elif span.kind == "card":
        shape, checked = (1 if len(digits) in (15, 16) else -1), 1 if passes_luhn(digits) else -1
        known = 1 if digits.startswith(_CARD_STARTS) else -1
    elif span.kind == "phone":
        shape, checked = (1 if value[0] == "+" or "(" in value else 0), 1 if 10 <= len(digits) <= 15 else -1
        known = 1 if value[0] == "+" and digits.startswith(_DIALLING_CODES) else 0
    else:
        mixed = 0.2 <= len(digits) / len(value) <= 0.9
        shape = 1 if mixed and value.isalnum() else -1
        checked = 1 if len(value) in (32, 40, 64) else 0
        known = 1 if re.fullmatch(r"[0-9a-fA-F]+", value) else 0
    before = text[max(0, span.start - 24) : span.start].lower()
    context = 1 if any(word in before for word in _CONTEXT[span.kind]) else 0
    touching = text[max(0, span.start - 1) : span.start] + text[span.end : span.end + 1]
    edges = -1 if any(c.isalnum() or c in "_/" for c in touching) else 1
    variety = 1 if len(set(value.lower())) >= min(6, len(value) // 2) else -1
    return shape, checked, known, context, edges, variety


def _features(patterns: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Votes for and against, separately for every kind, and the kind itself."""
    kind = np.eye(len(KINDS))[kinds]
    ballots = np.hstack([patterns == 1, patterns == -1]).astype(float)
    return np.hstack([kind, (kind[:, :, None] * ballots[:, None, :]).reshape(len(kinds), -1)])


def estimate_truth(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data, by expectation-maximisation.

    Every labeler has a rate of each vote on true and on false spans.  The rounds
    start from the spans that no labeler votes against as the true ones, and the
    rates are smoothed towards labelers that are right four times as often as
    wrong, which settles which of the two classes is which.
    """
    cast = np.stack([patterns == 1, patterns == -1, patterns == 0], axis=2).astype(float)
    prior = np.tile(np.array([[0.4, 0.1, 0.5], [0.1, 0.4, 0.5]])[:, None, :] * 20, (1, len(LABELERS), 1))
    # A true card number never fails its checksum: this labeler starts out almost certain.
    prior[:, LABELERS.index("value")] = np.array([[0.8, 0.001, 0.199], [0.1, 0.7, 0.2]]) * max(20, counts.sum())
    share = np.where((patterns == -1).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([share, 1 - share]) * counts
        rates = np.einsum("cp,plv->clv", weight, cast) + prior
        rates /= rates.sum(axis=2, keepdims=True)
        odds = np.einsum("plv,clv->cp", cast, np.log(rates)) + np.log(weight.sum(axis=1) + 10)[:, None]
        share = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -50, 50)))
    return share


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier."""

    weights: np.ndarray

    def score(self, text: str, spans: list[Span]) -> np.ndarray:
        ballots = np.array([votes(text, span) for span in spans])
        kinds = np.array([KINDS.index(span.kind) for span in spans])
        return 1 / (1 + np.exp(-_features(ballots, kinds) @ self.weights))

    def find(self, text: str | None) -> list[Span]:
        """Strict spans, and the looser candidates that the classifier accepts."""
        spans = candidates(text)
        loose = [span for span in spans if not span.strict]
        if not loose:
            return spans
        refused = {span for span, p in zip(loose, self.score(text, loose), strict=True) if p < 0.5}
        return [span for span in spans if span not in refused]


def train(patterns: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 25) -> SpanModel:
    """Fit the classifier to the estimated probabilities by Newton steps with an L2 penalty."""
    width = len(KINDS) * (1 + 2 * len(LABELERS))
    weights = np.zeros(width)
    if not len(counts):
        return SpanModel(weights - 1)
    truth = np.zeros(len(counts))
    for kind in np.unique(kinds):
        own = kinds == kind
        truth[own] = estimate_truth(patterns[own], counts[own])
    x, size = _features(patterns, kinds), counts / counts.sum() * min(counts.sum(), 10_000)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (size * (truth - p)) - 0.1 * weights
        curve = (x * (size * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(width)
        weights = weights + np.linalg.solve(curve, slope)
    return SpanModel(weights)


def fit(docs: DataFrame, text: str = "text") -> SpanModel:
    """Learn from the vote patterns of all candidates in all documents."""

    @F.arrow_udf("array<string>")
    def patterns(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            whole = value.as_py()
            rows.append([" ".join(map(str, (KINDS.index(s.kind), *votes(whole, s)))) for s in candidates(whole)])
        return pa.array(rows, pa.list_(pa.string()))

    # At most one row per kind and combination of votes.
    table = docs.select(F.explode(patterns(F.col(text))).alias("pattern")).groupBy("pattern").count()
    rows = sorted((row["pattern"], row["count"]) for row in table.collect())
    ballots = np.array([pattern.split() for pattern, _ in rows], int).reshape(-1, 1 + len(LABELERS))
    return train(ballots[:, 1:], ballots[:, 0], np.array([count for _, count in rows], float))


def personal_spans(text: Column, model: SpanModel) -> Column:
    """All personal data in a text as an array of spans; a null text has none."""

    @F.arrow_udf(_SPAN_DDL)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[span._asdict() for span in model.find(value.as_py())] for value in texts], _SPAN_TYPE)

    return find(text)


def redacted(text: Column, model: SpanModel) -> Column:
    """The text with every piece of personal data replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced together, named after the first.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(value.as_py(), model) for value in texts], pa.string())

    return redact(text)


def redact_text(text: str | None, model: SpanModel) -> str | None:
    spans = model.find(text)
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])
