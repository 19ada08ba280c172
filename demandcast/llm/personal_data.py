"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find the usual forms. A linear-chain conditional random field adds what they miss, such as numbers written
without a country code, with other separators, or next to each other. It sees the shapes of words and signs, not
the words, and learns from a small labelled table. Only text near digits and at signs can hold such data, so only
these stretches are labelled, many at a time. What the model adds must pass the same checks as the patterns' finds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrow import slices, texts_of
from demandcast.llm.personal_data_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

# Possessive repeats and whole runs: every character is read once or a few times, in any text.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and _luhn(digits)


def is_ip(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the patterns find; each kind's finds do not overlap."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[1] and is_ip(m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and is_card(_NOT_DIGITS.sub("", m[0]))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
_TRIGGER = re.compile(r"[0-9]++|@|[(\[]at[)\]]")
_WORD = re.compile(r"(?<!\w)[^\W\d_]{3,}(?!\w)")
_AROUND, _LONGEST = 32, 8192
_REACH = (-3, -2, -1, 0, 1, 2, 3)
_LABELS = 1 + 2 * len(KINDS)  # outside, then beginning and inside of every kind
_SIGNS = "@.-+()[]/:,;_%$#=\"'!?&*"
_SHAPES = 2 * (20 + len(_SIGNS) + 1 + 12) + 1  # 0 is beyond the ends


def _shape(token: str, spaced: bool) -> tuple[int, int]:
    """Fine and coarse number of a token's shape, both from 1."""
    if "0" <= token[0] <= "9":
        length = len(token)
        fine, coarse = min(length, 20) - 1, 0 if length < 3 else 1 if length < 5 else 2 if length < 13 else 3
    elif len(token) > 1 or token.isalpha():
        case = 0 if token.islower() else 1 if token.isupper() else 2 if token.istitle() else 3
        fine, coarse = 21 + len(_SIGNS) + 3 * case + min(2, len(token) // 2), 4
    else:
        sign = _SIGNS.find(token)
        fine, coarse = (20 + sign, 5 + sign) if sign >= 0 else (20 + len(_SIGNS), 5 + len(_SIGNS))
    return 1 + 2 * fine + spaced, 1 + 2 * coarse + spaced


_COARSE = 2 * (6 + len(_SIGNS)) + 1


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text near digits and at signs, without words that their ends would cut.

    A very long one is divided before a word, which no personal data of these kinds holds.
    """

    def parts(start: int, end: int) -> Iterator[tuple[int, int]]:
        while end - start > _LONGEST:
            words = [m.start() for m in _WORD.finditer(text, start + _LONGEST // 2, start + _LONGEST)]
            cut = words[-1] if words else start + _LONGEST
            yield start, cut
            start = cut
        yield start, end

    start = end = None
    for found in _TRIGGER.finditer(text):
        low, high = max(0, found.start() - _AROUND), min(len(text), found.end() + _AROUND)
        if end is None or low > end:
            if end is not None:
                yield from parts(start, end)
            start = low
        end = high
    if end is not None:
        yield from parts(start, end)


class Sequences:
    """Tokens of several stretches, in rows of equal length that are filled up with shape 0."""

    def __init__(self, parts: list[tuple[str, int, int]]):
        tokens = [[*_TOKEN.finditer(text, start, end)] for text, start, end in parts]
        self.ends = [[(m.start(), m.end()) for m in row] for row in tokens]
        self.lengths = np.array([len(row) for row in tokens], np.int64)
        width = int(self.lengths.max(initial=0))
        pad = max(_REACH)
        self._shapes = np.zeros((2, len(parts), width + 2 * pad), np.int32)
        for i, ((text, start, _), row) in enumerate(zip(parts, tokens)):
            if row:
                before = [start, *(m.end() for m in row[:-1])]
                self._shapes[:, i, pad : pad + len(row)] = np.array([_shape(m[0], m.start() > last) for m, last in zip(row, before)]).T
        self.real = np.arange(width) < self.lengths[:, None]

    def features(self) -> list[np.ndarray]:
        """For every table of weights the entries that the tokens use: shapes around them, and pairs of shapes."""
        pad, width = max(_REACH), self.real.shape[1]
        fine, coarse = ([self._shapes[k, :, pad + i : pad + i + width] for i in _REACH] for k in (0, 1))
        centre = len(_REACH) // 2
        pairs = [coarse[i] * _COARSE + coarse[i + 1] for i in range(centre - 2, centre + 2)]
        return [*fine, *coarse, *pairs]


_TABLES = [_SHAPES] * len(_REACH) + [_COARSE] * len(_REACH) + [_COARSE**2] * 4
# A span's inside follows its beginning or inside, and a text does not start inside a span.
_ALLOWED = np.array([[b % 2 == 1 or b == 0 or a in (b, b - 1) for b in range(_LABELS)] for a in range(_LABELS)])
_FIRST = np.array([b % 2 == 1 or b == 0 for b in range(_LABELS)])
_NEVER = -1e4


class SpanModel:
    """A linear-chain conditional random field over token shapes."""

    def __init__(self):
        self._weights = [np.zeros((size, _LABELS)) for size in _TABLES]
        self._steps = np.zeros((_LABELS, _LABELS))

    def _scores(self, features: list[np.ndarray]) -> np.ndarray:
        scores = sum(table[at] for table, at in zip(self._weights, features))
        scores[:, 0, ~_FIRST] += _NEVER
        return scores

    def fit(self, examples: Iterable[str], rounds: int = 150, rate: float = 0.1, decay: float = 0.01) -> SpanModel:
        """Maximise the likelihood of labelled texts, in which ``{kind|text}`` marks a span."""
        texts, spans = zip(*map(marked_spans, examples))
        held = Sequences([(text, 0, len(text)) for text in texts])
        labels = np.zeros(held.real.shape, np.int64)
        for row, (ends, own) in enumerate(zip(held.ends, spans)):
            for column, (start, end) in enumerate(ends):
                labels[row, column] = next((1 + 2 * kind + (start > a) for a, kind, b in own if a <= start and end <= b), 0)
        features, width = held.features(), held.real.shape[1]
        true = np.eye(_LABELS)[labels] * held.real[:, :, None]
        both = held.real[:, 1:]
        true_steps = np.einsum("nta,ntb->ab", true[:, :-1], true[:, 1:])
        values = [*self._weights, self._steps]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for turn in range(1, rounds + 1):
            steps = np.where(_ALLOWED, self._steps, _NEVER)
            scores = np.where(held.real[:, :, None], self._scores(features), 0)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, width):
                into = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
                forward[:, t] = np.where(both[:, t - 1, None], into, forward[:, t - 1])
            for t in range(width - 2, -1, -1):
                onward = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(both[:, t, None], onward, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            likely = np.exp(forward + backward - total[:, None, None]) * held.real[:, :, None]
            pairs = forward[:, :-1, :, None] + steps + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
            wrong = true - likely
            slopes = [np.stack([np.bincount(at.ravel(), wrong[:, :, label].ravel(), minlength=len(table)) for label in range(_LABELS)], axis=1)
                      for table, at in zip(self._weights, features)]
            slopes.append(true_steps - (np.exp(pairs) * both[:, :, None, None]).sum(axis=(0, 1)))
            for value, slope, mean, square in zip(values, slopes, means, squares):
                slope = slope - decay * value
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
        return self

    def spans(self, parts: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """(number of the part, start, number of the kind, end) of the most likely spans, by Viterbi's algorithm."""
        held = Sequences(parts)
        width = held.real.shape[1]
        if not width:
            return
        scores, steps = self._scores(held.features()), np.where(_ALLOWED, self._steps, _NEVER)
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, width):
            ways = best[:, :, None] + steps
            came[:, t] = ways.argmax(axis=1)
            best = np.where(held.real[:, t, None], ways.max(axis=1) + scores[:, t], best)
        label, labels, rows = best.argmax(axis=1), np.zeros(held.real.shape, np.int64), np.arange(len(parts))
        for t in range(width - 1, -1, -1):
            labels[:, t] = np.where(held.real[:, t], label, 0)
            label = np.where(held.real[:, t], came[rows, t, label], label)
        for row in np.flatnonzero(labels.any(axis=1)).tolist():
            begins = np.flatnonzero(labels[row] % 2 == 1).tolist()
            for column in begins:
                last = column
                while last + 1 < width and labels[row, last + 1] == labels[row, column] + 1:
                    last += 1
                yield row, held.ends[row][column][0], int(labels[row, column]) // 2, held.ends[row][last][1]


def marked_spans(example: str) -> tuple[str, list[tuple[int, int, int]]]:
    """A labelled text without its marks, and the (start, number of the kind, end) of its spans."""
    text, spans, at = "", [], 0
    for found in re.finditer(r"\{(\w+)\|(.*?)\}", example):
        text += example[at : found.start()]
        spans.append((len(text), KINDS.index(found[1]), len(text) + len(found[2])))
        text, at = text + found[2], found.end()
    return text + example[at:], spans


def _holds(kind: int, text: str) -> bool:
    """Whether a span that the model found passes the check of its kind."""
    digits = _NOT_DIGITS.sub("", text)
    if kind == 0:
        return re.fullmatch(r"[^\s@()\[\]]+\s?(@|[(\[]at[)\]])\s?[\w-]+(\.[\w-]+)+", text) is not None
    if kind == 1:
        return is_ip(_NOT_DIGITS.split(text))
    return is_card(digits) if kind == 2 else 10 <= len(digits) <= 15


def find_spans(texts: list[str], model: SpanModel, batch_chars: int = 1 << 17) -> list[list[tuple[int, int, int, bool]]]:
    """For every text the sorted (start, number of the kind, end, whether a pattern found it) of its personal data.

    What the model finds is left out where it overlaps a pattern's find.
    """
    found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
    taken = [([a for a, *_ in own], [*accumulate((b for _, _, b, _ in own), max)]) for own in found]

    def label(parts: list[tuple[int, int, int]]) -> None:
        parts.sort(key=lambda part: part[2] - part[1])
        while parts:
            rows = 1  # the longest ones left, as many as fill a batch
            while rows < len(parts) and (rows + 1) * (parts[-1][2] - parts[-1][1]) <= batch_chars:
                rows += 1
            group = parts[-rows:]
            del parts[-rows:]
            for row, start, kind, end in model.spans([(texts[i], a, b) for i, a, b in group]):
                text = group[row][0]
                starts, ends = taken[text]
                before = bisect_left(starts, end)
                if (not before or ends[before - 1] <= start) and _holds(kind, texts[text][start:end]):
                    found[text].append((start, kind, end, False))

    parts, held = [], 0
    for i, text in enumerate(texts):
        for start, end in stretches(text):
            parts.append((i, start, end))
            held += end - start
            if held >= 16 * batch_chars:
                label(parts)
                held = 0
    label(parts)
    return [sorted(own) for own in found]


def fit_span_model(examples: str = EXAMPLES) -> SpanModel:
    """A model of the labelled table, one text a line; it takes a second or two."""
    return SpanModel().fit(examples.strip().splitlines())


def personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with ``personal_data``: the spans of its ``text`` (``SPANS``), sorted by start and kind.

    Offsets count characters, the end is exclusive. Null and empty texts have none. Finds of the patterns are all
    there; those of the model (``by_pattern`` false) overlap none of them.
    """
    model = model or fit_span_model()

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for _, part in slices(texts_of(texts)):
            rows += [[{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in own] for own in find_spans(part, model)]
        return pa.array(rows, _SPANS_ARROW)

    return docs.withColumn("personal_data", found("text"))
