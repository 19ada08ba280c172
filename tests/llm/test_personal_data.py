"""Personal data against plain patterns, and the model on made-up texts that it did not learn from."""

import random
import re

import pytest

from demandcast.llm.personal_data import KINDS, find_spans, fit_span_model, pattern_spans, personal_data, stretches
from tests.llm.samples import DOCS, ODD, documents

# All addresses and numbers below are made up or reserved for examples.


@pytest.fixture(scope="module")
def model():
    return fit_span_model()


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, check) in enumerate(checks) for m in re.finditer(pattern, text) if check(m))


def test_patterns_find_what_plain_ones_find():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@+- (2:%é9\n", k=rng.randint(0, 60)))
        assert pattern_spans(text) == plain_spans(text)


def test_model_adds_what_the_patterns_miss(model):
    texts = {
        "please ring 415-555-0134 tomorrow": ["phone:415-555-0134"],
        "paid by 4000 0000 0000 0002 4242 4242 4242 4242 last week": ["card:4000 0000 0000 0002", "card:4242 4242 4242 4242"],
        "mine is lee.wong (at) mail.example.org now": ["email:lee.wong (at) mail.example.org"],
        "from +1 (305) 555-0177 4242424242424242 again": ["phone:+1 (305) 555-0177", "card:4242424242424242"],
    }
    found = find_spans([*texts], model)
    assert [[f"{KINDS[kind]}:{text[start:end]}" for start, kind, end, _ in own] for text, own in zip(texts, found)] == [*texts.values()]
    assert not any(by_pattern for own in found for *_, by_pattern in own)


def test_ordinary_numbers_are_left_alone(model):
    texts = ["Version 3.0.2 of 2021-04-01 costs 12.50.", "Order 4242424242424241 was sent at 10:45.", "In 1999, 250 of 1,000 people; see pages 10-12.", "sum 1 2 3 4 5"]
    assert find_spans(texts, model) == [[]] * len(texts)


def test_every_row_and_every_offset(spark, model):
    mail = "é漢😀 a@b.example "
    rows = [*ODD, (20, mail * 3000, "a"), (21, "7" * 100_000 + " 192.0.2.1", "a"), (22, "a" * 200_000 + "@", "a"), (23, "1 " * 50_000, "a")]
    found = personal_data(documents(spark, rows), model)
    assert found.columns == [*DOCS.names, "personal_data"]
    spans = {r.doc_id: [(s.start, KINDS.index(s.kind), s.end) for s in r.personal_data if s.by_pattern] for r in found.collect()}
    assert spans == {i: plain_spans(text or "") if i < 21 else spans[i] for i, text, _ in rows}
    assert len(spans[20]) == 3000 and spans[21] == [(100_001, 1, 100_010)] and spans[22] == spans[23] == []
    assert personal_data(documents(spark, []), model).count() == 0


def test_stretches_cover_all_digits():
    rng = random.Random(9)
    for size in (50, 5000, 60_000):
        text = "".join(rng.choices(["word ", "12 ", "3", "@", "longer words here and there ", "-"], k=size))
        parts = [*stretches(text)]
        assert all(b <= c for (_, b), (c, _) in zip(parts, parts[1:])) and max(b - a for a, b in parts) <= 8192
        assert all(any(a <= m.start() < b for a, b in parts) for m in [*re.finditer("[0-9@]", text)][:: max(1, size // 200)])
