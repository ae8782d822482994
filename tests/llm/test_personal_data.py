"""Personal data: pattern spans against plain regular expressions, and what the labelers' agreement adds."""

import random
import re

import numpy as np

from streamkit.llm.personal_data import WEIGHTS, candidates, fitted, personal_data, reliabilities

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def holds(kind: int, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    if kind == 1:
        return all(int(part) < 256 for part in span.split("."))
    if kind == 2:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def test_pattern_spans_equal_plain_regular_expressions():
    rng = random.Random(3)
    bits = ["a", "_", "@", ".", "-", " ", "+", "(", ")", "1", "25", "300", "4", "0", "b.c", "12345678", "5 ", "é"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 40)))
        plain = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(k, m[0])]
        assert [(a, k, b) for a, k, b, sure in candidates(text) if sure] == sorted(plain), text


def test_reliabilities_recover_the_truth_behind_noisy_votes():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.8, 0.75, 0.5])  # the last labeler guesses
    said = np.where(rng.random((len(truth), 5)) < right, truth[:, None], ~truth[:, None])
    ballots = np.where(rng.random(said.shape) < 0.2, 0, np.where(said, 1, 2))
    combinations, place, counts = np.unique(ballots, axis=0, return_inverse=True, return_counts=True)
    p = reliabilities(np.zeros(len(counts), int), combinations, counts)
    assert ((p > 0.5)[place.ravel()] == truth).mean() > 0.94


def test_classifier_follows_its_examples():
    rng = np.random.default_rng(1)
    rows = rng.integers(10, WEIGHTS, (2000, 4))
    truth = rng.random(2000) < 0.5
    rows[:, 0] = truth
    weights = fitted(rows, truth.astype(float))
    assert ((weights[rows].sum(axis=1) > 0) == truth).mean() > 0.98


def test_names_in_context_are_added_and_plain_numbers_are_not(spark):
    # made up for the test: names after titles, and order numbers
    rows = [(i, f"please contact Mr {name} {rest} at x{i}.y@mail.example.com about order {7_000_000 + i}")
            for i, (name, rest) in enumerate((n, r) for n in ("Anna", "Peter", "Maria", "John") for r in ("Miller", "Weber", "Lopez") for _ in range(10))]
    found = {r["doc_id"]: [(s["kind"], rows[r["doc_id"]][1][s["start"] : s["stop"]]) for s in r["spans"]]
             for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == [("name", "Anna Miller"), ("email", "x0.y@mail.example.com")]
    assert all([kind for kind, _ in spans] == ["name", "email"] for spans in found.values())


def test_odd_rows(spark):
    long = "word " * 300_000 + "a.b@c.de"  # made up for the test
    rows = [(1, None, "x"), (None, "", "x"), (2, "call +1 (555) 010-9999", "x"), (2, "call +1 (555) 010-9999", "x"), (3, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(((r["doc_id"] or 0, [tuple(s) for s in r["spans"]]) for r in personal_data(docs).collect()))
    assert found == [(0, []), (1, []), (2, [("phone", 5, 22)]), (2, [("phone", 5, 22)]), (3, [("email", 1_500_000, 1_500_008)])]
    assert personal_data(docs.limit(0)).count() == 0
