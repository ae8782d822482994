"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np

from streamkit.llm.periodic_runs import find_runs, periodic_runs
from streamkit.llm.wordhash import mix


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - q:
            stop = start
            while stop < len(words) - q and words[stop] == words[stop + q]:
                stop += 1
            if stop - start >= q:
                found.setdefault((start, stop + q), q)
            start = max(stop, start + 1)
    return sorted((a, b, q) for (a, b), q in found.items())


def nested(rng: random.Random, depth: int) -> list[int]:
    """Words with repeats inside repeats, some of them cut short."""
    if depth == 0:
        return [rng.randint(0, rng.choice([0, 1, 1, 2, 5])) for _ in range(rng.randint(1, 6))]
    out = []
    for _ in range(rng.randint(1, 3)):
        part = nested(rng, depth - 1)
        again = part * rng.choice([1, 2, 3, 3, 10, 20])
        out += again[: rng.randint(len(part), len(again))]
    return out[:400]


def test_all_runs_are_found():
    rng = random.Random(5)
    for _ in range(600):
        words = nested(rng, rng.randint(1, 4))
        found = find_runs(mix(np.array(words, np.uint64) + np.uint64(7)))
        assert [tuple(map(int, r)) for r in found] == sorted(all_runs(words), key=lambda r: (r[0], r[2])), words


def test_touching_runs_of_one_period_make_longer_periods():
    half = ["a", "b"] * 20 + ["a"]
    codes = np.array([ord(w) for w in half + half], np.uint64)
    assert (0, 82, 41) in {tuple(map(int, r)) for r in find_runs(mix(codes))}


def test_texts_are_collapsed_to_the_first_period(spark):
    loop = " ".join(["one", "two", "three"] * 5)
    rows = [(1, f"so  {loop}\tend", 0), (2, None, 0), (3, " \n", 0), (None, "A a " * 6, 0), (1, "x " * 11, 0), (4, "y " * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    found = sorted((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect())
    assert found == [
        (0, 12, [(0, 12, 2)], "A a"), (1, 11, [], " ".join("x" * 11)), (1, 17, [(1, 15, 3)], "so one two three end"),
        (2, 0, [], ""), (3, 0, [], ""), (4, 100_000, [(0, 100_000, 1)], "y")]
    assert periodic_runs(docs.limit(0)).count() == 0
