"""Periodic runs of words: stretches that repeat themselves, such as looping output or copied table rows.

A run is a stretch with a period q (words q apart are equal) that is at least
2q long and cannot be extended.  Runs are found with string synchronising sets:

* Periods under ``SMALL`` are found by comparing the sequence with itself.
* For a scale t = 4, 8, 16, ... the set holds the places whose t-word hash is the
  least of the t places after it, or equals the one t places on.  Whether a
  place belongs depends on the next 2t words only, so a run with period q >= 3t
  holds places q apart that both belong.  Places with equal contexts of 2t words
  at a distance of 3t to 6t propose that distance as a period.
* Contexts with a period of t/3 or less are left out, as their places would be
  too many; they lie in runs that smaller scales have found.  A run that only
  such contexts fill consists of two touching runs of one smaller period, whose
  phases give its possible periods.

Every proposal is extended to both sides with hashes of 2, 4, 8, ... words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.common import pieces
from streamkit.llm.wordhash import BASE, mix

SMALL = 12
SPACE = r"[ \t\n\x0B\f\r]+"


def hash_levels(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... values from each place on, up to ``longest`` values."""
    levels = [values]
    while 2 << (len(levels) - 1) <= longest:
        half, step = levels[-1], 1 << (len(levels) - 1)
        levels.append(mix(half[:-step] * np.uint64(BASE) + half[step:]))
    return levels


def extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the longest stretch around each place ``at`` in which values ``period`` apart are equal."""
    n = len(levels[0])
    right, left = at.copy(), at.copy()
    for k in range(len(levels) - 1, -1, -1):
        step, hashes = 1 << k, levels[k]
        again = np.arange(len(at))
        while len(again):  # more than once only at the highest level
            x, y = right[again], right[again] + period[again]
            fits = y + step <= n
            again, x, y = again[fits], x[fits], y[fits]
            again = again[hashes[x] == hashes[y]]
            right[again] += step
        again = np.arange(len(at))
        while len(again):
            x = left[again] - step
            again, x = again[x >= 0], x[x >= 0]
            again = again[hashes[x] == hashes[x + period[again]]]
            left[again] -= step
    return left, right + period


def least_period(runs: np.ndarray) -> np.ndarray:
    """Of ``runs`` (begin, end, period) with one begin and end, the one with the smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def small_periods(values: np.ndarray) -> np.ndarray:
    """Runs with a period under SMALL."""
    found = [np.zeros((0, 3), np.int64)]
    for q in range(1, min(SMALL, len(values))):
        equal = np.zeros(len(values) - q + 2, np.int8)
        equal[1:-1] = values[:-q] == values[q:]
        edges = np.flatnonzero(np.diff(equal))
        begin, end = edges[::2], edges[1::2] + q
        long = end - begin >= 2 * q
        found.append(np.stack([begin[long], end[long], np.full(long.sum(), q)], axis=1))
    return least_period(np.concatenate(found))


def covered(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the stretches."""
    change = np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def window_minimum(x: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values, from running minima of blocks to both sides."""
    full = np.full(-(-len(x) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    full[: len(x)] = x
    blocks = full.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - size + 1], ahead[size - 1 : len(x)])


def proposals(levels: list[np.ndarray], k: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that the synchronising set of scale 2^k proposes, given all ``runs`` of smaller periods."""
    t, none = 1 << k, np.iinfo(np.uint64).max
    hashes, contexts = levels[k], levels[k + 1]
    periodic = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] - runs[:, 0] >= t)]
    if len(periodic):
        hashes = np.where(covered(len(hashes), periodic[:, 0], periodic[:, 1] - t + 1), none, hashes)
    least = window_minimum(hashes, t + 1)
    chosen = np.flatnonzero((least != none) & ((hashes[: len(least)] == least) | (hashes[t : t + len(least)] == least)))
    context = contexts[chosen]
    order = np.argsort(context, kind="stable")
    chosen, context = chosen[order], context[order]
    places, periods = [], []
    near, step = np.arange(len(chosen)), 1
    while len(near):  # contexts are not periodic, so few equal ones are near each other
        near = near[near + step < len(chosen)]
        distance = chosen[near + step] - chosen[near]
        same = (context[near + step] == context[near]) & (distance < 6 * t)
        near, distance = near[same], distance[same]
        places.append(chosen[near[distance >= 3 * t]])
        periods.append(distance[distance >= 3 * t])
        step += 1
    return np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.int64), *periods])


def from_touching_runs(levels: list[np.ndarray], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of runs made of two touching runs of one smaller period."""
    size = runs[:, 1] - runs[:, 0]
    long = runs[(size >= 9 * runs[:, 2]) & (size >= SMALL)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    touching = np.flatnonzero((long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 1]))
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (a1, b1, r), (a2, b2, _) in zip(long[touching], long[touching + 1], strict=True):
        hashes = levels[int(r - 1).bit_length()]
        phase1, phase2 = a1 + hashes[a1 : a1 + r].argmin(), a2 + hashes[a2 : a2 + r].argmin()
        if hashes[phase1] != hashes[phase2]:
            continue
        q = np.arange((phase2 - phase1) % r, min(b1 - a1, b2 - a2) + 1, r)
        q = q[q >= SMALL]
        places.append(np.minimum(b1, b2 - q) - 1)
        periods.append(q)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(values: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in a sequence of 64-bit hashes: rows of begin, end and smallest period, by begin, then period.

    ``longest`` bounds the length of a run, where the sequence joins texts with unequal values between them.
    """
    longest = min(len(values), longest or len(values))
    runs = small_periods(values)
    if longest >= 2 * SMALL:
        levels = hash_levels(values, longest)

        def checked(at: np.ndarray, period: np.ndarray) -> np.ndarray:
            inside = (at >= 0) & (at + period < len(values))
            at, period = at[inside], period[inside]
            equal = values[at] == values[at + period]
            begin, end = extended(levels, at[equal], period[equal])
            found = np.stack([begin, end, period[equal]], axis=1)
            return found[end - begin >= 2 * period[equal]]

        for k in range(2, longest.bit_length()):
            if 6 << k > longest:
                break
            runs = least_period(np.concatenate([runs, checked(*proposals(levels, k, runs))]))
        runs = least_period(np.concatenate([runs, checked(*from_touching_runs(levels, runs))]))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """Find the periodic runs of every whole text of ``docs`` (``doc_id``, ``text``), and take the repeats out.

    Words are what white space separates, numbered from 0.  A run has at least
    ``least_words`` words and two full periods.  Returns a row per row:
    ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and
    ``period``, by start, then period) and ``collapsed``, the words that no run
    repeats (each run keeps its first period), joined by one space.

    A null, empty or blank text has no words, no runs and an empty
    ``collapsed``.  Repeated rows get equal results; other columns are ignored.
    A text is held in one task with about 8 bytes per word and doubling of its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = pc.split_pattern_regex(piece.column("text").fill_null(""), SPACE)
                text, word = np.asarray(pc.list_parent_indices(words)), pc.list_flatten(words)
                filled = pc.not_equal(word, "")
                text, word = text[np.asarray(filled)], word.filter(filled)
                bounds = np.searchsorted(text, np.arange(piece.num_rows + 1))
                ids = np.asarray(word.dictionary_encode().indices).astype(np.uint64)
                # a value of its own stands after each text, so that no run crosses into the next
                values = mix(np.arange(len(word) + 1, len(word) + piece.num_rows + len(word) + 1, dtype=np.uint64))
                values[np.arange(len(word)) + text] = mix(ids + np.uint64(1) << np.uint64(33))
                runs = find_runs(values, int(np.diff(bounds).max(initial=0)))
                runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
                again = covered(len(values), runs[:, 0] + runs[:, 2], runs[:, 1])
                kept = ~again[np.arange(len(word)) + text]
                left = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32), word.filter(pa.array(kept, pa.bool_())))
                first = bounds[:-1] + np.arange(piece.num_rows)
                owner = np.searchsorted(first, runs[:, 0], side="right") - 1
                fields = [runs[:, 0] - first[owner] if len(runs) else runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]]
                found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32), found),
                     pc.binary_join(left, " ")],
                    ["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per text of `periodic_runs`: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    ``exponent_milli`` is its length in thousandths of its period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.s")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.p")).alias("period"), F.expr("1000 * top.length div -top.p").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
