"""Personal data in texts: patterns, and spans that weak labelers agree on.

Candidate spans are what a pattern finds, other long numbers and likely names.
Five labelers look at each and vote for personal data, against it, or not at all:
the pattern's own rules, a gazetteer, the words before, the shape, and what
touches the span.  How often each combination of votes occurs in the corpus is all
that expectation-maximisation needs to estimate how reliable each labeler is.  It
gives every combination a probability, and from these a logistic classifier
learns which spans are personal by their kind, shape and neighbouring words.
What the patterns find always stays; the classifier decides on the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import saved

KNOWN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*KNOWN_KINDS, "number", "name"]
EMAIL, IP, CARD, PHONE, NUMBER, NAME = range(6)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a row of digits: the whole row was part of the match before, or failed with it.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
CALL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CAPITAL = re.compile(r"(?<!\w)[A-Z][a-z]+(?!\w)")
SURNAMES = re.compile(r"(?: [A-Z][a-z]+(?!\w)){1,2}")
WORD = re.compile(r"[^\W\d_]+")

#: Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    Alexander Alice Ana Andrea Andreas Anna Antonio Barbara Ben Carlos Carmen Charles Christine Claire Daniel David
    Elena Elizabeth Emily Emma Eva Francisco Frank George Hans Helen Isabelle Jack James Jan Jane Javier Jean Jennifer
    John Jorge Jose Juan Julia Karl Katharina Laura Linda Lisa Louis Lucas Luis Manuel Marc Maria Marie Mark Martin Mary
    Matthias Michael Miguel Nathalie Nicolas Olivia Oliver Patricia Paul Pedro Peter Philippe Pierre Richard Robert
    Sabine Sarah Sofia Sophie Stefan Susan Sylvie Thomas Ursula William
""".split())
#: Words before personal data, and words before numbers that are none.
PERSONAL_WORDS = frozenset("""
    account address anruf appelez call card carte contact correo courriel dear doctor dr email fax frau handy herr ip
    karte kontakt llame madame mail mobile monsieur mr mrs ms name nombre nom number phone reach señor señora tarjeta
    tel telefon teléfono téléphone visa
""".split())
OTHER_WORDS = frozenset("article build id invoice isbn issue item line order page part price release section serial size sku total v ver version year".split())

LABELERS = 5
YES, NO = 1, 2  # votes; 0 is none
WEIGHTS = 2048
SAMPLE = 20_000  # spans that the classifier learns from
SURE = 0.9  # least probability of a span that no pattern vouches for


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, each found from its @ sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = at + 1
        at = text.find("@", end)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def candidates(text: str) -> list[tuple[int, int, int, bool]]:
    """Begin, kind, end, and whether a pattern vouches for it, of all spans that may be personal data."""
    found = [(a, EMAIL, b, True) for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        found.append((m.start(), IP, m.end(), all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.groups())))
    for m in DIGITS.finditer(text):
        digits = only_digits(m[0]) if m.end() - m.start() > 6 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), CARD, m.end(), True))
        elif 7 <= len(digits) <= 19:
            found.append((m.start(), NUMBER, m.end(), False))
    for m in CALL.finditer(text):
        if 10 <= len(only_digits(m[0])) <= 15:
            found.append((m.start(), PHONE, m.end(), True))
    end = 0
    for m in CAPITAL.finditer(text):
        if m[0] in GIVEN_NAMES and m.start() >= end and (rest := SURNAMES.match(text, m.end())):
            end = rest.end()
            found.append((m.start(), NAME, end, False))
    known = [(a, b) for a, _, b, sure in found if sure]
    # a failed address is a number, and what touches a known span adds nothing
    return sorted((a, kind if sure or kind == NAME else NUMBER, b, sure) for a, kind, b, sure in found
                  if sure or not any(a < d and c < b for c, d in known))


def votes(text: str, start: int, kind: int, end: int, sure: bool) -> list[int]:
    """What each labeler says of one span."""
    span, before = text[start:end], [w.lower() for w in WORD.findall(text[max(0, start - 40) : start])[-3:]]
    digits = only_digits(span) if kind != NAME else ""
    rules = YES if sure else 0 if kind == NAME else NO
    if kind == EMAIL:
        gazetteer = NO if re.match(r"(no-?reply|info|admin|support|example|test)@", span, re.IGNORECASE) else 0
    elif kind == IP:
        gazetteer = NO if re.match(r"(0|10|127|192\.168|169\.254)\.", span) else YES
    elif kind == NAME:
        gazetteer = YES
    else:  # payment cards begin with 3 to 6
        gazetteer = (YES if digits[0] in "3456" else NO) if len(digits) > 13 else 0
    context = YES if PERSONAL_WORDS.intersection(before) else NO if OTHER_WORDS.intersection(before) else 0
    if kind == NAME:
        shape = YES if start and text[start - 1] == " " and text[start - 2 : start - 1] not in ".!?" else 0
    elif kind == EMAIL:
        shape = YES if re.search(r"\.[A-Za-z]{2,}\Z", span) else NO
    else:
        shape = NO if len(set(digits)) < 4 else YES if kind != NUMBER or re.search(r"[0-9][ -][0-9]", span) else 0
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    touching = NO if any(c.isalnum() or c in "_=/\"'" for c in around) else YES
    return [rules, gazetteer, context, shape, touching]


def features(text: str, start: int, kind: int, end: int, sure: bool) -> list[int]:
    """Places in the classifier's weights for the span's kind, shape and neighbours."""
    span = text[start:end]
    before, after = WORD.findall(text[max(0, start - 30) : start])[-1:], WORD.findall(text[end : end + 30])[:1]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "0", span[:40]))
    seen = [f"{kind}", f"{kind} {sure}", f"{kind} {min(end - start, 40)}", f"{kind} {shape}", f"{kind} {text[max(0, start - 1) : start]} {text[end : end + 1]}",
            f"< {before}".lower(), f"> {after}".lower()]
    return [crc32(x.encode()) % WEIGHTS for x in seen]


def reliabilities(kinds: np.ndarray, ballots: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that spans of each kind with these votes are personal, by expectation-maximisation.

    ``ballots`` has a row of votes for each combination that occurs, and
    ``counts`` says how often.  Labelers vote independently given the truth.  To
    begin with, most votes decide; a few made-up votes for the truth keep labelers
    that are hardly used from being trusted or turned round.
    """
    p = ((ballots == YES).sum(axis=1) + 0.5) / ((ballots > 0).sum(axis=1) + 1)
    for _ in range(rounds):
        truth = np.stack([1 - p, p]) * counts
        chance = np.stack([np.bincount(kinds, t, len(KINDS)) + 1 for t in truth])[:, kinds]
        score = np.log(chance)
        for k in range(ballots.shape[1]):
            said = np.stack([np.bincount(ballots[:, k], t, 3) for t in truth]) + [[1, 2, 8], [1, 8, 2]]
            score += np.log(said / said.sum(axis=1, keepdims=True))[:, ballots[:, k]]
        p = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return p


def fitted(rows: np.ndarray, truth: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic classifier for ``rows`` of feature places, by Adam."""
    weights, mean, square = np.zeros(WEIGHTS), np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-weights[rows].sum(axis=1))) - truth) / len(rows)
        g = np.bincount(rows.ravel(), np.repeat(error, rows.shape[1]), WEIGHTS) + decay * weights
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def labelled_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: all candidates with their ``votes``, as digits of one number, and ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("stop", pa.int64()), ("sure", pa.bool_()),
                                   ("votes", pa.int32()), ("features", pa.list_(pa.int32()))]))
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                out.append([{"kind": k, "start": a, "stop": b, "sure": sure, "votes": sum(v * 3**i for i, v in enumerate(votes(text, a, k, b, sure))),
                             "features": features(text, a, k, b, sure)} for a, k, b, sure in candidates(text)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, spans array<struct<kind: int, start: long, stop: long, sure: boolean, votes: int, features: array<int>>>")


def classifier(spans: DataFrame, sample: int) -> np.ndarray:
    """Weights learnt from what the labelers say of ``spans``; at most about ``sample`` of them are examples."""
    ballots = spans.groupBy("kind", "votes").count().collect()  # at most 6 * 3^5 rows
    if not ballots:
        return np.zeros(WEIGHTS)
    kinds, codes, counts = np.array(ballots, np.int64).T
    p = reliabilities(kinds, codes[:, None] // 3 ** np.arange(LABELERS) % 3, counts)
    truth = dict(zip(zip(kinds, codes, strict=True), p, strict=True))
    place = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(1 << 30))
    rows = spans.where(place < min(1.0, sample / counts.sum()) * (1 << 30)).select("kind", "votes", "features").collect()
    if not rows:
        return np.zeros(WEIGHTS)
    return fitted(np.array([r["features"] for r in rows]), np.array([truth[r["kind"], r["votes"]] for r in rows]))


def personal_data(docs: DataFrame, sample: int = SAMPLE, sure: float = SURE) -> DataFrame:
    """Find personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns a row per row: ``doc_id`` and ``spans``, an array of ``kind``,
    ``start`` and ``stop`` in code points (end exclusive), by start, then kind.
    Kinds ``email``, ``ip``, ``card`` and ``phone`` come from patterns and may overlap;
    ``number`` and ``name`` are spans to which the classifier gives a probability
    of at least ``sure``, and which overlap no others of the first four kinds.

    A null or empty text has none.  Repeated rows get equal results, and other
    columns are ignored.  Without candidates nothing is learnt, and only
    patterns count.
    """
    found = saved(labelled_spans(docs), "spans")
    weights = classifier(found.select("doc_id", F.inline("spans")), sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        least = np.log(sure / (1 - sure))
        for batch in batches:
            kept = [[{"kind": KINDS[x["kind"]], "start": x["start"], "stop": x["stop"]} for x in spans
                     if x["sure"] or weights[x["features"]].sum() >= least] for spans in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, span)], ["doc_id", "spans"])

    return found.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, stop: long>>")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts per pattern, a digest of what patterns found, and all spans."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')"

    known = "filter(spans, x -> x.kind not in ('number', 'name'))"
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KNOWN_KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed(known)), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"))
