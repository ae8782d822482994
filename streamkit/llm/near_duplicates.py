"""Near-duplicate documents by bands of MinHash signatures.

Every text becomes the set of its word shingles, and every distinct set gets a
MinHash signature.  The signature is cut into bands of a few coordinates, and sets
that have a band in common meet.  Unrelated sets hardly ever do, however many
there are.  Sets that meet and share at least ``least_matches`` coordinates are candidates.
Candidates are confirmed on the full shingle sets.

Groups of copies never produce all their pairs.  Copies of one set are one
node.  In a few rounds each set is compared with the most central set that it
meets outside its own bundle, which joins bundles of likely relatives.  Only
sets that this did not link are compared further: pair by pair in small bundles,
block by block in large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import pieces, saved
from streamkit.llm.components import connected_components
from streamkit.llm.wordhash import hashed_words, mix, shingles

COORDINATES = 96
LARGE = 64  # sets in a bundle that is compared in blocks instead of pairs
MEMBERS, VISITORS = 256, 1024  # sets in a block
RELATED = 30  # equal coordinates of sets that share a bundle
MISSED = 5e-6  # share of the pairs just similar enough that may have no band in common
LEAST_MATCHES = 56  # of 96; a pair at similarity 0.8 has fewer about once in 1,000,000 times


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = hashed_words(texts)
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(shingles(words[start:stop], size))


def set_id(hashes: np.ndarray) -> int | None:
    """A 64-bit id of a shingle set; None for the empty set."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True) if len(hashes) else None


def signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash values of a set under ``coordinates`` hash functions."""
    factors = mix(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), 4096):
        block = hashes[start : start + 4096, None] * factors
        least = np.minimum(least, (block >> np.uint64(32)).min(axis=0).astype(np.uint32))
    return least.view(np.int32)


def sketches(docs: DataFrame, shingle_words: int, coordinates: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``signature`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sizes, ids, signatures = [], [], []
                for hashes in shingle_sets(piece.column("text"), shingle_words):
                    sizes.append(len(hashes))
                    ids.append(set_id(hashes))
                    signatures.append(signature(hashes, coordinates) if len(hashes) else None)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     pa.array(signatures, pa.list_(pa.int32()))],
                    ["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, signature array<int>")


def band_width(coordinates: int, percent: int) -> int:
    """The most coordinates a band may have so that sets ``percent`` % alike share one of all bands, but for ``MISSED`` of them."""
    fits = [w for w in range(1, coordinates + 1) if (1 - (percent / 100) ** w) ** (coordinates // w) <= MISSED]
    return max(fits, default=1)


def shared_bands(sets: DataFrame, coordinates: int, percent: int) -> DataFrame:
    """Each set under those of its bands that another set has too.

    Returns ``band`` (a hash of its place and values), ``set_id`` and ``weight``, the number of
    sets that the set meets over all its bands.
    """
    width = band_width(coordinates, percent)
    bands = F.array(*[F.xxhash64(F.lit(i), *[F.col("signature")[i + j] for j in range(width)]) for i in range(0, coordinates - width + 1, width)])
    posted = sets.select("set_id", F.explode(bands).alias("band"))
    shared = posted.join(posted.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    weights = shared.groupBy("set_id").agg(F.sum("n").alias("weight"))
    return shared.select("band", "set_id").join(weights, "set_id").select("band", "set_id", "weight")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full shingle sets have at least ``percent`` % of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("x"))
    y = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle hashes of the sets in ``wanted`` (``doc_id``, ``set_id``: one document that has each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = list(shingle_sets(piece.column("text"), shingle_words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_id, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                    ["set_id", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = wanted.select(F.col("doc_id").alias("chosen")).distinct()
    chosen = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    return chosen.mapInArrow(run, "set_id long, hashes binary").join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def central_pairs(postings: DataFrame) -> DataFrame:
    """Each set with the most central set of another bundle among those it meets (``a``, ``b``, and their bundles ``x``, ``y``)."""
    central = F.struct("weight", "set_id", "bundle")
    first = postings.groupBy("band").agg(F.max(central).alias("first"))
    posted = postings.join(first, "band")
    # the first head's own bundle takes the most central set of the others
    second = posted.where(F.col("bundle") != F.col("first.bundle")).groupBy("band").agg(F.max(central).alias("second"))
    met = posted.join(second, "band").withColumn("head", F.when(F.col("bundle") == F.col("first.bundle"), F.col("second")).otherwise(F.col("first")))
    return met.groupBy(F.col("set_id").alias("a"), F.col("bundle").alias("x")).agg(F.max("head").alias("head")).select(
        "a", F.col("head.set_id").alias("b"), "x", F.col("head.bundle").alias("y"))


def moved(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with each ``bundle`` replaced by the component that it is in."""
    found = components.select(F.col("node").alias("bundle"), "component")
    return rows.join(found, "bundle", "left").withColumn("bundle", F.coalesce("component", "bundle")).select(rows.columns)


def bundled(postings: DataFrame, sets: DataFrame, least_matches: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Gather sets that are likely relatives.

    Returns each set's ``bundle``, the pairs ``a``, ``b`` that joined them, and the
    postings in which different bundles may still meet.

    Every round compares each set with one set of another bundle; ``RELATED``
    equal coordinates join the bundles.  So a group of copies grows together in
    a few rounds, whose work is linear in its size.  The rounds end when they join
    little more; what is left over is compared exactly afterwards.  Only pairs
    with ``least_matches`` equal coordinates are returned.
    """
    bundles, pairs = sets.select("set_id", F.col("set_id").alias("bundle")), None
    postings = postings.withColumn("bundle", F.col("set_id"))
    while True:
        near = saved(enough_matches(central_pairs(postings), sets, min(RELATED, least_matches)), "central")
        n = near.count()
        first = n if pairs is None else first
        alike = near.where(F.col("matches") >= least_matches).select("a", "b")
        pairs = alike if pairs is None else pairs.union(alike)
        if n:
            joined = connected_components(near.select(F.col("x").alias("a"), F.col("y").alias("b")))
            bundles = saved(moved(bundles, joined), "bundles")
        if 10 * n <= first:
            return bundles, pairs, postings.drop("bundle")
        # bands within one bundle have nothing left to join
        postings = moved(postings, joined)
        mixed = postings.groupBy("band").agg(F.min("bundle").alias("low"), F.max("bundle").alias("high")).where("low < high")
        postings = saved(postings.join(mixed, "band", "left_semi"), "postings")


def places(bundles: DataFrame, groups: DataFrame) -> DataFrame:
    """Each set with its ``bundle`` (and the bundle's size ``n``), its ``grp``, and whether that is the bundle's ``main`` group."""
    found = groups.select(F.col("node").alias("set_id"), F.col("component").alias("grp"))
    placed = bundles.join(found, "set_id", "left").select("set_id", "bundle", F.coalesce("grp", "set_id").alias("grp"))
    sizes = placed.groupBy("bundle", "grp").agg(F.count("*").alias("size")).groupBy("bundle").agg(
        F.sum("size").alias("n"), F.max(F.struct("size", "grp")).alias("largest"))
    return placed.join(sizes, "bundle").select("set_id", "bundle", "grp", "n", (F.col("grp") == F.col("largest.grp")).alias("main"))


def visits(postings: DataFrame, bundles: DataFrame) -> DataFrame:
    """Where sets of different bundles meet: set ``a`` and the ``bundle``, the larger of the two, with its size ``n``.

    The sets under each band are first reduced to the bundles in them, so a band costs no
    more than its number of sets times the number of other bundles in it.
    """
    sizes = bundles.groupBy("bundle").agg(F.count("*").alias("n"))
    posted = postings.select("band", "set_id").join(bundles, "set_id")
    mixed = posted.groupBy("band").agg(F.min("bundle").alias("low"), F.max("bundle").alias("high")).where("low < high").select("band")
    posted = posted.join(mixed, "band").join(sizes, "bundle")
    present = posted.select("band", "bundle", "n").distinct()
    own = posted.select("band", F.col("set_id").alias("a"), F.col("bundle").alias("own"), F.col("n").alias("own_n"))
    met = own.join(present, "band").where("own_n < n or (own_n = n and own < bundle)")
    return met.select("a", "bundle", "n").distinct()


def links_into_large(visits: DataFrame, placed: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links of sets into large bundles, found block by block without making pairs.

    Sets that meet a large bundle from outside, and those in it but not in its
    main group, visit it.  Members and visitors are cut into blocks; a task
    compares one block of visitors with one block of members on their full
    sets, and returns for each visitor one link to each group it is linked with.
    """
    large = F.col("n") >= LARGE
    visits = visits.where(large).union(placed.where(large & ~F.col("main")).select("set_id", "bundle", "n")).distinct()
    blocks = visits.groupBy("bundle", "n").agg(F.count("*").alias("visitors")).select(
        "bundle", F.ceil(F.col("n") / MEMBERS).alias("m"), F.ceil(F.col("visitors") / VISITORS).alias("v"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def part(set_: str, n: str) -> Column:
        return F.pmod(F.xxhash64(set_), F.col(n))

    visitors = visits.select("a", "bundle").join(blocks, "bundle").select(
        "bundle", every("m").alias("i"), part("a", "v").alias("j"), F.col("a").alias("set_id"), F.lit(0).cast("long").alias("grp"), F.lit(True).alias("visiting"))
    members = placed.select("bundle", "set_id", "grp").join(blocks, "bundle").select(
        "bundle", part("set_id", "m").alias("i"), every("v").alias("j"), "set_id", "grp", F.lit(False).alias("visiting"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        visiting = rows["visiting"]
        inside, found = rows[~visiting], []
        ids, groups = inside["set_id"].to_numpy(), inside["grp"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in inside["hashes"]]
        if sets:
            sizes = np.array([len(x) for x in sets])
            hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], owners[order]
            for visitor, own in rows.loc[visiting, ["set_id", "hashes"]].itertuples(index=False):
                own = np.frombuffer(own, np.uint64)
                low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
                n = high - low
                at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
                both = np.bincount(owners[at], minlength=len(sets))
                near = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (ids != visitor))
                found += [(visitor, ids[near[k]]) for k in np.unique(groups[near], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"])

    return visitors.union(members).join(full, "set_id").groupBy("bundle", "i", "j").applyInPandas(compare, "a long, b long")


def equal_coordinates(one: Column, other: Column) -> Column:
    """In how many coordinates two signatures agree."""
    return F.size(F.filter(F.zip_with(one, other, lambda i, j: i == j), lambda hit: hit))


def matches_in_small(visitors: DataFrame, members: DataFrame, sets: DataFrame, least_matches: int) -> DataFrame:
    """Pairs ``a``, ``b`` of visitors (``a``, ``bundle``, ``grp``) and ``members`` of other groups with enough equal coordinates.

    Each bundle, of fewer than ``LARGE`` sets, comes to its visitors as one row, so
    only pairs that match are ever made.
    """
    signatures = sets.select("set_id", "signature")
    present = members.join(visitors.select("bundle").distinct(), "bundle", "left_semi").join(signatures, "set_id")
    gathered = present.groupBy("bundle").agg(F.collect_list(F.struct("set_id", "grp", "signature")).alias("members"))
    visiting = visitors.join(signatures.withColumnRenamed("set_id", "a"), "a").join(gathered, "bundle")
    alike = F.filter("members", lambda m: (m["grp"] != F.col("grp")) & (equal_coordinates(m["signature"], F.col("signature")) >= least_matches))
    return visiting.select("a", F.explode(F.transform(alike, lambda m: m["set_id"])).alias("b"))


def enough_matches(pairs: DataFrame, sets: DataFrame, least_matches: int) -> DataFrame:
    """Those ``pairs`` whose signatures agree in ``least_matches`` coordinates or more, and in how many: ``matches``."""
    x = sets.select(F.col("set_id").alias("a"), F.col("signature").alias("one"))
    y = sets.select(F.col("set_id").alias("b"), F.col("signature").alias("other"))
    return pairs.join(x, "a").join(y, "b").withColumn("matches", equal_coordinates(F.col("one"), F.col("other"))).where(F.col("matches") >= least_matches).select(*pairs.columns, "matches")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    coordinates: int = COORDINATES,
    least_matches: int = LEAST_MATCHES,
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are alike.

    Two texts are linked when their sets of ``shingle_words``-word shingles
    share at least ``percent`` % of their union; a text with fewer words is one
    shingle.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id it is linked with, directly or over
    others, itself included) and ``kept`` (whether that is its own doc_id).

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat a doc_id with the same text get the same result; with
    different texts each is placed by its own text.  Other columns are ignored.
    """
    rows = saved(sketches(docs, shingle_words, coordinates), "sketches")
    sets = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    postings = saved(shared_bands(sets, coordinates, percent), "postings")
    met = postings.select("set_id").distinct()
    sets = saved(sets.join(met, "set_id"), "signatures")
    bundles, central, postings = bundled(postings, sets, least_matches)
    across = saved(visits(postings, bundles), "visits")
    small = across.where(F.col("n") < LARGE).select("a", "bundle", F.col("a").alias("grp"))
    pairs = saved(matches_in_small(small, bundles.withColumn("grp", F.col("set_id")), sets, least_matches), "pairs")
    # only sets that may have a link are needed in full
    sizes = bundles.groupBy("bundle").agg(F.count("*").alias("n"))
    shared = bundles.join(sizes.where("n > 1"), "bundle").select("set_id")
    near = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(shared).union(across.where(F.col("n") >= LARGE).select("a")).distinct()
    full = saved(full_sets(docs, sets.select("doc_id", "set_id").join(near, "set_id"), shingle_words), "sets")
    links = saved(confirmed(central.union(pairs), full, percent), "links")
    placed = saved(places(bundles, connected_components(links)), "places")
    left = placed.where((F.col("n") < LARGE) & ~F.col("main")).select(F.col("set_id").alias("a"), "bundle", "grp")
    inside = saved(matches_in_small(left, placed, sets, least_matches), "pairs")
    links = links.union(confirmed(inside, full, percent)).union(links_into_large(across, placed, full, percent))
    groups = saved(connected_components(links), "groups")
    placed = rows.join(groups, rows["set_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("g"))
    first = placed.where("g is not null").groupBy("g").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "g", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
