"""Benchmark passages in documents, by a prefix-filtered set join.

Every window of an item is a set of word pairs (shingles).  A document can only
hold a window if it holds all of the window's shingles, so each window is looked
up by its prefix alone: the one shingle that is rarest over all documents.  The
place of that shingle in the window and in the document gives the only possible
start (positional bound), which must leave room for the whole window (length
bound).  Windows that pass are verified shingle by shingle at their exact places.

All steps are DataFrame operations.  Only shingles of the items are kept of the
documents' text.  The table of item shingles is written first, so that Spark
broadcasts it if its true size allows and joins with a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def end_mark() -> Column:
    """The entry after a text's last word."""
    return F.xxhash64(F.lit("end"), F.lit("of"), F.lit("text"))


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, digits and characters beyond ASCII; null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + NOT_WORD, LOWER + " " * len(NOT_WORD))
    return F.array_remove(F.split(plain, " "), "")


def shingles(words: Column, size: int) -> Column:
    """An entry per word: the hash of the ``size`` (1 or 2) words that begin there; an end mark follows.

    The last word begins no pair, so its entry is not a pair's hash.
    """
    def of(w: Column) -> Column:
        hashes = F.transform(w, lambda a: F.xxhash64(a)) if size == 1 else F.zip_with(
            w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b))
        return F.concat(hashes, F.array(end_mark()))

    return F.transform(F.array(words), of)[0]  # through an array, so that the words are split once


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each window of each item: ``item_id``, ``window_id``, its words, and how many words its shingles have."""
    split = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    return (
        split.select("item_id", "words", start.alias("start"))
        .select("item_id", F.slice("words", F.col("start"), window).alias("words"))
        .withColumn("length", F.size("words"))
        .groupBy("words", "length").agg(F.collect_set("item_id").alias("items"))
        .withColumn("window_id", F.xxhash64("words"))
        .withColumn("size", F.least("length", F.lit(2)))
    )


def postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where the ``wanted`` shingles are in ``docs`` (``position`` from 0), and per document its end mark.

    Documents are named by ``doc`` and ``hash``, hashes of id and text.
    """
    named = docs.select("doc_id", F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("hash"), words_of(F.col("text")).alias("words"))
    sizes = [row["size"] for row in wanted.select("size").distinct().collect()]  # 0 for the end mark
    found = None
    for size in {2} | set(sizes) - {0}:
        looked_up = wanted.where(F.col("size").isin(size, 0) if size == 2 else F.col("size") == size)
        each = named.select("doc_id", "doc", "hash", F.posexplode(shingles(F.col("words"), size)).alias("position", "shingle"))
        each = each.join(looked_up, "shingle")
        found = each if found is None else found.unionByName(each)
    return found


def contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Find windows of ``window`` consecutive item words in documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  An item with fewer words, but not
    none, is one window.  Returns a row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` and ``items`` (the items with occurring windows, sorted as
    text), ``contaminated`` (``n_hit`` > 0).

    Null, empty and wordless texts have no words and no hits.  Rows that repeat
    a doc_id are told apart by their text; equal rows get equal results.  Items
    with a null id count as one item named by the empty text.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string"))
    windows = saved(item_windows(items, window), "windows")
    inside = F.when(F.col("size") == 1, shingles(F.col("words"), 1)).otherwise(shingles(F.col("words"), 2))
    parts = windows.select("window_id", "length", "size", F.posexplode(inside).alias("offset", "shingle"))
    parts = saved(parts.where(F.col("offset") <= F.col("length") - F.col("size")), "item-shingles")
    end = items.sparkSession.range(1).select(end_mark().alias("shingle"), F.lit(0).alias("size"))
    wanted = saved(parts.select("shingle", "size").distinct().union(end), "wanted")
    found = saved(postings(docs.select("doc_id", F.col("text").cast("string")), wanted), "found")
    hits = saved(occurrences(found.where("size > 0"), parts), "occurrences")
    covered = hits.select("doc", "hash", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("position"))
    n_hit = covered.distinct().groupBy("doc", "hash").agg(F.count("*").alias("n_hit"))
    named = hits.select("doc", "hash", "window_id").distinct().join(windows.select("window_id", F.explode("items").alias("item")), "window_id")
    named = named.groupBy("doc", "hash").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return found.where("size = 0").join(n_hit.join(named, ["doc", "hash"]), ["doc", "hash"], "left").select(
        "doc_id", F.col("position").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def occurrences(found: DataFrame, parts: DataFrame) -> DataFrame:
    """Where whole windows occur: ``doc``, ``hash``, ``start``, ``window_id``, ``length``.

    ``found`` has the documents' item shingles, ``parts`` those of each window.
    """
    counts = found.groupBy("shingle", "size").agg(F.count("*").alias("n"))
    # a window with a shingle that no document has cannot occur, so the inner join drops nothing
    ranked = parts.join(counts, ["shingle", "size"], "left").groupBy("window_id", "length", "size").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"), F.count("*").alias("shingles"))
    prefix = ranked.where("rarest.n > 0").select(
        "window_id", "length", "size", "shingles", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset"))
    candidates = (
        found.join(prefix, ["shingle", "size"])
        .select("doc", "hash", (F.col("position") - F.col("offset")).alias("start"), "window_id", "length", "shingles")
        .where("start >= 0").distinct()
    )
    places = saved(candidates.join(parts.select("window_id", "offset", "shingle", "size"), "window_id").select(
        "doc", "hash", "start", "window_id", "length", "shingles", (F.col("start") + F.col("offset")).alias("position"), "shingle", "size"), "places")
    return (
        found.join(places, ["doc", "hash", "position", "shingle", "size"])
        .groupBy("doc", "hash", "start", "window_id", "length", "shingles").agg(F.count_distinct("position").alias("same"))
        .where("same = shingles").select("doc", "hash", "start", "window_id", "length")
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in all documents, with a digest of the items found in each."""
    found = contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
