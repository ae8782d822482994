"""Line runs that repeat across a corpus, found with a suffix array over line ids.

Each document is a sequence of line ids.  Prefix doubling sorts the suffixes of
all documents together: their order by the first 2h lines follows from their
order by the first h lines, taken at two places h apart.  Suffixes that share a
run are neighbours in this order; such a neighbourhood is an interval of the
array whose longest common prefix covers the run.

Only runs with at least ``least_words`` words matter.  For every place the
shortest such run that begins there, and the shortest one that ends there, is
looked up; together they cover every longer repeated run, so ranks are needed
up to the length of the shortest runs only.  In each interval the first copy
stays and the later ones are deleted.

All steps are DataFrame operations.  Lines that occur once end a run, and only
the others are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm.common import free_name, saved

DOC = ["doc", "hash"]
BITS = 32  # bits in the bitmap for each document with deletions; about one other document in 32 is marked too


def lines_of(text: Column) -> Column:
    """The lines of a text; blank lines stay with the line before them."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def repeated(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once: ``doc``, ``hash`` (of the text), ``place``, ``line`` (an id), ``words``."""
    lines = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("hash"), F.posexplode(lines_of(F.col("text"))).alias("place", "text"))
    bare = F.rtrim("text", F.lit(" \t\r\n"))
    lines = saved(lines.select(*DOC, "place", F.xxhash64(bare).alias("line"), F.size(F.array_remove(F.split(bare, " "), "")).alias("words")), "lines")
    often = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    return lines.join(often, "line").distinct()


def short_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """The shortest runs of neighbouring ``lines`` with ``least_words`` words or more, from and up to each place.

    Returns ``doc``, ``hash``, ``place`` (of the first line) and ``length`` in lines.
    """
    order = Window.partitionBy(*DOC).orderBy("place")
    entry = F.struct("place", "words")

    def length(near: Column, step: int) -> Column:
        # adds up words while the places stay next to each other and the sum is short of least_words
        state = F.aggregate(near, F.struct(F.lit(0).alias("n"), F.lit(0).alias("sum")), lambda s, x: F.when(
            (s["sum"] < least_words) & (x["place"] == F.col("place") + s["n"] * step),
            F.struct((s["n"] + 1).alias("n"), (s["sum"] + x["words"]).alias("sum"))).otherwise(s))
        return F.when(state["sum"] >= least_words, state["n"])

    near = lines.withColumns({
        "after": F.collect_list(entry).over(order.rowsBetween(0, least_words)),
        "before": F.reverse(F.collect_list(entry).over(order.rowsBetween(-least_words, 0))),
    }).select(*DOC, "place", length(F.col("after"), 1).alias("ahead"), length(F.col("before"), -1).alias("back"))
    ahead = near.where("ahead is not null").select(*DOC, "place", F.col("ahead").alias("length"))
    back = near.where("back is not null").select(*DOC, (F.col("place") - F.col("back") + 1).alias("place"), F.col("back").alias("length"))
    return ahead.union(back).distinct()


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Each place with ``ranks``: its suffix's rank by its first 1, 2, 4, ... lines, up to ``longest`` lines.

    A rank is null where the lines run out or no other suffix shares them.
    """
    ranked = lines.select(*DOC, "place", F.array("line").alias("ranks"), F.col("line").alias("rank"))
    order = Window.partitionBy(*DOC).orderBy("place")
    h = 1
    while 2 * h <= longest:
        # the line h places on is at most h rows on, as lines that occur once are left out
        ahead = F.filter(F.collect_list(F.struct("place", "rank")).over(order.rowsBetween(1, h)), lambda x: x["place"] == F.col("place") + h)
        pairs = saved(ranked.select(*DOC, "place", "ranks", "rank", F.get(ahead, F.lit(0))["rank"].alias("next")), "pairs")
        shared = pairs.where("rank is not null and next is not null").groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1")
        sorted_ = saved(shared.orderBy("rank", "next").select("rank", "next", F.monotonically_increasing_id().alias("new")), "ranks")
        ranked = pairs.join(sorted_, ["rank", "next"], "left").select(
            *DOC, "place", F.concat("ranks", F.array("new")).alias("ranks"), F.col("new").alias("rank"))
        h *= 2
    return ranked


def later_copies(docs: DataFrame, least_words: int) -> DataFrame:
    """Places of lines in later copies of repeated runs: ``doc``, ``hash``, ``places`` (an array)."""
    lines = saved(repeated(docs), "repeated")
    runs = saved(short_runs(lines, least_words), "runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks = saved(suffix_ranks(lines, longest), "suffixes")
    level = F.floor(F.log2("length")).cast("int")
    # a run of any length is named by the ranks of two overlapping stretches of a power of two
    runs = runs.withColumn("level", level).withColumn("second", F.col("place") + F.col("length") - F.pow(F.lit(2), "level").cast("int"))
    first = ranks.select(*DOC, "place", F.col("ranks").alias("r1"))
    second = ranks.select(*DOC, F.col("place").alias("second"), F.col("ranks").alias("r2"))
    interval = ["length", "a", "b"]
    named = saved(runs.join(first, [*DOC, "place"]).join(second, [*DOC, "second"]).select(
        *DOC, "place", "length", F.get("r1", "level").alias("a"), F.get("r2", "level").alias("b")).where("a is not null and b is not null"), "intervals")
    at = F.struct("doc", "hash", "place")
    kept = named.groupBy(interval).agg(F.min(at).alias("kept"), F.count("*").alias("n")).where("n > 1")
    later = named.join(kept, interval).where(~at.eqNullSafe(F.col("kept")))
    # a copy may begin inside the kept one, where lines repeat at once; the lines that they share stay
    same = F.col("kept.doc").eqNullSafe(F.col("doc")) & F.col("kept.hash").eqNullSafe(F.col("hash"))
    begin = F.greatest("place", F.when(same, F.col("kept.place") + F.col("length")))
    covered = later.select(*DOC, F.explode(F.sequence(begin, F.col("place") + F.col("length") - 1)).alias("place"))
    return covered.groupBy(DOC).agg(F.collect_set("place").alias("places"))


def split_by_deletions(docs: DataFrame, copies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may be in ``copies``, and the others, without shuffling either.

    A bitmap, sent to every task, has one bit set for each document in
    ``copies``.  It is cut into rows of 4 KB.
    """
    slots = BITS * max(copies.count(), 1)

    def slot(doc: str, text_hash: Column) -> Column:
        return F.pmod(F.xxhash64(doc, text_hash), F.lit(slots))

    set_ = slot("doc", F.col("hash"))
    bitmap = copies.groupBy(F.bitmap_bucket_number(set_).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(set_)).alias("_bits"))
    own = slot("doc_id", F.xxhash64("text"))
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    checked = docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(own) == F.col("_bucket"), "left")
    return checked.where(marked).select(docs.columns), checked.where(~marked).select(docs.columns)


def without_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Delete later copies of line runs that occur more than once in ``docs`` (``doc_id``, ``text``).

    A run is one or more neighbouring lines with at least ``least_words`` words
    in all, alike but for white space at line ends.  Its first copy, by doc_id
    and place, stays, also the lines that a later copy shares with it.  Returns every row with all its columns, ``text`` without
    the deleted lines, and ``lines_deleted`` (with underscores in front if
    ``docs`` has such a column).

    A null or empty text stays as it is.  A text that is a copy throughout
    becomes empty.  Rows that repeat both doc_id and text are one document and
    get the same result; a null doc_id comes first in the order.
    """
    count = free_name(docs, "lines_deleted")
    copies = saved(later_copies(docs.select("doc_id", F.col("text").cast("string")), least_words), "copies")
    # texts are long: only those that may have deletions are shuffled to meet them
    some, others = split_by_deletions(docs, copies)
    copies = copies.select(F.col("doc").alias("_copy_doc"), F.col("hash").alias("_copy_hash"), F.col("places").alias("_copy_places"))
    joined = some.join(copies, F.col("doc_id").eqNullSafe(F.col("_copy_doc")) & (F.xxhash64("text") == F.col("_copy_hash")), "left")
    places = F.col("_copy_places")
    left = F.array_join(F.filter(lines_of(F.col("text")), lambda line, i: ~F.array_contains(places, i)), "\n")
    text = F.when(places.isNull(), F.col("text")).otherwise(left).alias("text")
    shortened = joined.select(*[text if c == "text" else c for c in docs.columns], F.greatest(F.size(places), F.lit(0)).alias(count))
    return others.withColumn(count, F.lit(0)).union(shortened)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of line runs of 50 words or more."""
    return without_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "text", "lines_deleted")
