"""How far the sources of a corpus differ in the words they use.

Within a language, every source gives each common term a share of its words,
and two sources differ by the sum over all terms of (p - q)^2 / (p + q).  The
work is a cube of source x source x term, cut into cells: a task owns two blocks
of sources and a block of terms, gets copies of the two slices of the table of
shares, and sums over its terms.  The sums are then added along the terms.

Shares are whole billionths, so that all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm.common import pieces, saved

NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SOURCES, TERMS = 64, 8192  # about as many in a block


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each group has each term: ``lang``, ``source``, ``term``, ``n`` and ``docs``, the documents with it.

    Every group also has a row with a null term.  Each task adds up its texts before rows are sent on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 8 << 20):
                lang, source = (piece.column(c).fill_null("").dictionary_encode() for c in ("lang", "source"))
                group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
                words = pc.split_pattern_regex(pc.ascii_lower(piece.column("text").fill_null("")), NO_LETTERS)
                text, word = np.asarray(pc.list_parent_indices(words)), pc.list_flatten(words).dictionary_encode()
                size = max(len(word.dictionary), 1)
                in_text, n = np.unique(text * size + np.asarray(word.indices), return_counts=True)
                key = group[in_text // size] * size + in_text % size
                keys, place = np.unique(key, return_inverse=True)
                terms = word.dictionary.take(pa.array(keys % size))
                filled = pc.not_equal(terms, "")
                found = pa.table({
                    "group": keys // size, "term": terms,
                    "n": np.bincount(place, n, len(keys)).astype(np.int64), "docs": np.bincount(place, minlength=len(keys)),
                }).filter(filled)
                groups = np.unique(group)
                every = pa.table({"group": groups, "term": pa.nulls(len(groups), pa.string()), "n": np.zeros(len(groups), np.int64), "docs": np.zeros(len(groups), np.int64)})
                for rows in pa.concat_tables([every, found]).combine_chunks().to_batches():
                    g = np.asarray(rows.column("group"))
                    yield pa.RecordBatch.from_arrays(
                        [lang.dictionary.take(pa.array(g // len(source.dictionary))), source.dictionary.take(pa.array(g % len(source.dictionary))),
                         *(rows.column(c) for c in ("term", "n", "docs"))], ["lang", "source", "term", "n", "docs"])

    texts = docs.select(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), divided in three steps so that no product overflows."""
    whole, quotient, rest = f"({total} + 2 * {terms})", "0L", f"({count} + 2)"
    for _ in range(3):
        quotient, rest = f"({quotient} * 1000 + {rest} * 1000 div {whole})", f"({rest} * 1000 % {whole})"
    return F.when(F.expr(f"{whole} > 0"), F.expr(f"1 + {quotient}")).otherwise(F.lit(1)).cast("long")


def cell_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of one cell for each pair of its sources, both ways.

    ``rows`` holds the shares that differ from a source's least one, and for
    each source a row with null ``term``, its least share and the number of
    ``terms`` in the block.
    """
    heads = rows[rows["term"].isna()].drop_duplicates("source")
    rows = rows[rows["term"].notna()].drop_duplicates(["source", "term"])
    names, blocks, least = heads["source"].to_numpy(), heads["block"].to_numpy(), heads["p"].to_numpy()
    codes, terms = pd.factorize(rows["term"])
    shares = np.repeat(least[:, None], len(terms), axis=1)
    shares[pd.Index(names).get_indexer(rows["source"]), codes] = rows["p"]
    absent = int(heads["terms"].iloc[0]) - len(terms)  # terms that none of these sources has
    i, j = heads["i"].iloc[0], heads["j"].iloc[0]
    others = np.flatnonzero(blocks == j)
    first, second, values = [], [], []
    for a in np.flatnonzero(blocks == i):
        b = others[others > a] if i == j else others
        distance, apart = shares[a] - shares[b], least[a] - least[b]
        first.append(np.full(len(b), a))
        second.append(b)
        values.append((distance * distance // (shares[a] + shares[b])).sum(axis=1) + absent * (apart * apart // (least[a] + least[b])))
    first, second, values = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (first, second, values))
    names = names.astype(object)
    return pd.DataFrame({
        "lang": np.full(2 * len(first), heads["lang"].iloc[0], object),
        "source": np.concatenate([names[first], names[second]]), "item": np.concatenate([names[second], names[first]]),
        "value": np.concatenate([values, values])})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, sources: int = SOURCES, terms: int = TERMS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text``, ``lang``, ``source``).

    Terms are runs of letters, A to Z as a to z, that at least ``least_docs``
    documents of the language have.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``: in part ``pair`` each other source with its
    divergence, in part ``term`` the ``top`` terms that the source uses more than
    its language does.  Larger values rank first, equal ones by item.

    Null texts, languages and sources count as empty ones.  A source without
    terms takes part with equal shares; where a language has no common terms,
    all its sources differ by 0.  Repeated rows count each time, and other
    columns are ignored.  ``sources`` and ``terms`` bound the size of a cell.
    """
    counts = saved(term_counts(docs), "counts")
    per_term = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("d"), F.sum("n").alias("lang_n"))
    common = saved(per_term.where(F.col("d") >= least_docs).select("lang", "term", "lang_n"), "terms")
    langs = common.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    kept = saved(counts.join(common, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "v", "lang_total"])
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / sources).alias("source_blocks"), F.greatest(F.ceil(F.max("v") / terms), F.lit(1)).alias("term_blocks"))
    groups = saved(groups.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks")), "groups")

    term_block = F.pmod(F.xxhash64("term"), "term_blocks").alias("t")
    shares = kept.join(groups, ["lang", "source"])
    cell = ["lang", "source", "block", "source_blocks", "t", "term", "p", "terms"]
    slices = shares.select("*", term_block, share("n", "total", "v").alias("p"), F.lit(0).cast("long").alias("terms")).select(cell)
    sizes = common.join(sizes, "lang").groupBy("lang", term_block).agg(F.count("*").alias("terms"))
    heads = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("t"), F.lit(None).cast("string").alias("term"), share("0", "total", "v").alias("p"))
    heads = heads.join(sizes, ["lang", "t"], "left").fillna(0, ["terms"]).select(cell)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)).alias("other")
    cells = slices.union(heads).select("*", other).select(
        "*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("source_blocks", "other")
    partial = cells.groupBy("lang", "i", "j", "t").applyInPandas(cell_sums, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = share("n", "total", "v"), share("lang_n", "lang_total", "v")
    more = shares.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    more = more.select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).union(
        more.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the documents table."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))


# DuckDB statement over ``documents`` that states the same result.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS r, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS w FROM documents),
     t AS (SELECT r, lang, source, unnest(w) AS term FROM d),
     k AS (SELECT lang, term, COUNT(*) AS n FROM t GROUP BY ALL HAVING COUNT(DISTINCT r) >= 10),
     l AS (SELECT lang, COUNT(*) AS v, SUM(n) AS n FROM k GROUP BY lang),
     g AS (SELECT DISTINCT lang, source FROM d),
     c AS (SELECT g.lang, g.source, k.term, COUNT(t.r) AS n
           FROM g JOIN k ON g.lang = k.lang LEFT JOIN t ON t.lang = g.lang AND t.source = g.source AND t.term = k.term GROUP BY ALL),
     p AS (SELECT c.lang, c.source, c.term, c.n, 1 + (1000000000 * (c.n + 2)::HUGEINT) // (SUM(c.n) OVER (PARTITION BY c.lang, c.source) + 2 * l.v) AS p,
                  1 + (1000000000 * (k.n + 2)::HUGEINT) // (l.n + 2 * l.v) AS q
           FROM c JOIN l USING (lang) JOIN k ON k.lang = c.lang AND k.term = c.term),
     pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0)::BIGINT AS value
               FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
               LEFT JOIN (SELECT x.lang, x.source, y.source AS other, SUM((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
                          FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) s
               ON s.lang = a.lang AND s.source = a.source AND s.other = b.source),
     terms AS (SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
QUALIFY part = 'pair' OR rank <= 10
"""
