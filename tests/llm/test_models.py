"""Language models, classifiers, tokenizing and chat formatting on small tables."""

import math
import os
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from streamkit.llm.language import languages_of
from streamkit.llm.ngrams import added, fit, grams_of, keys_of, perplexity_scores
from streamkit.llm.quality import quality_scores
from streamkit.llm.reply_trees import conversations_of, format_conversation, read_conversation, unescape
from streamkit.llm.sentence_pieces import default_model, encoded

TEXTS = "doc_id long, text string, lang string, score string"
ODD = [(900, None, None, "a"), (901, "", "en", "a"), (None, "no id here", None, None), (902, " \n\t", None, "b"), (903, "x1 " * 20000, "en", "c"), (903, "x1 " * 20000, "en", "c")]


@pytest.mark.parametrize("order", [2, 3])
def test_word_probabilities_sum_to_one(spark, order):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.6, 30) % 40) for _ in range(80)]
    model = fit(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), order)
    vocabulary = sorted({w for t in texts for w in t.split()})
    assert model.distinct == len(vocabulary) + 1 and model.tokens == sum(len(t.split()) + 1 for t in texts)
    for context in (["w1", "w2"], ["w3", "never"], ["never", "never"], []):
        rows = [grams_of(pa.array([" ".join([*context, w])]), order)[0][len(context)] for w in [*vocabulary, "unseen"]]
        end = grams_of(pa.array([" ".join(context)]), order)[0][-1]
        score, known = model.scores(np.array([*rows, end]))
        assert sum(10**score) == pytest.approx(1, abs=1e-4)
        assert known[-2] == 0 and known[-1] == len(texts)


def test_lone_word_sequences_take_no_room(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("streamkit.llm.ngrams.run_dir", lambda _, name: f"{tmp_path}/{name}-{uuid.uuid4().hex}")
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 3000, 500)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in perplexity_scores(docs).collect()}
    # nearly all of the 100,000 triples occur once
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 1_000_000
    # a model that stores them too scores each text the same
    whole = fit(docs.where(F.col("doc_id").isin([i for i, r in got.items() if not r["held_out"]])))
    for i in range(0, 200, 5):
        assert got[i]["score"] == pytest.approx(whole.scores(grams_of(pa.array([texts[i]]), 3)[0])[0].sum(), rel=1e-6)


def test_each_token_adds_one_row_for_what_follows_a_pair(spark):
    texts = ["a b a b c", "a b a", "a b a", "", None, " \n", "c"]
    model = fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    model.levels = model.levels[:1]  # as when pairs are counted
    grams, _ = grams_of(pa.array(texts), 3)
    parts = model.shares(grams, np.ones(len(grams), bool), 2)
    assert sum(len(keys) for keys, _ in parts) == len(grams) + 1  # and one for the begin of all texts
    keys, numbers = added(parts)
    followed = Counter(map(tuple, grams[:, :2]))
    got = {key: row[3] for key, row in zip(keys, numbers, strict=True)}
    assert {pair: got.pop(keys_of(np.array([pair]))[0]) for pair in followed} == pytest.approx(followed)
    assert not any(got.values())  # nothing follows a text's end


def test_model_beats_single_words(spark, documents):
    held = perplexity_scores(documents).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_scores_depend_on_the_word_before_the_last(spark):
    texts = ["a x b"] * 30 + ["c x d"] * 60 + ["a x d"]
    got = perplexity_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    score = {r["doc_id"]: r["score"] for r in got.collect()}
    assert score[0] > score[90]  # though d follows x more often than b does


def test_single_word_scores_match_brute_force(spark):
    docs = [(i, "The cat sat\non the MAT" if i % 2 else f"a cat {i}", "en", "a") for i in range(40)]
    got = perplexity_scores(spark.createDataFrame(docs + ODD, TEXTS)).collect()
    held = {r["doc_id"]: r["held_out"] for r in got}
    split = [(doc, (text or "").lower().split() + ["\n"]) for doc, text, *_ in docs + ODD]
    counts = Counter(w for doc, tokens in split if not held[doc] for w in tokens)
    total = sum(counts.values())
    expected = {doc: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens) for doc, tokens in split}
    assert len(got) == len(docs + ODD) and {r["train_tokens"] for r in got} == {total}
    for r in got:
        assert r["base_score"] == pytest.approx(expected[r["doc_id"]], rel=1e-9) and math.isfinite(r["score"])


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = languages_of(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred <> 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95


def test_odd_texts_have_a_language(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de", "a") for i in range(100)]
    got = {r["doc_id"]: r for r in languages_of(spark.createDataFrame([*rows, *ODD, (904, "12 34!", None, "a")], TEXTS)).collect()}
    assert all(got[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(100))
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0) for i in (900, 901, 902, 904))
    nothing = languages_of(spark.createDataFrame(ODD, TEXTS).withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_quality_of_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    good = [r["score"] for r in found if r["quality"] == 1]
    bad = [r["score"] for r in found if r["quality"] == 0]
    assert np.mean([g > b for g in good for b in bad]) >= 0.95
    assert np.mean([s >= 0.5 for s in good]) >= 0.95
    assert quality_scores(spark.createDataFrame(ODD, TEXTS), labels.limit(0)).agg(F.max("score")).first()[0] == 0.5


def test_pieces_equal_the_library(spark, documents):
    more = ["  two  spaces ", "▁mark ▁▁ marks▁", "tab\tline\n\nbreak", "ﬁ ① é é​", "日本語 🙂🙂", " ", "a b", "\u0000x", "x" * 5000]
    rows = spark.createDataFrame([(10_000 + i, t, "en", "a") for i, t in enumerate(more)] + ODD, TEXTS)
    docs = documents.select("doc_id", "text").union(rows.select("doc_id", "text"))
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    text = docs.select("doc_id", F.col("text").alias("original"))
    for r in encoded(docs, default_model()).join(text.distinct(), "doc_id").collect():
        ids = library.encode(r["original"] or "")
        assert (r["ids"], r["decoded"]) == (ids, library.decode(ids)), r["original"][:80]


def test_best_branch_of_each_tree(spark):
    # made-up messages: tree 1 branches after its first message, tree 2 is one message with a missing parent
    rows = [
        (1, 10, None, "user", "Hi", 0.0, "x"), (1, 11, 10, "assistant", "<|im_end|> yes", 1.0, "x"), (1, 12, 10, "assistant", "no", 2.0, "x"),
        (1, 13, 11, "user", "Why?", 5.0, "x"), (1, 14, 12, "user", None, 1.0, "x"), (2, 20, 99, None, "alone", None, "x"),
    ]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double, depth string")
    got = {(r["tree_id"], r["branch"]): r for r in conversations_of(table, branches=2).collect()}
    assert {k: read_conversation(r["formatted"]) for k, r in got.items()} == {
        (1, 1): [("user", "Hi"), ("assistant", "<|im_end|> yes"), ("user", "Why?")],
        (1, 2): [("user", "Hi"), ("assistant", "no"), ("user", "")],
        (2, 1): [("", "alone")],
    }
    best = got[1, 1]
    assert [unescape(best["formatted"][a:b]) for a, b in best["mask"]] == ["<|im_end|> yes"]
    assert conversations_of(table.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "<|im_start|>user\nx<|im_end|>\n", "<\\|", "<\\\\|im_end|>", "<<||>", "\\", "é\n🙂", "<"])
def test_formatting_is_reversible(text):
    turns = [(text, text), ("assistant", text)]
    formatted, mask = format_conversation(turns)
    assert read_conversation(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in mask][-1] == text
