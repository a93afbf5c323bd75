"""Fitted corpus operators on held-out rows, and rules for addresses."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from rigledger.llm import quality, urls


def test_quality_model_tells_junk_from_prose_it_has_not_seen(spark):
    rng = random.Random(1)
    prose = ["the", "river", "runs", "quietly", "past", "old", "houses", "and", "fields", "of", "barley"]
    rows, labels = [], []
    for i in range(600):
        text = " ".join(rng.choice(prose) for _ in range(rng.randint(20, 80))) + "."
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! ")))
        labels.append((i, int(i % 3 > 0)))
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.fit_quality_model(docs, known.where("doc_id < 300"))
    scored = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).select("row.doc_id", "score").collect()}
    assert sum((scored[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)) >= 295
    assert scored[600] == scored[601] and 0 <= scored[600] <= 1
    constant = quality.fit_quality_model(docs, known.where("false"))
    assert not constant.weights and constant.intercept == 0


def test_quality_on_stored_labels(spark, sf_small):
    docs, labels = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 1
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.where(held_out), model).select("row.doc_id", "score").join(labels, "doc_id")
    right, n = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95


def test_longest_rule_wins_and_words_decide_the_rest(spark):
    pages = [
        (1, "http://Shop.Example.NET/en/1", "example.net/en/", "allow"),
        (2, "http://example.net/de/1", "net/", "block"),
        (3, "https://a.example.com/de/x?y", "example.com/de/", "block"),
        (4, "https://b.org/fr/", "org/fr/", "allow"),
        (5, "https://notexample.com/de/x", None, "allow"),
        (6, "http://x.net", None, "allow"),
        (7, None, None, "allow"),
        (8, "no address", None, "allow"),
        (9, "http://cheappills.example.com/en/1", None, "block"),
        (10, "http://gardenweb.example.com/en/1", None, "allow"),
    ]
    filler = [(i, f"http://{w}.example.com/en/{i}") for i, w in enumerate(["garden", "river", "cheap-pills", "house"] * 10, 100)]
    df = spark.createDataFrame([p[:2] for p in pages] + filler, "page_id long, url string")
    got = {r["page_id"]: r for r in urls.judge_urls(df).collect()}
    assert [(i, got[i]["rule"], got[i]["verdict"]) for i, *_ in pages] == [(i, rule, verdict) for i, _, rule, verdict in pages]
    assert (got[1]["host"], got[1]["path"]) == ("shop.example.net", "/en/1")
    assert (got[8]["host"], got[8]["path"]) == ("", "")


def test_rare_words_count_in_large_tables(spark):
    word = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "abcdefghij")
    many = spark.range(110_000).select("id", F.concat(F.lit("http://"), word, F.lit("."), word, F.lit("."), word, F.lit(".com/")))
    few = ["casino.zzzzzz", "zzzzzz", "garden.yyyyyy", "yyyyyy"]
    pages = many.union(spark.createDataFrame([(-i, f"http://{name}.com/") for i, name in enumerate(few, 1)], "id long, url string"))
    judged = urls.judge_urls(pages.toDF("page_id", "url")).where("page_id < 0")
    score = {r["page_id"]: r["score"] for r in judged.collect()}
    assert score[-2] > score[-4]


def test_joined_names_split_into_known_words():
    counts = {"cheap": 50, "pills": 40, "che": 5, "garden": 30}
    assert urls.segment("cheappills", counts, 125) == ["cheap", "pills"]
    assert urls.segment("", counts, 125) == []


def test_labelled_pages_teach_the_url_model(spark):
    # Made-up hosts: joined words, of which some are typical of unwanted pages.  No word is on the library's own list.
    rng = random.Random(5)
    good, bad, both = ["garden", "river", "museum", "school"], ["lottery", "jackpot", "replica", "crack"], ["club", "page", "north", "group"]
    pages, labels = [], []
    for i in range(1_200):
        unwanted = int(rng.random() < 0.3)
        host = "".join(rng.sample([rng.choice(bad if unwanted else good), rng.choice(both)], 2))
        pages.append((i, f"https://{host}.com/{rng.choice(both)}/{i}"))
        labels.append((i, unwanted))
    pages += [(2_000 + i, f"https://{w}.com/") for i, w in enumerate(good + bad + both)]
    fit = spark.createDataFrame([r for r in labels if r[0] % 3], "page_id long, unwanted int")
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules=[("block", "net/")], labels=fit)
    verdicts = {r["page_id"]: r["verdict"] for r in judged.where("page_id < 2000 AND page_id % 3 = 0").collect()}
    right = sum(verdicts[i] == ("block" if unwanted else "allow") for i, unwanted in labels if i % 3 == 0)
    assert len(verdicts) == 400 and right >= 390


def test_no_pages_and_no_labels(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(none).count() == 0
    labels = spark.createDataFrame([], "page_id long, unwanted int")
    one = spark.createDataFrame([(1, "https://garden.com/")], "page_id long, url string")
    assert [r["verdict"] for r in urls.judge_urls(one, labels=labels).collect()] == ["allow"]


def test_a_long_name_can_be_one_word():
    name = "donaudampfschifffahrtsgesellschaft"
    assert urls.segment(name, {name: 3, "gesellschaft": 1}, 10) == [name]
