"""Genre tagger: held-out accuracy on made-up documents with planted words and on the catalog."""

from __future__ import annotations

import math
import random

from compare import tables_dir
from pyspark.sql import functions as F

from feedreel.plans import tagger as T
from feedreel.plans.reports import catalog_with_labels
from feedreel.sources.tables import read_table


def made_up_docs(n, seed):
    # Made-up texts for the test: each genre has a few telltale words among shared filler.
    cues = {"Science Fiction": ["spaceship", "alien", "galaxy"], "Horror": ["ghost", "haunted", "blood"], "Comedy": ["laugh", "silly", "prank"]}
    filler = ["the", "night", "city", "story", "man", "woman", "long", "road", "home", "last"]
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        genre = rnd.choice(list(cues))
        text = " ".join(rnd.sample(filler, 4) + rnd.sample(cues[genre], 2))
        rows.append((i, text, [genre]))
    return rows


def test_learns_planted_words_on_held_out_rows(spark):
    rows = made_up_docs(600, 7)
    df = spark.createDataFrame(rows, "id bigint, text string, labels array<string>").withColumn("words", T.words(F.col("text")))
    train = df.where(F.col("id") % 5 != 0)
    held = df.where(F.col("id") % 5 == 0)
    model, shares = T.train(train)
    got = {r.id: r.suggested for r in T.suggest(model, shares, held).collect()}
    truth = {r[0]: r[2][0] for r in rows if r[0] % 5 == 0}
    hits = sum(got[i] == g for i, g in truth.items())
    assert hits / len(truth) >= 0.95


def test_held_out_titles_with_a_synopsis_are_mostly_right(spark):
    folder = tables_dir("sf0.1")
    truth = {r.id: r.labels for r in catalog_with_labels(spark, folder).select("id", "labels").collect()}
    told = {r.id for r in read_table(spark, folder, "synopses").where("trim(synopsis) <> ''").collect()}
    got = T.genre_tagger_from_text(spark, folder).collect()
    assert {r.id for r in got} == {i for i, names in truth.items() if not names or i % 5 == 0}
    assert all(r.suggested_genre is not None and r.held_out == bool(truth[r.id]) for r in got)
    scored = [r.suggested_genre in truth[r.id] for r in got if r.held_out and r.id in told]
    assert sum(scored) / len(scored) >= 0.7


def test_nothing_to_learn_from_gives_no_suggestion(spark):
    docs = spark.createDataFrame([(1, ["ghost"], []), (2, [], None)], "id bigint, words array<string>, labels array<string>")
    model, shares = T.train(docs)
    assert [r.suggested for r in T.suggest(model, shares, docs).collect()] == [None, None]


def test_frequent_words_are_not_shuffled_and_change_nothing(spark, monkeypatch):
    df = spark.createDataFrame(made_up_docs(300, 3), "id bigint, text string, labels array<string>").withColumn("words", T.words(F.col("text")))
    model, shares = (x.localCheckpoint() for x in T.train(df))
    found = []
    for n in (1, 8, 10_000):
        monkeypatch.setattr(T, "FREQUENT_WORDS", n)
        found.append(sorted(map(tuple, T.suggest(model, shares, df).collect())))
    assert found[0] == found[1] == found[2]
    weights = {(r.word, r.category): r.weight for r in model.collect()}
    share = {r.category: r.share for r in shares.collect()}
    for r, (_, suggested) in zip(df.orderBy("id").collect(), found[0], strict=True):
        score = {c: math.log(s) + sum(weights.get((w, c), 0) for w in r.words) for c, s in share.items()}
        assert score[suggested] >= max(score.values()) - 1e-8
