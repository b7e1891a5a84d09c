"""The catalog's word index against a plain Python count."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest
from compare import tables_dir

from feedreel.functions.text import normalize_text, normalize_title, search_words
from feedreel.plans.catalog import catalog
from feedreel.plans.search import catalog_search_index


def plain_words(text):
    if text is None:
        return []
    bare = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] != "M")
    folded = unicodedata.normalize("NFKC", bare).casefold()
    return "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in folded).split(" ")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_equals_a_plain_count(spark, scale):
    want, holders = {}, defaultdict(set)
    for r in catalog(spark, tables_dir(scale)).collect():
        titles = Counter(plain_words(r.title) + plain_words(r.original_title))
        overview = Counter(plain_words(None if r.overview == "empty" else r.overview))
        for w in (set(titles) | set(overview)) - {""}:
            want[w, r.id] = (titles[w], overview[w])
            holders[w].add(r.id)
    got = catalog_search_index(spark, tables_dir(scale)).collect()
    assert {(r.word, r.id): (r.in_titles, r.in_overview) for r in got} == want and len(got) == len(want)
    assert all(r.titles_with_word == len(holders[r.word]) for r in got)


ODD_TEXTS = ["Ação  ACAO acao", "Straße ΣΑΣ ς", "", None, " \x1f x\t ", "ﬁn Ⅳ 한국어 İstanbul", "٣ ½ a_b", "é́"]


def test_texts_are_normalized_as_python_does(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "i int, t string")
    rows = sorted(df.select("i", normalize_title("t").alias("n"), search_words("t").alias("w")).collect())
    assert [r.n for r in rows] == [normalize_text(t) for t in ODD_TEXTS]
    assert [r.w for r in rows] == [[w for w in plain_words(t) if w] for t in ODD_TEXTS]
