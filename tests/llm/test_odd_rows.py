"""Empty tables, NULLs, repeated rows and clashing column names."""

import os

import pyarrow as pa
import pytest

from feedreel.llm import credentials, fingerprints, leaks, main_text, personal_data, pieces, quotations, similar_texts, token_counts, toxicity
from feedreel.llm.columns import in_small_batches

DOCS = "doc_id long, text string, lang string, source string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
# The secrets, addresses and chat turns below are made up for the tests.
ROWS = [
    (1, None, None, None),
    (None, "a b c d e f g", "en", "s"),
    (2, "", "en", "s"),
    (3, " \n\t ", "en", None),
    (4, "a b c d e f g", "en", "s"),
    (4, "a b c d e f g", "en", "s"),
    (5, "x" * 300_000 + " password=abcdefgh1 joe@mail.example", "fr", "s"),
]


def operators(docs, spark):
    benchmark = spark.createDataFrame([(7, "b c d"), (8, None), (9, "")], "item_id long, text string")
    labels = spark.createDataFrame([(4, 1), (5, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    yield pieces.encode(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), decoded="decoded")
    yield token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    yield personal_data.find_personal_data(docs)
    yield toxicity.score(docs, model)
    yield credentials.scan(docs)
    yield credentials.remove_secrets(docs)
    yield leaks.remove_leaks(docs, benchmark, spans=True)
    yield fingerprints.compare_versions(docs)
    yield similar_texts.group_similar(docs)


@pytest.mark.parametrize("extra", [[], ["n", "node", "gram", "key", "part", "own", "id", "toxicity", "piece_ids", "decoded", "secret_spans", "words", "text_key"]])
def test_every_row_comes_back(spark, extra):
    docs = spark.createDataFrame([(*row, *["?"] * len(extra)) for row in ROWS], DOCS + "".join(f", `{c}` string" for c in extra))
    for made in operators(docs, spark):
        assert len(made.collect()) == len(ROWS)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for made in operators(docs, spark):
        assert made.collect() == []
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
    assert quotations.threaded_messages(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_removal(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    benchmark = spark.createDataFrame([(7, "b C d")], "item_id long, text string")
    assert sorted(r.doc_id for r in leaks.remove_leaks(docs, benchmark).collect()) == [1, 2, 3, 5]
    assert {r.text for r in leaks.remove_leaks(docs, benchmark, spans=True).where("doc_id = 4").collect()} == {"a    e f g"}
    assert "abcdefgh1" not in credentials.remove_secrets(docs).where("doc_id = 5").first().text
    assert sorted(r.doc_id or 0 for r in similar_texts.keep_one_of_each_group(docs).collect()) == [0, 1, 2, 3, 4, 4, 5]


def test_pages(spark):
    menu = "<div>our shop news and contact page</div>"
    html = [
        "<nav>menu</nav><article><h1>A&amp;B</h1><p>one <b>two</b>\nthree<div class='comments'>me too</div></article><footer>f</footer>",
        f"{menu}<p>first text of this page alone</p>",
        f"{menu}<p>second words that no other has</p>",
        None,
        "",
    ]
    pages = spark.createDataFrame([(i, "http://host.example/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in main_text.extract(pages).collect()}
    assert found == {0: "A&B one two three", 1: "first text of this page alone", 2: "second words that no other has", 3: "", 4: ""}


def test_pages_without_articles(spark):
    """Ordinary phrases and copied texts stay; only what pages with other texts repeat goes."""
    menu = "<div>our shop news and contact page</div>"
    notice = " ".join(f"notice{i}" for i in range(40))
    story = " ".join(f"story{i}" for i in range(60))
    bodies = {
        0: f"{menu}<p>{story}</p><p>read 17 times</p>",
        1: f"{menu}<p>{story}</p><p>read 18 times</p>",
        2: f"{menu}<p>at the end of the day it rained {notice} in town</p>",
        3: f"{menu}<p>nobody knew at the end of the day who {notice} had won</p>",
    }
    pages = spark.createDataFrame([(i, "http://host.example/x", f"<body>{b}</body>") for i, b in bodies.items()], "page_id long, url string, html string")
    assert {r.page_id: r.main_text for r in main_text.extract(pages).collect()} == {
        0: f"{story} read 17 times",
        1: f"{story} read 18 times",
        2: "at the end of the day it rained in town",
        3: "nobody knew at the end of the day who had won",
    }
    alone = main_text.extract(pages.where("page_id < 2")).collect()
    assert all(story in r.main_text for r in alone)


def test_quotations(spark):
    turns = [
        (1, 0, "user", "Where is it?\nI looked."),
        (1, 1, "assistant", "> Where is it?\n\nOver there."),
        (1, 2, "user", "Something new."),
        (1, 3, "assistant", "On Monday someone wrote:\n> > where is IT\n> Over there.\nThanks."),
        (None, 4, "user", None),
    ]
    rows = quotations.threaded_messages(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.quote_depth, r.thread, r.depth, r.text) for r in rows} == {
        0: (None, 0, 0, 0, "Where is it?\nI looked."),
        1: (0, 1, 0, 1, "Over there."),
        2: (None, 0, 2, 0, "Something new."),
        3: (1, 2, 0, 2, "Thanks."),
        4: (None, 0, None, None, ""),
    }


def test_quotes_of_older_turns(spark):
    turns = [
        "Hello\nThe key is under the mat.\nThanks",
        "Only this",
        "Hello",
        "Thanks",
        "> Hello\n> The key is under the mat.\n> Thanks\nFound it.",
        "> > Only this",
        "Hello\nThe key is lost.",
        "> > Hello\n> > The key is under the mat.\n> > Thanks\n> Found it.\nGood.",
        "The key is under the mat.",
        "> Hello\n> The key is under the mat.\n> Thanks\nAgain.",
    ]
    messages = spark.createDataFrame([(1, i, "user", text) for i, text in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = {r.turn: r.reply_to for r in quotations.link_quotations(messages).collect()}
    assert found == {0: None, 1: None, 2: None, 3: None, 4: 0, 5: 1, 6: None, 7: 4, 8: None, 9: 0}


def test_training_texts_stay_in_memory_that_is_given_back(spark, monkeypatch):
    texts, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda found, *rest: texts.append(type(found)) or fit(found, *rest))
    docs = spark.range(50).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 20000) AS text", "'en' AS lang")
    before = pa.total_allocated_bytes()
    toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    assert issubclass(texts[0], pa.Array)
    assert pa.total_allocated_bytes() - before < 1_000_000


def test_linked_texts_leave_the_later_steps(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(similar_texts, "new_work_dir", lambda spark, purpose: str(tmp_path / purpose))
    # Made-up texts: twenty pairs of near copies, each linked in the first step.
    words = {i: [f"w{i}-{k}" for k in range(60)] for i in range(20)}
    docs = [(2 * i + side, " ".join(w + ["end"] * side)) for i, w in words.items() for side in (0, 1)]
    found = similar_texts.group_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group for r in found} == {d: d - d % 2 for d, _ in docs}
    steps = tmp_path / "similar-texts"
    assert spark.read.parquet(str(steps / "incidence")).count() >= 40
    assert spark.read.parquet(str(steps / "open-1")).count() == 0


def test_whole_documents_are_read_in_small_batches(spark):
    settings = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {s: spark.conf.get(s) for s in settings}
    try:
        for s in settings:
            spark.conf.set(s, "4096")
        in_small_batches(spark.range(1), 300)
        assert [spark.conf.get(s) for s in settings] == ["300", "300"]
    finally:
        for s, value in before.items():
            spark.conf.set(s, value)
