"""Each query over the stored documents against a plain reading of its rule."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedreel.llm import credentials, fingerprints, leaks, personal_data, pieces, similar_texts, token_counts, toxicity

UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def test_pieces_equal_the_library(spark, tables, texts):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = pieces.document_pieces(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = model.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)))


def test_token_counts_equal_the_library(spark, tables, texts):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in token_counts.document_token_counts(spark, tables).collect():
        n = len(model.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)


def test_groups_equal_all_pairs(spark, tables, texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(UPPER))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(set)
    for key, grams in sets.items():
        for gram in grams:
            holders[gram].add(key)
    group = {key: key for key in sets}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    for key, grams in sets.items():
        for other in set().union(*(holders[g] for g in grams)) if grams else ():
            if other > key and 100 * len(grams & sets[other]) >= 80 * len(grams | sets[other]):
                a, b = sorted((top(key), top(other)))
                group[b] = a
    rows = similar_texts.document_groups(spark, tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), top(k)) for k in sets}


def test_leaks_equal_a_scan_of_all_windows(spark, tables, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = word.findall((r.text or "").translate(UPPER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    for r in leaks.benchmark_leaks(spark, tables).collect():
        words = word.findall(texts[r.doc_id].translate(UPPER))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i : i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_secret_spans_equal_plain_patterns(spark, tables, texts):
    kinds = [
        ("assign", re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
    ]
    for r in credentials.document_secrets(spark, tables).collect():
        spans = [(m.start(), i, kind, m.end()) for i, (kind, p, group, least) in enumerate(kinds) for m in p.finditer(texts[r.doc_id]) if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        counts = [sum(s[2] == kind for s in spans) for kind, *_ in kinds]
        assert [r.n_assign, r.n_access, r.n_hex, r.base_sha256] == [*counts, sha(listed)]
        assert set(listed.split(",")) <= {*r.spans.split(","), ""}


def test_personal_spans_hold_the_plain_ones(spark, tables, texts):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and personal_data.luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    for r in personal_data.document_personal_data(spark, tables).collect():
        spans = [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, texts[r.doc_id]) if passes(kind, m[0])]
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in patterns]
        assert r.base_sha256 == sha(",".join(listed))
        assert set(listed) <= {*r.spans.split(",")}


def test_fingerprints_tell_versions_from_other_texts(spark, tables, texts):
    order = sorted(texts)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    rows = {r.doc_id: r for r in fingerprints.document_versions(spark, tables).collect()}
    assert rows.keys() == texts.keys()
    for key, r in rows.items():
        text, k = texts[key], len(texts[key]) // 4
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(text[: len(text) - k] + texts[following[key]][:k]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if text == texts[following[key]]:
            assert r.fingerprint == rows[following[key]].fingerprint and r.near_next == 1
    longer = [r for r in rows.values() if r.n_chars > 200 and texts[r.doc_id] != texts[following[r.doc_id]]]
    assert sum(r.near_edited > r.near_next for r in longer) > 0.98 * len(longer)


def test_toxicity_on_held_out_labels(spark, tables):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect() if r.toxic is not None}
    rows = toxicity.document_toxicity(spark, tables).collect()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    # About one label in twenty contradicts its text.
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.9 * len(held)


def test_toxicity_is_found_in_every_language(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    found = defaultdict(list)
    for r in toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect():
        found[r.lang].append(r.predicted)
    assert found.keys() == {"en", "de", "fr", "es"}
    assert {lang: sum(x) / len(x) for lang, x in found.items() if sum(x) < 0.5 * len(x)} == {}
