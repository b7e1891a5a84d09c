"""Document fingerprints that tell how much two versions of a text share.

A text is cut into short passages where its own words say so, so that an edit
moves no cut beyond its place. The passage hashes go into an invertible Bloom
lookup sketch: three cells each, every cell a count and two sums. Subtracting the
sketches of two versions leaves the passages that differ; peeling off cells that
hold a single one recovers them. Where peeling stalls, larger sketches are tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.llm.columns import text_groups
from feedreel.llm.words import mix, span_hashes, text_slices, word_spans

CELLS = 24
"""Cells of a stored fingerprint, a multiple of three."""
GROWTH = 4
"""Sketches that can't be peeled are tried again with so many times the cells."""
CUT = np.uint64(3)
"""A passage ends after a word whose hash has none of these bits: every fourth word or so."""
CHECK = np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, passage hash) of the distinct passages of each text, sorted."""
    rows, found = [], []
    for first, last, data, offsets in text_slices(pa.array(texts, pa.string())):
        starts, ends, words = word_spans(data, offsets)
        if not len(starts):
            continue
        hashes = span_hashes(data, starts, ends)
        begins = np.zeros(len(hashes), dtype=bool)
        begins[1:] = (hashes[:-1] & CUT) == 0
        begins[words[:-1][words[:-1] < len(hashes)]] = True
        at = np.flatnonzero(begins)
        place = np.arange(len(hashes)) - np.repeat(at, np.diff(np.append(at, len(hashes))))
        whole = mix(np.add.reduceat(hashes * _POWERS[place % len(_POWERS)], at))
        row = first + np.searchsorted(words, at, side="right") - 1
        order = np.lexsort((whole, row))
        row, whole = row[order], whole[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
        rows.append(row[new])
        found.append(whole[new])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(found)


def places(keys: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each passage, one in each third of a sketch."""
    third = np.uint64(cells // 3)
    return np.stack([(mix(keys + np.uint64(k + 1)) % third).astype(np.int64) + k * int(third) for k in range(3)], axis=1)


def sketch(rows: np.ndarray, keys: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, key sums and check sums of the cells of n texts, one text after another."""
    at = (places(keys, cells) + rows[:, None] * cells).ravel()
    count, total, check = np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)
    np.add.at(count, at, 1)
    np.add.at(total, at, np.repeat(keys, 3))
    np.add.at(check, at, np.repeat(mix(keys ^ CHECK), 3))
    return count, total, check


def peel(count: np.ndarray, total: np.ndarray, check: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """From subtracted sketches: the number of passages recovered for each text, and whether those are all."""
    recovered = np.zeros(len(count) // cells, np.int64)
    at = np.flatnonzero(np.abs(count) == 1)
    while at.size:
        sign = count[at]
        one = np.abs(sign) == 1
        at, sign = at[one], sign[one]
        key = np.where(sign > 0, total[at], np.uint64(0) - total[at])
        proof = mix(key ^ CHECK)
        pure = check[at] == np.where(sign > 0, proof, np.uint64(0) - proof)
        at, sign, key, proof = at[pure], sign[pure], key[pure], proof[pure]
        row = at // cells
        _, once = np.unique(np.stack([row.astype(np.uint64), key]), axis=1, return_index=True) if at.size else (None, at)
        row, sign, key, proof = row[once], sign[once], key[once], proof[once]
        np.add.at(recovered, row, 1)
        where = places(key, cells) + row[:, None] * cells
        plus = np.repeat(sign > 0, 3)
        np.add.at(count, where.ravel(), -np.repeat(sign, 3))
        np.add.at(total, where.ravel(), np.where(plus, np.uint64(0) - np.repeat(key, 3), np.repeat(key, 3)))
        np.add.at(check, where.ravel(), np.where(plus, np.uint64(0) - np.repeat(proof, 3), np.repeat(proof, 3)))
        at = np.unique(where.ravel())
    left = ((count != 0) | (total != 0) | (check != 0)).reshape(-1, cells).any(axis=1)
    return recovered, ~left


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared passages over all passages of each pair of texts; 1 where neither has any."""
    sizes = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    differ = np.zeros(n, np.int64)
    open_rows, cells = np.arange(n), CELLS
    while open_rows.size:
        number = np.full(n, -1)
        number[open_rows] = np.arange(len(open_rows))
        sides = []
        for rows, keys in (a, b):
            mine = number[rows] >= 0
            sides.append(sketch(number[rows[mine]], keys[mine], len(open_rows), cells))
        recovered, whole = peel(*(x - y for x, y in zip(*sides, strict=True)), cells)
        differ[open_rows[whole]] = recovered[whole]
        open_rows, cells = open_rows[~whole], cells * GROWTH
    return np.where(sizes == 0, 1.0, (sizes - differ) / np.maximum(sizes + differ, 1))


def as_text(found: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    """Fingerprints as hexadecimal text: the number of passages, then all cells."""
    count, total, _ = sketch(*found, n, CELLS)
    data = np.stack([count.astype(np.uint64), total]).T.reshape(n, -1)
    sizes = np.bincount(found[0], minlength=n)
    return [f"{size:x}:{row.astype('<u8').tobytes().hex()}" for size, row in zip(sizes, data, strict=True)]


def edit(text: str, following: str) -> str:
    """The text with its last quarter replaced by the first as many characters of the following one."""
    tail = len(text) // 4
    return text[: len(text) - tail] + following[:tail]


def with_next(docs: DataFrame, key: str, text: str, parts: int) -> DataFrame:
    """Rows dealt out by ranges of `key`, each range with a copy of the first row of the next one.

    Gives (part, guest, key, text); the last range gets the very first row. Only
    the keys' quantiles and one key for each range pass through the driver. NULL
    keys come first; rows of equal keys are ordered by their text's hash.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("order"), F.xxhash64(text).alias("tie"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    cuts = rows.select(F.percentile_approx("order", [k / parts for k in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, order.to_numpy(), side="left").astype(np.int32))

    rows = rows.withColumn("part", part_of("order"))
    heads = rows.groupBy("part").agg(F.min(F.struct("order", "tie")).alias("head")).orderBy("part").collect()
    before = [(heads[i - 1]["part"], h["head"]["order"], h["head"]["tie"]) for i, h in enumerate(heads)]
    to = docs.sparkSession.createDataFrame(before, "to int, order long, tie long")
    guests = rows.join(F.broadcast(to), ["order", "tie"]).select("to", F.lit(1), "order", "tie", "key", "text")
    return rows.select("part", F.lit(0).alias("guest"), "order", "tie", "key", "text").union(guests)


def compare_versions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited version, compared with each other and with the next text.

    Gives the key, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited and near_next, a row for each row of `docs`. The next text is that
    of the next larger key, after the last that of the first; a table of one row
    is its own next. NULL texts read as ''.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_next(docs, key, text, parts).repartition(parts, "part").sortWithinPartitions("part", "guest", "order", "tie")
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    names = [key, "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(keys: list, texts: list[str], key_type: pa.DataType) -> pa.RecordBatch:
        """The rows of all texts but the last, which only follows."""
        n = len(texts) - 1
        edited = [edit(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        rows, found = passages(texts)
        last, second = np.searchsorted(rows, [n, 1])
        own, following = (rows[:last], found[:last]), (rows[second:] - 1, found[second:])
        changed = passages(edited)
        columns = [keys[:n], [len(t) for t in texts[:n]], edited, as_text(own, n), as_text(changed, n), likeness(own, changed, n), likeness(own, following, n)]
        types = [key_type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, texts = None, [], []  # rows of one range that wait for the text after them
        for batch in batches:
            key_type = batch.schema.field("key").type
            rows = zip(*(batch.column(c).to_pylist() for c in ("part", "guest", "key")), strict=True)
            for group in text_groups(batch.column("text")):
                for text_now, (part, guest, of_key) in zip(group, rows, strict=False):
                    if part != now:
                        now, keys, texts = part, [], []
                    keys.append(of_key)
                    texts.append(text_now)
                    if guest:  # it only lends its text to the rows before it
                        if len(texts) > 1:
                            yield compared(keys, texts, key_type)
                        now, keys, texts = None, [], []
                if len(texts) > 1:
                    yield compared(keys, texts, key_type)
                    keys, texts = keys[-1:], texts[-1:]

    return dealt.select("part", "guest", "key", "text").mapInArrow(run, schema)


def document_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited version, and their likeness."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    edited = F.sha2(F.col("edited_text"), 256).alias("edited_sha256")
    return compare_versions(docs).select("doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")
