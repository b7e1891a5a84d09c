"""SentencePiece encoding and decoding of a text column.

When no piece of a vocabulary has a space marker after another character,
pieces never cross from one marked word into the next. Each Python worker then
keeps a table of the distinct marked words it has met, has the library segment
every one of them once, and joins the ids back by position.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedreel.llm.columns import add_columns, text_groups

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_WORDS = 1_000_000
"""A table starts anew beyond so many distinct words; this bounds memory and changes no id."""


class DistinctWords:
    """Ids of marked words, each segmented once."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.clear()

    def clear(self) -> None:
        self.at: dict[str, int] = {}
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def words(self, text: str) -> list[str]:
        """Marked words without their first marker, inner and repeated markers as spaces."""
        if not text:
            return []
        if "  " not in text and MARK not in text and text[-1] != " " and text[0] != " ":
            return text.split(" ")
        marked = MARKED_WORD.findall(MARK + text.replace(" ", MARK))
        return [w[1:].replace(MARK, " ") for w in marked]

    def segment(self, words: list[str]) -> list[list[int]]:
        """Ids of each word behind a marker; '' stands for a lone marker."""
        found = self.model.encode(words, num_threads=1)
        return [ids if w else [self.model.piece_to_id(MARK)] for w, ids in zip(words, found, strict=True)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each."""
        if not self.splits:
            found = self.model.encode(texts, num_threads=1)
            return np.fromiter((i for x in found for i in x), np.int32), np.fromiter(map(len, found), np.int64, len(found))
        rows = [self.words(t) for t in texts]
        flat = [w for row in rows for w in row]
        new = list(set(flat).difference(self.at))
        if len(self.sizes) + len(new) > TABLE_WORDS:
            self.clear()
            new = list(set(flat))
        if new:
            found = self.segment(new)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.at.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum()))])
        at = np.fromiter(map(self.at.__getitem__, flat), np.int64, len(flat))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
        upto = np.concatenate([[0], ends])
        words = np.cumsum([0, *map(len, rows)])
        return ids, np.diff(upto[words])


@lru_cache(maxsize=1)
def distinct_words(model: bytes) -> DistinctWords:
    """The table of a Python worker, kept from task to task."""
    return DistinctWords(model)


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """`docs` with the piece ids of each whole text, as the library's encode() gives them.

    No begin or end ids are added. A NULL or empty text has no ids. With
    `decoded`, a column of that name holds what the library's decode() makes of
    the ids. Columns that already have these names are replaced; rows that repeat
    stay. The model file is read once, by the caller's process.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def task():
        table = distinct_words(model)

        def columns(batch: pa.RecordBatch) -> list[pa.Array]:
            found, counts, texts = [], [], []
            for group in text_groups(batch.column(batch.schema.get_field_index(text))):
                flat, sizes = table.encode(group)
                found.append(flat)
                counts.append(sizes)
                if decoded:
                    texts += table.model.decode([x.tolist() for x in np.split(flat, np.cumsum(sizes)[:-1])], num_threads=1)
            ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts]))
            out = [pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([np.zeros(0, np.int32), *found]))]
            return out + [pa.array(texts, pa.string())] * bool(decoded)

        return columns

    return add_columns(docs, f"`{ids}` array<int>" + f", `{decoded}` string" * bool(decoded), task)


def document_pieces(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Per document: its number of pieces, and digests of the ids and of the decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, model_file, decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
