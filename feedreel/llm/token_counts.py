"""Token counts under a byte-pair vocabulary, without building token ids.

A word starts as one symbol per byte. A heap holds the rank of every adjacent
pair that can merge, a linked list joins the symbols; the lowest rank is popped
and merged until none is left. The count is the number of first symbols less
the merges. Each Python worker counts a distinct word once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.llm.columns import add_columns, text_groups

TABLE_WORDS = 1_000_000
"""A table of counts starts anew beyond so many distinct words; this bounds memory and changes no count."""
PYTHON_ONLY_SPACE = regex.compile("[\x1c-\x1f]")
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


class WordCounts:
    """Numbers of tokens of words, each distinct word merged once.

    Takes a vocabulary file whose text is put in composed form, split at white
    space, lower-cased, cut by one pattern and merged with a word-end suffix.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        names = {s: i for i, s in enumerate(model["vocab"])}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {names[a] << 32 | names[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [names[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner = [names[c] for c in letters]
        self.final = [names[c + model["end_of_word_suffix"]] for c in letters]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(split)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)))
        self.first = {s[0] for s in special}
        self.words: dict[str, int] = {}
        self.merged: dict[str, int] = {}

    def merge(self, part: str) -> int:
        """Tokens of one part: its bytes less the merges."""
        data = part.encode()
        n = left = len(data)
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.final[data[-1]]
        ranks, joined = self.ranks, self.joined
        now = [ranks.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:], strict=False)]  # rank of the pair that begins at each symbol
        heap = [rank * n + i for i, rank in enumerate(now) if rank >= 0]
        if not heap:
            return n
        heapify(heap)
        now.append(-1)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        while heap:
            rank, i = divmod(heappop(heap), n)
            if now[i] != rank:
                continue  # one of the two symbols has been merged since
            symbol = symbols[i] = joined[rank]
            j = after[i]
            k = after[i] = after[j]
            now[i] = now[j] = -1
            left -= 1
            if k < n:
                before[k] = i
                rank = ranks.get(symbol << 32 | symbols[k], -1)
                if rank >= 0:
                    now[i] = rank
                    heappush(heap, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = now[h] = ranks.get(symbols[h] << 32 | symbol, -1)
                if rank >= 0:
                    heappush(heap, rank * n + h)
        return left

    def count(self, word: str) -> int:
        """Tokens of a word without white space; a special token inside it counts as one."""
        total = 0
        if not self.first.isdisjoint(word):
            plain = self.special.split(word)
            total += len(plain) - 1
        else:
            plain = [word]
        for piece in plain:
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            for part in self.parts.findall(piece.lower()):
                n = self.merged.get(part)
                if n is None:
                    n = self.merged[part] = self.merge(part)
                total += n
        return total

    def texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        rows = [SPACE.split(t) if PYTHON_ONLY_SPACE.search(t) else t.split() for t in texts]
        if len(self.words) > TABLE_WORDS:
            self.words.clear()
            self.merged.clear()
        for w in {w for row in rows for w in row}.difference(self.words):
            self.words[w] = self.count(w)
        return [sum(map(self.words.__getitem__, row)) for row in rows]


@lru_cache(maxsize=1)
def word_counts(vocabulary: str) -> WordCounts:
    """The table of a Python worker, kept from task to task."""
    return WordCounts(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text; NULL and empty texts have 0.

    Special tokens' strings inside a text count as one token each, as the
    tokenizers library counts them by default. A column that already has the name
    is replaced; rows that repeat stay.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def task():
        table = word_counts(vocabulary)

        def columns(batch: pa.RecordBatch) -> list[pa.Array]:
            groups = text_groups(batch.column(batch.schema.get_field_index(text)))
            return [pa.array(np.array([n for group in groups for n in table.texts(group)], dtype=np.int64))]

        return columns

    return add_columns(docs, f"`{tokens}` long", task)


def document_token_counts(spark: SparkSession, tables: str, vocabulary_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed a context of `limit`."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary_file)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
