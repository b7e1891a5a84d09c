"""Personal data in text, also where it is disguised.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Texts with
signs of disguise also pass through transducers that fold look-alike letters,
spelled digits and "at"/"dot" words while they keep, for every character, the
source characters it came from; what the patterns find there is mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.llm.columns import add_columns, count_of_kind, list_spans, text_groups

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

# Letters of other scripts that look like a Latin one.
LOOK_ALIKE = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "у": "y", "х": "x",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X",
    "ο": "o", "α": "a", "ν": "v", "ι": "i", "Ο": "O", "Α": "A", "Β": "B", "Ε": "E", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Τ": "T",
}
DISGUISED_LETTER = re.compile("[" + "".join(LOOK_ALIKE) + "​-‍⁠﻿­！-～․٠-٩]")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
ONE_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + "|[0-9])"
SPELLED = re.compile(rf"(?<!\w)(?:plus[ -]+)?{ONE_DIGIT}(?:[ ,.-]{{1,2}}{ONE_DIGIT}){{6,}}(?!\w)", re.IGNORECASE)
AT_OR_DOT = re.compile(r"\s?[\[({<]\s?(at|dot|@|\.)\s?[\])}>]\s?", re.IGNORECASE)
# The name before "at" is only looked back at, so that long runs of letters are read once.
# A pronoun there is no name: "meet me at example dot com" gives a place.
SPOKEN = re.compile(r" at (?<=[\w.%+-] at )(?<!\b(?:me|us|it) at )(?<!\b(?:you|him|her) at )(?<!\bthem at )[\w-]+(?: dot [\w-]+)+", re.IGNORECASE)


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of addresses: around each @, the longest name before it and the domain behind it."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if name else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((at - name, free))
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(DOUBLED[d] for d in values[1::2])) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all plain identifiers, by kind, then start."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                found.append((1, m.start(), m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, m.start(), m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append((3, m.start(), m.end()))
    return found


class Traced:
    """A text and, for each of its characters, where the source characters it stands for begin and end."""

    def __init__(self, text: str):
        self.text, self.starts = text, np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, made) -> Traced:
        """The text with each match replaced by made(match), traced to the whole match."""
        parts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = made(m)
            if new is None:
                continue
            parts += [self.text[at : m.start()], new]
            starts += [self.starts[at : m.start()], np.full(len(new), self.starts[m.start()])]
            ends += [self.ends[at : m.start()], np.full(len(new), self.ends[m.end() - 1])]
            at = m.end()
        if at:
            self.text = "".join([*parts, self.text[at:]])
            self.starts, self.ends = np.concatenate([*starts, self.starts[at:]]), np.concatenate([*ends, self.ends[at:]])
        return self


def plain_letter(m: re.Match) -> str:
    """The Latin letter or ASCII sign that a disguised character stands for; '' for an invisible one."""
    c = m[0]
    if c in LOOK_ALIKE:
        return LOOK_ALIKE[c]
    if unicodedata.category(c) == "Cf":
        return ""
    return str(unicodedata.digit(c)) if c.isdigit() else unicodedata.normalize("NFKC", c)


def plain_digits(m: re.Match) -> str:
    """Digits for spelled ones."""
    words = re.findall(rf"plus|{ONE_DIGIT}", m[0], re.IGNORECASE)
    return "".join(DIGIT_WORDS.get(w.lower(), "+" if w.lower() == "plus" else w) for w in words)


def disguised(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of identifiers that show only once disguises are undone, in source positions."""
    letters = not text.isascii() and DISGUISED_LETTER.search(text)
    if not (letters or SPELLED.search(text) or AT_OR_DOT.search(text) or SPOKEN.search(text)):
        return []
    traced = Traced(text).rewrite(DISGUISED_LETTER, plain_letter)
    traced.rewrite(SPELLED, lambda m: plain_digits(m) if re.search("[a-z]", m[0], re.IGNORECASE) else None)
    traced.rewrite(AT_OR_DOT, lambda m: {"at": "@", "dot": "."}.get(m[1].lower(), m[1]))
    traced.rewrite(SPOKEN, lambda m: re.sub(" dot ", ".", re.sub(" at ", "@", m[0], count=1, flags=re.IGNORECASE), flags=re.IGNORECASE))
    return [(kind, int(traced.starts[a]), int(traced.ends[b - 1])) for kind, a, b in identifiers(traced.text)]


def personal_spans(text: str) -> list[dict]:
    """All spans of a text by kind, then start; a disguised one only where no plain one of its kind covers it."""
    plain = identifiers(text)
    spans = [(*span, False) for span in plain]
    by_kind = [[(a, b) for k, a, b in plain if k == kind] for kind in range(len(KINDS))]
    for kind, start, end in disguised(text):
        own = by_kind[kind]
        i = bisect_left(own, (start + 1,))
        if i == 0 or own[i - 1][1] < end:
            spans.append((kind, start, end, True))
    return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in sorted(spans)]


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "personal_spans") -> DataFrame:
    """`docs` with an array of (kind, start, end, disguised) per whole text, in code points, end exclusive.

    The array is empty for NULL and empty texts. A column that already has the
    name is replaced; rows that repeat stay.
    """

    def task():
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

        def columns(batch: pa.RecordBatch) -> list[pa.Array]:
            groups = text_groups(batch.column(batch.schema.get_field_index(text)))
            return [pa.array([personal_spans(t) for group in groups for t in group], kind)]

        return columns

    return add_columns(docs, f"`{spans}` array<struct<kind:string,start:int,end:int,disguised:boolean>>", task)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of their spans, and all spans with disguised ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    plain = F.filter("personal_spans", lambda s: ~s["disguised"])
    counts = [count_of_kind(plain, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(list_spans(plain), 256).alias("base_sha256"), list_spans(F.col("personal_spans")).alias("spans"))
