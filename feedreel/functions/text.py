"""Text normalization that Spark SQL has no built-in for.

Spark has no Unicode normalization or full case folding, so these are Arrow
UDFs. Arrow's own kernels handle ASCII texts; only the others are normalized one
by one, since Arrow's NFKC leaves letters and their accents apart.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(s: str | None) -> str | None:
    """NFKC, case folding, white space runs made one space, ends trimmed."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def trigrams(s: str | None) -> list[str] | None:
    """Distinct character 3-grams of a string, or the whole string when shorter."""
    if s is None:
        return None
    if len(s) < 3:
        return [s]
    return sorted({s[i : i + 3] for i in range(len(s) - 2)})


def _folded(texts: pa.Array, fold: Callable[[str], str]) -> pa.Array:
    """Each text by ``fold``; for ASCII texts, that is lower-casing them, which Arrow does."""
    texts = texts.cast(pa.string())
    plain = pc.string_is_ascii(texts)
    others = pc.filter(texts, pc.invert(plain), null_selection_behavior="drop")
    folded = pa.array([fold(t) for t in others.to_pylist()], pa.string())
    return pc.replace_with_mask(pc.ascii_lower(texts), pc.fill_null(pc.invert(plain), False), folded)


@F.arrow_udf(T.StringType())
def _normalize_udf(s: pa.Array) -> pa.Array:
    spaced = pc.replace_substring_regex(_folded(s, normalize_text), r"[\x09-\x0D\x1C-\x20]+", " ")
    return pc.ascii_trim(spaced, " ")


def plain_letters(s: str) -> str:
    """The text without accents and case: its marks removed, compatible characters made one."""
    bare = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.category(c).startswith("M"))
    return unicodedata.normalize("NFKC", bare).casefold()


@F.arrow_udf(T.StringType())
def _plain_letters_udf(s: pa.Array) -> pa.Array:
    return _folded(s, plain_letters)


def search_words(c: str | Column) -> Column:
    """The words of a text as a search finds them: runs of letters and digits without accents or case; [] for NULL."""
    found = F.regexp_extract_all(_plain_letters_udf(F.col(c) if isinstance(c, str) else c), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def normalize_title(c: str | Column) -> Column:
    """Column form of :func:`normalize_text`."""
    return _normalize_udf(F.col(c) if isinstance(c, str) else c)


def char_trigrams(c: str | Column) -> Column:
    """Distinct character 3-grams, sorted; the whole string when shorter than 3.

    Built from ``sequence``/``substring`` so it stays in the JVM; Spark counts
    characters as code points, as :func:`trigrams` does.
    """
    c = F.col(c) if isinstance(c, str) else c
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(c) - 2, F.lit(1))), lambda i: F.substring(c, i, 3))
    return F.when(c.isNotNull(), F.array_sort(F.array_distinct(grams)))
