"""The main text of web pages, with boilerplate found by what a host repeats.

Markup settles what it marks: articles stay, menus, notices, adverts, forms and
comments go. All blocks outside articles also enter a suffix array for each host,
kept as a distributed table of suffixes that are sorted, by hash, on their first
words. Long runs of words and whole blocks are boilerplate where pages with
different texts repeat them; of the blocks that markup leaves open only the words
that no such repeat covers stay. Copies of a page prove nothing about its text.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.llm.columns import add_columns, text_groups
from feedreel.llm.words import mix, run_hashes, text_slices, word_hashes

RUN = 30
"""Words by which suffixes are sorted: the shortest repeat that counts within a block."""
BLOCK = 4
"""Words of the shortest block that counts when all of it is repeated; headings of a word or two stay."""
COPY_BITS = 6
"""Pages are copies of one text if their sketches differ in no more of the 64 bits, which is about a fifth of their words."""
MAIN, MARKED, OPEN = "main", "marked", "open"

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Elements that run on within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("nav header footer aside form button select textarea dialog menu noscript svg object".split())
ARTICLES = frozenset(["article", "main"])
# Elements that hold the text itself: "social" or "section-header" there says what it is about or looks like.
WRITTEN = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
# Words in class, id or role that name boilerplate: anywhere, not on headings and paragraphs, and only outside articles.
ANYWHERE = r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|newsletter|subscribe|breadcrumbs?|comments?(?:list|area|box|form)?|disqus"
ON_GROUPS = (
    r"banner|alert|popup|modal|signup|login|sidebar|widget|nav|navbar|navigation|menu|footer|share|social|related|recommended|replies|respond|search|complementary|contentinfo"
)
OUTSIDE = r"header|masthead"


def naming(*words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_\"'-])(?:{'|'.join(words)})(?:$|[\s_\"'-])", re.IGNORECASE)


NAMES_ON_TEXT, NAMES_WITHIN, NAMES_OUTSIDE = naming(ANYWHERE), naming(ANYWHERE, ON_GROUPS), naming(ANYWHERE, ON_GROUPS, OUTSIDE)


def never_closed(html: str) -> set[int]:
    """Where the tags begin that have no end tag of their own."""
    opened: dict[str, list[int]] = {}
    for tag in TAG.finditer(html):
        if tag[2] and not tag[3].endswith("/"):
            places = opened.setdefault(tag[2].lower(), [])
            if not tag[1]:
                places.append(tag.start())
            elif places:
                places.pop()
    return {place for places in opened.values() for place in places}


def blocks(html: str) -> list[tuple[str, str]]:
    """(zone, text) of the blocks of a page in order; white space is one space, empty blocks are left out.

    Boilerplate whose end tag is missing ends with the element around it or where an
    article begins; a paragraph ends at the next block, a list item at the next item.
    """
    html = HIDDEN.sub(" ", html)
    found: list[tuple[str, str]] = []
    held: list[str] = []
    zone, at = OPEN, 0
    within: list[tuple[str, int, str, int]] = []  # zones entered: the element, how many of its name are open, the zone outside, the place
    unclosed: set[int] | None = None

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((zone, text))

    def could_end(name: str, ends: bool) -> bool:
        """Whether this tag ends the boilerplate around it, should that have no end tag."""
        element = within[-1][0]
        if element == "p":
            return name not in INLINE
        if element == "li" and name in (("ul", "ol") if ends else ("li",)):
            return True
        return len(within) > 1 and name == within[-2][0] if ends else name in ARTICLES

    for tag in TAG.finditer(html):
        if tag.start() > at:
            held.append(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close()
        if zone == MARKED and could_end(name, bool(tag[1])):
            if unclosed is None:
                unclosed = never_closed(html)
            if within[-1][3] in unclosed:
                zone = within.pop()[2]
        if within and name == within[-1][0]:
            element, depth, outside, place = within[-1]
            depth += -1 if tag[1] else not tag[3].endswith("/")
            within[-1] = (element, depth, outside, place)
            if not depth:
                close()
                zone = outside
                within.pop()
            continue
        if tag[1] or name in EMPTY or zone == MARKED or tag[3].endswith("/"):
            continue
        named = " ".join(NAMED.findall(tag[3])) if tag[3] else ""
        names = NAMES_ON_TEXT if name in WRITTEN else NAMES_WITHIN if zone == MAIN else NAMES_OUTSIDE
        if (name in BOILERPLATE and not (name == "header" and zone == MAIN)) or (named and name != "body" and names.search(named)):
            entered = MARKED
        elif zone == OPEN and name != "body" and (name in ARTICLES or "main" in named.lower().strip("\"'").split()):
            entered = MAIN
        else:
            continue
        close()
        within.append((name, 1, zone, tag.start()))
        zone = entered
    held.append(html[at:])
    close()
    return found


def suffix_keys(texts: list[str]) -> list[np.ndarray]:
    """For each block, the hash of the first words of the suffix that begins at each word but the last few.

    A block of fewer words than that has one key, of all its words.
    """
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words, rows = word_hashes(data, offsets)
        keys = run_hashes(words, RUN).view(np.int64)
        places = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + mix(places.astype(np.uint64))), dtype=np.uint64)])
        whole = mix(sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)
        for i, (a, b) in enumerate(zip(rows, rows[1:], strict=False)):
            out.append(keys[a : b - RUN + 1] if b - a >= RUN else whole[i : i + (b - a >= BLOCK)])
    return out


FACTORS = mix(np.arange(64, dtype=np.uint64)) | np.uint64(1)
PLACES = np.arange(64, dtype=np.uint64)


def sketches(texts: list[str]) -> np.ndarray:
    """64 bits for each text, one of each of its smallest word hashes: texts that share most words share most bits."""
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words, rows = word_hashes(data, offsets)
        for a, b in zip(rows, rows[1:], strict=False):
            least = np.full(64, 2**64 - 1, np.uint64)
            for at in range(a, b, 4096):
                least = np.minimum(least, (FACTORS[:, None] * words[at : min(b, at + 4096)]).min(axis=1))
            out.append(np.bitwise_or.reduce((mix(least) & np.uint64(1)) << PLACES))
    return np.array(out, np.uint64).view(np.int64)


def parse(pages: DataFrame, html: str) -> DataFrame:
    """`pages` with `parts`, all blocks but marked boilerplate, `suffixes`, the keys of all blocks outside articles, and `sketch`.

    Only the parts that markup leaves open have suffixes of their own.
    """

    def task():
        part = pa.list_(pa.struct([("text", pa.string()), ("suffixes", pa.list_(pa.int64()))]))

        def columns(batch: pa.RecordBatch) -> list[pa.Array]:
            parts, outside, sketch = [], [], []
            for group in text_groups(batch.column(batch.schema.get_field_index(html))):
                found = [blocks(page) for page in group]
                keys = iter(suffix_keys([text for page in found for zone, text in page if zone != MAIN]))
                for page in found:
                    keyed = [(zone, text, None if zone == MAIN else next(keys)) for zone, text in page]
                    parts.append([{"text": text, "suffixes": own if zone == OPEN else None} for zone, text, own in keyed if zone != MARKED])
                    outside.append(np.concatenate([np.zeros(0, np.int64), *(own for _, _, own in keyed if own is not None)]))
                sketch.append(sketches([" ".join(text for _, text in page) for page in found]))
            return [pa.array(parts, part), pa.array(outside, pa.list_(pa.int64())), pa.array(np.concatenate([np.zeros(0, np.int64), *sketch]))]

        return columns

    return add_columns(pages, "parts array<struct<text:string,suffixes:array<bigint>>>, suffixes array<bigint>, sketch bigint", task)


def extract(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row of `pages`: page, url, main_text ('' where there is none) and repeated_words.

    `repeated_words` counts the places outside the article where text begins that
    other pages of the host, with other texts, repeat. Rows that share a page id count as one page; a
    NULL id, url or html is allowed, a NULL url being a host of its own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    parsed = parse(pages.select(F.col(page), F.col(url), F.col(html)), html)
    parsed = parsed.select(page, url, "parts", "suffixes", "sketch", F.xxhash64(page, host).alias("own"), F.xxhash64(host).alias("host"))
    suffixes = parsed.select("own", "sketch", F.explode(F.array_distinct("suffixes")).alias("suffix"), "host").select("own", "sketch", F.xxhash64("host", "suffix").alias("start"), "suffix")
    differing = F.bit_count(F.bit_or("sketch").bitwiseXOR(F.bit_and("sketch")))
    repeated = suffixes.groupBy("start").agg(F.min("own").alias("a"), F.max("own").alias("b"), differing.alias("bits")).where(f"a < b and bits > {COPY_BITS}").select("start")
    covered = suffixes.drop("sketch").join(repeated, "start", "left_semi").groupBy("own").agg(F.collect_set("suffix").alias("repeated"))
    joined = parsed.select(page, url, "parts", "own").join(covered, "own", "left")
    nothing = F.array().cast("array<bigint>")
    repeats = F.coalesce("repeated", nothing)

    def unique_words(part: Column) -> Column:
        """The words of an open part that no repeat covers: none of the last few suffixes up to a word begins one."""
        hit = F.transform(part["suffixes"], lambda key: F.array_contains(repeats, key))
        first = lambda i: F.greatest(i - (RUN - 2), F.lit(1))
        covered = lambda i: F.array_contains(F.slice(hit, first(i), i + 2 - first(i)), True)
        words = F.transform(F.split(part["text"], " "), lambda word, i: F.when(~covered(i), word))
        return F.array_join(words, " ")

    texts = F.transform("parts", lambda part: F.when(part["suffixes"].isNull(), part["text"]).otherwise(unique_words(part)))
    return joined.select(page, url, F.array_join(F.filter(texts, lambda t: t != ""), " ").alias("main_text"), F.size(repeats).cast("long").alias("repeated_words"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Per web page: its main text and the number of its characters."""
    found = extract(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"), "repeated_words")
