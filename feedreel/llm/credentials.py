"""Secret scans with DataFrame functions only, judged by who owns each value.

Patterns find candidates in whole texts. The hash of every candidate is counted
over the corpus by distinct owners and repositories: a value that many of either
hold is a copied example, one that belongs to few is treated as a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.llm.columns import count_of_kind, list_spans, written

# Kind, pattern, group that holds the value, least length of the value.
BASE_KINDS = [
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Well-known formats of service keys, web tokens and private key blocks.
SERVICE_KINDS = [
    (
        "service",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,}"
        r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        0,
        16,
    ),
]
KINDS = BASE_KINDS + SERVICE_KINDS
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"
SHARED_OWNERS = 4
"""A value found with at least so many owners is a copied example."""
SHARED_REPOSITORIES = 100
"""So is a value of fewer owners that is found in at least so many repositories."""
REMOVED = "[credential removed]"


def kind_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind: the leftmost matches that don't overlap, less those whose value is too short.

    Positions are sums over the pieces between matches and the matches before.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern).alias("before"), whole.alias("match"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(so_far["found"], span)).otherwise(so_far["found"]).alias("found"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, step)["found"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidate_spans(text: Column) -> Column:
    """All candidates of a text by start, then kind: structs of start, rank, kind, end and value; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[kind_spans(text, rank, *kind) for rank, kind in enumerate(KINDS)]))


def value_owners(docs: DataFrame, spans: str, owner: str, repository: str) -> DataFrame:
    """(value_hash, owners, repositories): how many distinct ones hold each candidate value; NULL ones aren't counted."""
    held = docs.select(F.explode(spans).alias("span"), F.col(owner).alias("owner"), F.col(repository).alias("repository"))
    held = held.select(F.xxhash64("span.value").alias("value_hash"), "owner", "repository")
    by_repository = held.distinct()
    by_owner = by_repository.groupBy("value_hash", "owner").agg(F.count("repository").alias("n"))
    return by_owner.groupBy("value_hash").agg(F.count("owner").alias("owners"), F.sum("n").alias("repositories"))


def scan(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", shared: int = SHARED_OWNERS, spread: int = SHARED_REPOSITORIES) -> DataFrame:
    """`docs` with `secret_spans` and, of their values, `live_secrets`: those that fewer than `shared` owners and `spread` repositories hold.

    Both are arrays, empty where nothing is found. Columns of these names are
    replaced; rows that repeat stay, and count once for their owner.
    """
    docs = docs.drop("secret_spans", "live_secrets")
    own = docs.columns
    found = written(docs.withColumn("secret_spans", candidate_spans(F.col(text))), "secret-spans")  # the patterns run once
    copied = value_owners(found, "secret_spans", owner, repository).where((F.col("owners") >= shared) | (F.col("repositories") >= spread)).select(F.col("value_hash").alias("__hash"))
    with_any = found.where(F.size("secret_spans") > 0).withColumn("__own_text", F.xxhash64(F.col(text)))
    values = with_any.select(F.col("__own_text").alias("__text"), F.explode(F.array_distinct(F.col("secret_spans.value"))).alias("__value")).distinct()
    live = values.join(copied, F.xxhash64("__value") == F.col("__hash"), "left_anti").groupBy("__text").agg(F.sort_array(F.collect_set("__value"), asc=False).alias("live_secrets"))
    nothing = F.array().cast("array<string>")
    judged = with_any.join(live, F.col("__own_text") == F.col("__text"), "left").select(*own, "secret_spans", F.coalesce("live_secrets", nothing).alias("live_secrets"))
    return found.where(F.size("secret_spans") == 0).select(*own, "secret_spans", nothing.alias("live_secrets")).unionByName(judged)


def without_spans(text: Column, cuts: Column) -> Column:
    """The text with a notice in place of each cut, an array of structs (start, end) by start; cuts that overlap are one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(so_far: Column, cut: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, cut["start"] - so_far["at"])
        kept = F.when(cut["start"] >= so_far["at"], F.concat(so_far["kept"], F.array(before, F.lit(REMOVED)))).otherwise(so_far["kept"])
        return F.struct(F.greatest(so_far["at"], cut["end"]).alias("at"), kept.alias("kept"))

    return F.aggregate(cuts, start, step, lambda x: F.concat(F.array_join(x["kept"], ""), F.substring(text, x["at"] + 1, F.length(text))))


def remove_secrets(docs: DataFrame, text: str = "text", **names) -> DataFrame:
    """`docs` with every live credential replaced by a short notice where it was found; copied examples stay.

    Only the value goes, not the name in front of it, nor the same letters elsewhere.
    """
    live = F.filter("secret_spans", lambda s: F.array_contains("live_secrets", s["value"]))
    cuts = F.array_sort(F.transform(live, lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end"))))
    return scan(docs, text, **names).withColumn(text, F.when(F.size("live_secrets") > 0, without_spans(F.col(text), cuts)).otherwise(F.col(text))).select(docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: candidates by kind, digests of their spans, and how many values look live."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    found = scan(docs)
    base = F.filter("secret_spans", lambda s: s["rank"] < len(BASE_KINDS))
    counts = [count_of_kind(F.col("secret_spans"), kind).alias(f"n_{kind}") for kind, *_ in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(list_spans(base), 256).alias("base_sha256"), list_spans(F.col("secret_spans")).alias("spans"), F.size("live_secrets").cast("long").alias("n_live")
    )
