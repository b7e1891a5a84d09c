"""Likely duplicate titles: near-identical title pairs and transitive clusters.

Near-duplicates are found with an exact set-similarity join on character
3-grams. Prefix filtering makes it scale: with the grams of every title sorted
by one global order (rarest first), two sets with Jaccard similarity >= t must
share a gram among the first ``|A| - ceil(t|A|) + 1`` of each. Only titles
sharing such a prefix gram on the same release day become candidates, and each
candidate is verified exactly, so nothing is missed and no cap is needed.

Clusters are connected components of a link relation given by groups (same
normalized title and year, or same poster). Each group links its members to
one representative, never all pairs; labels then propagate as the minimum id
over groups until nothing changes, with lineage cut by checkpoints.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.functions.columns import parse_date
from feedreel.functions.text import char_trigrams, normalize_title
from feedreel.plans.catalog import catalog, deduped
from feedreel.session import shared_dir

THRESHOLD = 0.8


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def similar_pairs(items: DataFrame, key: str, block: str, grams: str, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (key_a < key_b) in the same ``block`` whose gram sets have Jaccard >= threshold.

    ``grams`` must hold distinct tokens. Returns ``id_a, id_b, similarity``.
    Bounds and the final test use exact integer arithmetic on the threshold as
    a fraction, so no pair is lost to floating-point rounding.
    """
    frac = Fraction(threshold).limit_denominator(10_000)
    num, den = frac.numerator, frac.denominator

    def at_least(n):
        """ceil(n * threshold), exact: the quotient of small integers is never
        close enough to an integer for double rounding to cross it."""
        return F.floor((n * num + (den - 1)) / den).cast("bigint")

    # The gram sets feed three branches (frequencies, prefixes, candidates);
    # checkpointing them once keeps their upstream (catalog, Python text
    # normalization) from running three times and cuts the lineage.
    sized = _checkpointed(items.select(key, block, grams, F.size(grams).alias("_n")))
    freq = sized.select(F.explode(grams).alias("_g")).groupBy("_g").agg(F.count("*").alias("_f"))
    tokens = sized.select(key, F.explode(grams).alias("_g")).join(freq, "_g")
    ordered = tokens.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_f", "_g"))).alias("_o"))
    prefix_len = (F.col("_n") - at_least(F.col("_n")) + 1).cast("int")
    prefixed = sized.join(ordered, key).select(
        key, block, grams, "_n", F.explode(F.transform(F.slice("_o", 1, prefix_len), lambda s: s["_g"])).alias("_p")
    )
    a = prefixed.select(*[F.col(c).alias(f"{c}_a") for c in (key, block, grams, "_n", "_p")])
    b = prefixed.select(*[F.col(c).alias(f"{c}_b") for c in (key, block, grams, "_n", "_p")])
    cand = a.join(
        b,
        (F.col(f"{block}_a") == F.col(f"{block}_b"))
        & (F.col("_p_a") == F.col("_p_b"))
        & (F.col(f"{key}_a") < F.col(f"{key}_b"))
        & (F.col("_n_b") >= at_least(F.col("_n_a")))
        & (F.col("_n_a") >= at_least(F.col("_n_b"))),
    )
    inter = F.size(F.array_intersect(F.col(f"{grams}_a"), F.col(f"{grams}_b"))).cast("bigint")
    union = F.col("_n_a") + F.col("_n_b") - inter
    scored = cand.select(F.col(f"{key}_a").alias("id_a"), F.col(f"{key}_b").alias("id_b"), inter.alias("_i"), union.alias("_u"))
    kept = scored.where(F.col("_i") * den >= F.col("_u") * num).dropDuplicates(["id_a", "id_b"])
    return kept.select("id_a", "id_b", (F.col("_i") / F.col("_u")).alias("similarity"))


def near_duplicate_titles(spark: SparkSession, tables: str, threshold: float = THRESHOLD) -> DataFrame:
    """Same-day catalog titles whose normalized original titles share >= 80% of their 3-grams."""
    c = catalog(spark, tables).where(F.col("original_title").isNotNull() & F.col("release_date").isNotNull() & ~F.col("release_date").rlike(r"^\s*\z"))
    normed = c.select("id", "release_date", normalize_title("original_title").alias("norm"))
    items = normed.select("id", "release_date", char_trigrams("norm").alias("grams"))
    return similar_pairs(items, "id", "release_date", "grams", threshold)


def components(memberships: DataFrame, node: str = "id", group: str = "group", max_rounds: int | None = None) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    ``memberships`` has one row per (node, group). Returns ``node, component``
    where component is the smallest node of its component. Each round takes,
    per group, the smallest label of its members and gives it back to them,
    then jumps every label to its label's label, so chains shorten
    geometrically instead of one link per round. Hot groups are pre-aggregated
    map-side and their joins split by adaptive skew handling. The loop stops
    when a round changes no label (one count per round reaches the driver);
    ``max_rounds`` makes it an error to need more.
    """
    m = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    m = _checkpointed(m)
    labels = m.groupBy("g").agg(F.min("n").alias("l"))
    node_labels = _checkpointed(m.join(labels, "g").groupBy("n").agg(F.min("l").alias("c")))
    for _ in count() if max_rounds is None else range(max_rounds):
        g_labels = m.join(node_labels, "n").groupBy("g").agg(F.min("c").alias("gl"))
        updated = m.join(g_labels, "g").groupBy("n").agg(F.min("gl").alias("c2"))
        merged = node_labels.join(updated, "n").select("n", F.least("c", "c2").alias("c"))
        hop = merged.select(F.col("n").alias("c"), F.col("c").alias("cc"))
        jumped = merged.join(hop, "c", "left").select("n", F.least("c", F.coalesce("cc", "c")).alias("c"))
        nxt = _checkpointed(jumped)
        changed = nxt.join(node_labels.withColumnRenamed("c", "old"), "n").where(F.col("c") != F.col("old")).count()
        node_labels = nxt
        if changed == 0:
            return node_labels.select(F.col("n").alias(node), F.col("c").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def title_cluster_components(spark: SparkSession, tables: str) -> DataFrame:
    """Per id: its cluster (smallest id of its component) and the cluster's size.

    Links: same normalized original title and release year, or same poster path.
    Every id is a member of its own singleton group, so unlinked ids appear too.
    """
    d = deduped(spark, tables).select("id", "original_title", "release_date", "poster_path")
    norm = normalize_title("original_title")
    year = F.when(parse_date("release_date").isNotNull(), F.substring("release_date", 1, 4))
    title_key = F.when(norm.isNotNull() & (norm != "") & year.isNotNull(), F.concat(F.lit("t:"), year, F.lit(":"), norm))
    poster_key = F.when(F.col("poster_path").isNotNull() & (F.col("poster_path") != ""), F.concat(F.lit("p:"), F.col("poster_path")))
    self_key = F.concat(F.lit("i:"), F.col("id").cast("string"))
    groups = d.select("id", F.explode(F.array(self_key, title_key, poster_key)).alias("group")).where(F.col("group").isNotNull())
    comp = components(groups)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select("id", F.col("component").alias("cluster_id"), "cluster_size")


def jaccard(a: set, b: set) -> float:
    """Plain Jaccard similarity, for checks."""
    if not a and not b:
        return 1.0
    return len(a & b) / len(a | b)


def prefix_length(n: int, threshold: float = THRESHOLD) -> int:
    """Prefix size that any set of size n at Jaccard >= threshold must share."""
    frac = Fraction(threshold).limit_denominator(10_000)
    return n - -(-n * frac.numerator // frac.denominator) + 1
