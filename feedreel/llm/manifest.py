"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

The rows of a group are the leaves of a tree, by ascending key. Their places come
from bitmaps: the keys of a group are bits, merged per 64 keys, and a directory
holds the number of bits before each word. A key's place is that number plus the
bits below its own, so no row is ever sorted. Up to 16 digests then meet in the
slots of their parent, level by level; the groups' own roots are the leaves of one
last tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedreel.llm.columns import written

FANOUT = 16
BLOCK_BITS = 10
"""Words of a bitmap are counted in blocks of 2 ** 10, these in blocks of blocks, and so on: no window is longer."""
PATH = "array<struct<left:string,right:string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*fields: Column) -> Column:
    """SHA-256 of the fields one after the other: byte count, colon and value of each, `-` for NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def sum_before(counts: DataFrame, lowest: int, highest: int) -> DataFrame:
    """(tree, at, n) with `before`, the sum of n over the smaller places of a tree; all places lie within the bounds."""
    if highest - lowest < 1 << BLOCK_BITS:
        return counts.withColumn("before", F.sum("n").over(Window.partitionBy("tree").orderBy("at")) - F.col("n"))
    blocks = counts.withColumn("block", F.shiftright("at", BLOCK_BITS))
    totals = blocks.groupBy("tree", F.col("block").alias("at")).agg(F.sum("n").alias("n"))
    above = sum_before(totals, lowest >> BLOCK_BITS, highest >> BLOCK_BITS).select("tree", F.col("at").alias("block"), F.col("before").alias("above"))
    inside = F.sum("n").over(Window.partitionBy("tree", "block").orderBy("at")) - F.col("n")
    return blocks.withColumn("inside", inside).join(above, ["tree", "block"]).select("tree", "at", "n", (F.col("inside") + F.col("above")).alias("before"))


def find_places(leaves: DataFrame) -> DataFrame:
    """`leaves` (tree, key, ...) with `place`, the number of smaller keys in the tree, and `n`, that of all its keys.

    Equal keys share a place.
    """
    word, bit = "shiftright(key, 6)", "cast(key & 63 as int)"
    bitmap = written(leaves.groupBy("tree", F.expr(word).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits")), "bitmaps")
    lowest, highest = bitmap.agg(F.min("at"), F.max("at")).first()
    filled = bitmap.select("tree", "at", F.bit_count("bits").cast("long").alias("n"))
    directory = sum_before(filled, lowest or 0, highest or 0).select("tree", "at", "before")
    ranks = bitmap.join(directory, ["tree", "at"]).join(filled.groupBy("tree").agg(F.sum("n").alias("n")), "tree")
    below = F.expr(f"before + bit_count(bits & ~shiftleft(-1L, {bit}))").cast("long")
    return leaves.withColumn("at", F.expr(word)).join(ranks, ["tree", "at"]).withColumn("place", below).drop("at", "bits", "before")


def grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The roots (tree, root) of the trees over nodes (tree, place, n, digest), and the levels in between.

    n is the number of nodes of the tree. A level holds each parent with its slots:
    (tree, place, n, slots, digest). Of nodes that share a place, the smallest digest counts.
    """
    slot = F.pmod("place", F.lit(FANOUT))
    slots = F.array_compact(F.array(*(F.min(F.when(slot == i, F.col("digest"))) for i in range(FANOUT))))
    roots, levels = [], []
    while True:
        roots.append(nodes.where("n = 1").groupBy("tree").agg(F.min("digest").alias("root")))
        parent = F.expr(f"place div {FANOUT}").alias("place"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n")
        parents = nodes.where("n > 1").groupBy("tree", *parent).agg(slots.alias("slots"))
        parents = written(parents.withColumn("digest", F.sha2(F.array_join("slots", ""), 256)), "level")
        if parents.isEmpty():
            return written(reduce(DataFrame.unionByName, roots), "roots"), levels
        levels.append(parents)
        nodes = parents


def beside(slots: Column, slot: Column) -> Column:
    """What stands left and right of one slot in the text that its parent digests."""
    left = F.array_join(F.slice(slots, F.lit(1), slot.cast("int")), "")
    right = F.array_join(F.slice(slots, slot.cast("int") + 2, F.lit(FANOUT)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def add_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """`leaves` (tree, place, ...) with `path`, the steps from each leaf to the root of its tree."""
    nothing = F.array().cast(PATH)
    if not levels:
        return leaves.withColumn("path", nothing)
    nodes = None
    for level in reversed(levels):
        tops = level.where("n = 1").select("tree", "place", nothing.alias("path"))
        nodes = tops if nodes is None else nodes.unionByName(tops)
        parents = level.select("tree", "place", "slots").join(nodes, ["tree", "place"])
        each = parents.select("*", F.posexplode("slots").alias("slot", "child"))
        nodes = each.select("tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), F.concat(F.array(beside(F.col("slots"), F.col("slot"))), "path").alias("path"))
    lowest = parents.select("tree", F.col("place").alias("parent"), "slots", F.col("path").alias("higher"))
    joined = leaves.withColumn("parent", F.expr(f"place div {FANOUT}")).join(lowest, ["tree", "parent"], "left")
    whole = F.concat(F.array(beside(F.col("slots"), F.pmod("place", F.lit(FANOUT)))), "higher")
    return joined.withColumn("path", F.coalesce(whole, nothing)).drop("parent", "slots", "higher")


def number_trees(roots: DataFrame) -> DataFrame:
    """`roots` (tree, ...) with `place`, the number of trees whose name sorts before.

    Each part of a sorted table numbers its own rows; only the parts' sizes are summed up.
    """
    rows = written(roots.repartitionByRange("tree").sortWithinPartitions("tree").withColumn("row", F.monotonically_increasing_id()), "trees")
    part, row = F.expr("shiftright(row, 33)"), F.expr("row & ((1L << 33) - 1)")
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.withColumn("part", part).join(F.broadcast(before), "part").withColumn("place", row + F.col("before")).drop("part", "row", "before")


def build_manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """`rows` with `subroot`, `root` and `path`, the steps from the leaf to the root (`fold`, `proof`).

    `leaf` is a digest as text. Groups are ordered by name, NULL first. All columns of
    `rows` are stored, so hand over only those needed; names that clash are replaced. A key
    has one place in its group: of rows that share it, the smallest leaf holds the place, and
    the other leaves don't fold to the root. Rows with a NULL key or leaf take no part: they
    come back with NULL in the new columns.
    """
    own = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    # NULL sorts before every name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = written(rows.select(tree, F.col(key).cast("long").alias("key"), F.col(leaf).alias("digest"), F.struct(*own).alias("row")), "leaves")
    known = "key is not null and digest is not null"
    placed = written(find_places(leaves.where(known)), "places")
    roots, levels = grow(placed)
    trees = number_trees(roots)
    total = trees.count()
    top, top_levels = grow(trees.select(F.lit("").alias("tree"), "place", F.lit(total).cast("long").alias("n"), F.col("root").alias("digest")))
    root = top.first()
    to_root = add_paths(trees.withColumnRenamed("tree", "name").withColumn("tree", F.lit("")), top_levels)
    to_root = written(to_root.select(F.col("name").alias("tree"), F.col("root").alias("subroot"), F.col("path").alias("above")), "groups")
    proven = add_paths(placed.select("tree", "place", "row"), levels).join(to_root, "tree")
    root = F.lit(root and root["root"]).cast("string")
    proven = proven.select("row.*", "subroot", root.alias("root"), F.concat("path", "above").alias("path"))
    nothing = F.lit(None).cast("string")
    return proven.unionByName(leaves.where(f"not ({known})").select("row.*", nothing.alias("subroot"), nothing.alias("root"), F.lit(None).cast(PATH).alias("path")))


def proof(path: Column) -> Column:
    """The digests beside the path, from the leaf to the root, as one text."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it equals the manifest's only for the leaf that was stored."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def tampered_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its proof, and whether a copy still verifies of which every fifth text was put in lower case."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.col("text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", digest(*head, text).alias("leaf"), F.when(changed, digest(*head, F.translate(text, UPPER, LOWER))).alias("tampered"))
    found = build_manifest(leaves)
    folded = found.withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(proof(F.col("path")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
