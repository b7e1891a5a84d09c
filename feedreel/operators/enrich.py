"""Decoding arrays of lookup codes into names.

Two strategies give the same result:

* ``map``: when the lookup is small (its size is checked against a bound), it
  is folded into one map literal and each array is translated in place with
  ``transform``. No join, no shuffle, no regrouping.
* ``join``: for a lookup of any size, explode the codes with their position,
  left-join the lookup on the code, and fold the names back per key in code
  order. The join is left to Catalyst/AQE (broadcast when the lookup turns out
  small at run time, otherwise a shuffle join whose skewed codes AQE splits);
  the fold is one aggregation on the row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedreel.operators.reshape import explode_codes
from feedreel.presets import EMPTY, LIST_SEP

# Largest lookup folded into a map literal; bigger lookups are joined.
MAP_LOOKUP_LIMIT = 10_000


def join_dimension(df: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Left equi-join; rows whose key is NULL or unknown keep NULL lookup columns."""
    return df.join(dim, df[key] == dim[dim_key], "left").drop(dim[dim_key])


def join_spread(df: DataFrame, dim: DataFrame, key: str, share: float = 0.02, salts: int = 32) -> DataFrame:
    """Left equi-join on ``key``, which no two rows of ``dim`` share, with the rows of frequent keys spread over many tasks.

    A key is frequent when it holds at least ``share`` of all rows, so there are at
    most ``1 / share`` of them. Their rows are dealt over ``salts`` copies of their
    lookup row; rows without a key are dealt out too, as nothing matches them.
    """
    counts = df.groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    frequent = [r[0] for r in counts.where((F.col("count") >= F.lit(share) * total) & F.col(key).isNotNull()).select(key).collect()]
    hot = F.col(key).isin(frequent) if frequent else F.lit(False)
    dealt = F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int")
    salted = df.withColumn("_salt", F.when(hot | F.col(key).isNull(), dealt).otherwise(0))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(dim.withColumn("_salt", F.explode(copies)), [key, "_salt"], "left").drop("_salt")


def lookup_map(dim: DataFrame, key: str, label: str, limit: int = MAP_LOOKUP_LIMIT) -> Column | None:
    """The lookup as a map literal, or None when it has more than ``limit`` rows.

    Only a lookup whose size has just been checked is brought to the driver.
    A key listed twice has its first name in alphabetical order.
    """
    rows = dim.select(key, label).where(F.col(key).isNotNull()).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    pairs = {}
    for r in rows:
        if r[0] not in pairs or (r[1] is not None and (pairs[r[0]] is None or r[1] < pairs[r[0]])):
            pairs[r[0]] = r[1]
    if not pairs:
        return F.create_map().cast("map<bigint,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(k).cast("bigint") for k in pairs]),
        F.array(*[F.lit(v).cast("string") for v in pairs.values()]),
    )


def names_from_map(codes: Column, mapping: Column) -> Column:
    """Array of known names in code order; unknown codes skipped, repeats kept."""
    names = F.transform(codes, lambda c: F.when(c.isNotNull(), F.try_element_at(mapping, c)))
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>"))


def unknown_count(codes: Column, mapping: Column) -> Column:
    """How many elements of ``codes`` the lookup does not know (0 for NULL)."""
    misses = F.filter(codes, lambda c: c.isNull() | F.try_element_at(mapping, c).isNull())
    return F.when(codes.isNull(), 0).otherwise(F.size(misses)).cast("int")


def label_text(labels: Column, sep: str = LIST_SEP, empty: str = EMPTY) -> Column:
    joined = F.concat_ws(sep, labels)
    return F.when(joined == "", F.lit(empty)).otherwise(joined)


def ordered_labels(label: str, position: str) -> Column:
    """Aggregate: the non-NULL ``label`` values of a group ordered by ``position``."""
    pairs = F.array_sort(F.collect_list(F.when(F.col(label).isNotNull(), F.struct(F.col(position).alias("p"), F.col(label).alias("l")))))
    return F.transform(pairs, lambda s: s["l"])


def collect_labels(bridge: DataFrame, keys: list[str], label: str, position: str, output: str = "labels") -> DataFrame:
    """Fold bridge rows into one ordered list of non-NULL labels per key ([] if none)."""
    return bridge.groupBy(*keys).agg(ordered_labels(label, position).alias(output))


def decode_codes(
    df: DataFrame,
    column: str,
    dim: DataFrame,
    key: str,
    dim_key: str = "id_cat",
    dim_label: str = "category",
    output: str = "labels",
    unknown: str | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Add ``output``: the array of names of ``column``'s codes, in code order.

    ``key`` must identify a row of ``df``. ``unknown``, if given, names an int
    column counting the codes the lookup lacks. ``strategy`` is ``map``,
    ``join`` or ``auto`` (map literal when the lookup is small enough).
    """
    mapping = None
    if strategy in ("auto", "map"):
        mapping = lookup_map(dim, dim_key, dim_label)
        if mapping is None and strategy == "map":
            raise ValueError(f"lookup has more than {MAP_LOOKUP_LIMIT} rows; use the join strategy")
    if mapping is not None:
        out = df.withColumn(output, names_from_map(F.col(column), mapping))
        if unknown:
            out = out.withColumn(unknown, unknown_count(F.col(column), mapping))
        return out

    bridge = explode_codes(df.select(key, column), column, "_code", "_pos").drop(column)
    names = dim.groupBy(F.col(dim_key).alias("_code")).agg(F.min(dim_label).alias("_label"))
    joined = join_spread(bridge, names, "_code")
    aggs = [ordered_labels("_label", "_pos").alias(output)]
    if unknown:
        aggs.append(F.count_if(F.col("_pos").isNotNull() & F.col("_label").isNull()).cast("int").alias(unknown))
    folded = joined.groupBy(key).agg(*aggs)
    return df.join(folded, key, "left")
