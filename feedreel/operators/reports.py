"""Profiles, duplicate checks, rollups and label statistics.

Every aggregate here is a hash aggregation with a partial (map-side) step, so a
hot group costs one pre-aggregated row per map task in the shuffle. Totals used
as denominators are scalar subqueries, computed once, never a cross join or a
window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedreel.functions.columns import is_missing


def profile_missing(df: DataFrame, columns: Sequence[str] | None = None, tokens: tuple[str, ...] = ("None", "NULL"), long: bool = False) -> DataFrame:
    """Count missing cells of every column in one pass (see ``is_missing``).

    Wide form: one row, one bigint per column. Long form: one row per column
    with ``column_name``, ``data_type``, ``missing`` and the table's ``rows``.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    columns = list(columns or df.columns)
    counts = [F.count_if(is_missing(c, types[c], tokens)).alias(c) for c in columns]
    if not long:
        return df.agg(*counts)
    wide = df.agg(*counts, F.count("*").alias("_rows"))
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(types[c].simpleString()).alias("data_type"), F.col(c).alias("missing"))
                    for c in columns
                ]
            )
        ).alias("s"),
        F.col("_rows").alias("rows"),
    )
    return stacked.select("s.column_name", "s.data_type", "s.missing", "rows")


def duplicate_values(df: DataFrame, column: str, count_name: str = "titles", min_count: int = 2) -> DataFrame:
    """Values of ``column`` held by at least ``min_count`` rows (NULL is one value)."""
    return df.groupBy(column).agg(F.count("*").alias(count_name)).where(F.col(count_name) >= min_count)


def distinct_keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias)).distinct()


def rollup_counts(df: DataFrame, columns: Sequence[str], count_name: str = "COUNT", min_count: int = 2) -> DataFrame:
    """Counts per group and a grand total (NULL keys), keeping counts >= ``min_count``.

    The total counts every row, including the groups the filter hides.
    """
    return df.rollup(*columns).agg(F.count("*").alias(count_name)).where(F.col(count_name) >= min_count)


def order_by_count(df: DataFrame, count: str = "COUNT", ties: Sequence[str | Column] = ()) -> DataFrame:
    return df.orderBy(F.col(count).desc(), *ties)


def distinct_labels(df: DataFrame, labels: str, output: str = "category", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and distinct label it carries; rows without labels vanish."""
    return df.select(*keep, F.explode(F.array_distinct(labels)).alias(output))


def label_counts(df: DataFrame, labels: str, key_count: str = "titles", share: str = "share") -> DataFrame:
    """Rows per distinct non-NULL label, and that count over all rows of ``df``.

    Every row also counts for a NULL label, which gives the total in the same pass;
    the window runs over the finished counts, one row per label.
    """
    known = F.filter(F.coalesce(labels, F.array()), lambda x: x.isNotNull())
    counts = df.select(F.explode(F.array_append(F.array_distinct(known), F.lit(None))).alias("category")).groupBy("category").agg(F.count("*").alias(key_count))
    total = F.max(F.when(F.col("category").isNull(), F.col(key_count))).over(Window.partitionBy(F.lit(0)))
    return counts.select("category", key_count, (F.col(key_count) / total).alias(share)).where(F.col("category").isNotNull())


def label_pairs(labels: Column) -> Column:
    """All unordered pairs of distinct labels of one row, smaller label first.

    Bounded by the square of one row's label count, never by a group of rows.
    """
    a = F.array_sort(F.array_distinct(labels))
    n = F.size(a)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(F.slice(a, i + 1, F.greatest(n - i, F.lit(1))), lambda b: F.struct(F.element_at(a, i).alias("genre_a"), b.alias("genre_b"))),
        )
    )


def pair_counts(df: DataFrame, labels: str, count_name: str = "titles") -> DataFrame:
    pairs = df.select(F.explode(label_pairs(F.col(labels))).alias("p")).where(F.col("p.genre_a") < F.col("p.genre_b"))
    return pairs.groupBy("p.genre_a", "p.genre_b").agg(F.count("*").alias(count_name))


def top_n_per_group(df: DataFrame, group: str, order_by: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group; ``row_number() <= n`` gets a partial
    ``WindowGroupLimit`` before the shuffle, so a hot group ships at most ``n``
    rows per map task."""
    w = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
