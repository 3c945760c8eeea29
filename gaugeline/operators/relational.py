"""Skew-tolerant joins, group aggregates and rankings."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.workspace import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join. Each join key column appears once in the output."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def left_join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join an aggregate that has one row per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle. A plain join would prevent that by reusing the aggregate's partitioning; a null-safe
    join does not.
    """
    return join_matching_nulls(df, aggregate_df.dropna(subset=list(keys)), keys)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], lazy: bool = False, **aggregates: Column
) -> DataFrame:
    """Add the named group-level aggregates to each row. Null keys also form groups.

    The input is materialized once and partially aggregated map-side, and skewed keys can be split
    when the totals are joined back. With ``lazy``, no job may be triggered yet, so a window
    computes the aggregates in one pass, at the cost of sending each group to a single task.
    """
    if lazy:
        group_window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )
    df = materialize(df)
    group_totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_matching_nulls(df, group_totals, keys)


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight: Column | None = None,
) -> DataFrame:
    """Rank rows within groups of any size.

    Adds ``offset``, the cumulative weight of the group's preceding rows in ``order``, and
    ``group_weight``, the group's total weight. Weights default to 1. ``order`` must have no ties.

    Rows are split into range partitions of similar size. Each partition is ranked independently
    and then offset by the preceding partitions' weight, so only one total per partition is sent
    to a single task.
    """
    weight = F.lit(1) if weight is None else weight
    # A sum recomputed after a failure can differ in its last bit and move to another partition.
    partitioned = materialize(
        materialize(df)
        .repartitionByRange(*keys, *order)
        .withColumns({"_range": F.spark_partition_id(), "_weight": weight})
    )
    group_window = Window.partitionBy(*keys)
    partition_offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_shift"),
            F.sum("_weight").over(group_window).alias("group_weight"),
        )
    )
    running_total = F.sum("_weight").over(
        Window.partitionBy(*keys, "_range").orderBy(*order)
    )
    ranked = partitioned.withColumn("offset", running_total - F.col("_weight"))
    return (
        join_matching_nulls(ranked, partition_offsets, [*keys, "_range"])
        .withColumn("offset", F.col("offset") + F.col("_shift"))
        .drop("_range", "_weight", "_shift")
    )


def salted_join(
    salted_side: DataFrame,
    replicated_side: DataFrame,
    key: str,
    salt: str,
    partitions: int | None = None,
) -> DataFrame:
    """Perform a salted many-to-many inner join with a per-key number of salt values.

    Both sides must have a ``lanes`` column holding that number, which must depend only on the key.
    Each ``salted_side`` row gets one salt value from a hash of its ``salt`` column, and each
    ``replicated_side`` row is replicated for every salt value. Set ``partitions`` when the output
    is much larger than the input, as AQE would otherwise coalesce partitions too aggressively.
    """
    num_salts = F.col("lanes").cast("int")

    def repartition_with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        repartition_args = (
            [key, "_lane"] if partitions is None else [partitions, key, "_lane"]
        )
        return (
            df.withColumn("_lane", salt_expr)
            .drop("lanes")
            .repartition(*repartition_args)
        )

    left = repartition_with_salt(salted_side, F.pmod(F.hash(salt), num_salts))
    right = repartition_with_salt(
        replicated_side, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left.join(right.hint("merge"), [key, "_lane"]).drop("_lane")
