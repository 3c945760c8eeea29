"""Tests for shared join and ranking operators against brute-force results."""

from collections import Counter

from pyspark.sql import functions as F

from gaugeline.operators import relational
from tests.compare import collect_tuples


def test_null_safe_full_join_matches_nulls_and_keeps_keys_from_both_sides(spark):
    left_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 1), ('', 2), ('a', 3) AS t(key, one)"
    )
    right_df = spark.sql("SELECT * FROM VALUES (NULL, 10), ('b', 30) AS t(key, other)")
    joined_df = relational.join_matching_nulls(left_df, right_df, ["key"], "full")
    assert collect_tuples(joined_df) == [
        ("", 2, None),
        ("a", 3, None),
        ("b", None, 30),
        (None, 1, 10),
    ]


def test_offsets_accumulate_across_range_partitions_of_skewed_group(large_spark):
    df = large_spark.range(600).selectExpr(
        "id", "if(id < 500, NULL, id % 3) AS key", "id % 7 AS size"
    )
    offsets_df = relational.with_offsets(df, ["key"], [F.desc("id")], F.col("size"))

    group_totals, offsets = Counter(), {}
    for row_id, key, size in reversed(collect_tuples(df)):
        offsets[row_id] = group_totals[key]
        group_totals[key] += size
    expected = [
        (row_id, offsets[row_id], group_totals[key])
        for row_id, key, _ in collect_tuples(df)
    ]
    assert collect_tuples(offsets_df, "id", "offset", "group_weight") == expected


def test_salted_join_matches_plain_join_and_distributes_skewed_key(large_spark):
    def create_skewed_df(num_rows: int, id_column: str):
        return large_spark.range(num_rows).selectExpr(
            f"id AS {id_column}",
            "if(id < 2, id, -1) AS key",
            "if(id < 2, 1, 12) AS lanes",
        )

    left_df = create_skewed_df(200, "one")
    right_df = create_skewed_df(9, "other")
    joined_df = relational.salted_join(
        left_df, right_df, "key", salt="one", partitions=4
    )

    assert collect_tuples(joined_df, "one", "other") == collect_tuples(
        left_df.join(right_df, "key"), "one", "other"
    )
    rows_per_partition = Counter(
        collect_tuples(joined_df.select(F.spark_partition_id().alias("task")))
    )
    assert max(rows_per_partition.values()) < 0.6 * sum(rows_per_partition.values())
