import pytest

from candlemill.operators import salting
from candlemill.operators.salting import (
    SALT_COLUMN,
    join_pair_endpoints,
    join_lookup,
    salted,
)
from tests.samples import collect_sorted_rows


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 50)
    return spark.range(900, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4L WHEN 1 THEN id END AS key"
    )


def test_only_hot_keys_are_salted(spark, skewed):
    salted_df, replicated_df = salted(skewed, spark.range(10).toDF("key"), ["key"])
    assert (
        max(
            count
            for (count,) in collect_sorted_rows(
                salted_df.groupBy("key", SALT_COLUMN).count(), "count"
            )
        )
        < 100
    )
    assert collect_sorted_rows(
        replicated_df.groupBy("key").count().filter("count > 1")
    ) == [(4, 7)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_salted_and_matches_plain_join(
    spark, skewed, monkeypatch, capsys, how
):
    lookup_df = spark.range(500).selectExpr(
        "id AS key", "repeat('x', int(id)) AS value"
    )
    expected = collect_sorted_rows(skewed.join(lookup_df, "key", how))
    for broadcast_threshold, is_salted in [(200_000, False), (100_000, True)]:
        monkeypatch.setattr(salting, "BROADCAST_BYTES", broadcast_threshold)
        joined_df = join_lookup(skewed, lookup_df, ["key"], how)
        joined_df.explain()
        assert (SALT_COLUMN in capsys.readouterr().out) == is_salted
        assert collect_sorted_rows(joined_df) == expected


def test_join_pair_endpoints_spreads_hot_key_across_partitions(
    spark, monkeypatch, configure, as_on_a_cluster
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    edges_df = spark.range(1, 601).selectExpr("id AS one", "0L AS other")
    nodes_df = spark.range(600).selectExpr("id", "-id AS value")
    joined_df = join_pair_endpoints(
        edges_df.union(edges_df.select("other", "one")),
        {"one": "a", "other": "b"},
        nodes_df,
        "id",
    )
    rows = joined_df.selectExpr(
        "one", "other", "a.value", "b.value", "spark_partition_id()"
    ).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        p for n in range(1, 600) for p in [(n, 0, -n, 0), (0, n, 0, -n)]
    )
    partition_ids = [row[4] for row in rows if row.other == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3
