"""Key salting for skewed joins and groupings, without relying on adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.frames import BROADCAST_ROWS
from candlemill.runtime import materialize_as_table

SALT_COLUMN = "_salt"
ROWS_PER_SALT = 200_000
BROADCAST_BYTES = 10 << 20


def salted(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both DataFrames so they can be joined or cogrouped on the keys and the salt.

    Each hot key in ``skewed_df`` is spread over a number of salts proportional to its row count, and its rows in
    ``other_df`` are replicated for each salt. The number of hot keys is capped, so a key left out by the cap holds at
    most ``1 / BROADCAST_ROWS`` of the rows. Row ids are materialized so that task retries assign the same salts.
    """
    indexed_df = materialize_as_table(
        skewed_df.withColumn(SALT_COLUMN, F.monotonically_increasing_id())
    )
    hot_keys = _find_hot_keys(indexed_df, keys)
    return _with_salt(indexed_df, keys, hot_keys, F.xxhash64(SALT_COLUMN)), _with_salt(
        other_df, keys, hot_keys
    )


def join_pair_endpoints(
    pairs: DataFrame, endpoints: dict[str, str], nodes: DataFrame, key: str
) -> DataFrame:
    """Join distinct ``pairs`` to ``nodes`` on both endpoints, handling skew when one node appears in most pairs.

    ``endpoints`` maps the two columns that hold a node's ``key`` to the output structs for its remaining columns.
    Hot nodes are replicated across salts, and each pair is salted by the hash of its other endpoint. Pairs with an
    unmatched endpoint are dropped.
    """
    joined, (left, right) = materialize_as_table(pairs), endpoints
    hot_keys = _find_hot_keys(
        joined.select(F.explode(F.array(left, right)).alias(key)), [key]
    )
    node_structs = nodes.select(key, F.struct(*nodes.drop(key).columns))
    replicated_nodes = _with_salt(node_structs, [key], hot_keys)
    for endpoint, other_endpoint in ((left, right), (right, left)):
        salted_pairs = _with_salt(
            joined, [endpoint], hot_keys, F.xxhash64(other_endpoint)
        )
        joined = salted_pairs.join(
            replicated_nodes.toDF(endpoint, endpoints[endpoint], SALT_COLUMN),
            [endpoint, SALT_COLUMN],
        ).drop(SALT_COLUMN)
    return joined.select(*pairs.columns, *endpoints.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a possibly skewed DataFrame to a lookup table with few rows per key.

    ``lookup_df`` is scanned to estimate its size, so it should be cheap to read twice. It is broadcast up to
    ``BROADCAST_BYTES``; above that, a salted sort-merge join is used. Join keys must have the same types on both sides.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * (
        len(lookup_df.columns) + 4
    )
    if (lookup_df.select(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return df.join(lookup_df.hint("broadcast"), list(keys), how)
    df, lookup_df = salted(df, lookup_df, keys)
    return df.join(lookup_df.hint("merge"), [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that needs multiple salts, capped at the broadcast row limit."""
    salt_counts = df.groupBy(F.xxhash64(*keys).alias("_common")).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    return materialize_as_table(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(BROADCAST_ROWS)
    )


def _with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, draw: Column | None = None
) -> DataFrame:
    """Salt each row with ``draw`` modulo its key's salt count, or replicate it for every salt if ``draw`` is None."""
    n_salts = F.coalesce("_salts", F.lit(1))
    salt = (
        F.explode(F.sequence(F.lit(0), n_salts - 1))
        if draw is None
        else F.pmod(draw, n_salts)
    )
    joined = df.join(
        hot_keys.hint("broadcast"), F.xxhash64(*keys) == F.col("_common"), "left"
    )
    return joined.withColumn(SALT_COLUMN, salt).drop("_common", "_salts")
