"""Test data builders. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.frames import create_local_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "rank",
    "size",
    "sequence",
    "set_id",
    "label",
    "draw",
    "term",
    "weight",
    "a.b",
)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that collide with internal column names."""
    return (
        create_local_df(spark, rows, schema)
        .coalesce(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def random_words(
    rng: Random, count: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: Random, count: int, **options: str) -> str:
    return " ".join(random_words(rng, count, **options))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
