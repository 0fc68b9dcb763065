"""DuckDB SQL fragments shared by the ``*_sql`` modules. They depend on the Spark code only for column names."""

from collections.abc import Callable, Iterable

from candlemill.assets import ASSET_CLASSES, AssetClass
from candlemill.sources.tables import DOUBLE, Table

RUN_DATE = "'20250819'"
IS_SIGNAL = "(isfinite(prediction) AND prediction >= 0.94::DOUBLE)"
SYMBOL_LINES = f"coalesce(string_agg('- ' || symbol, chr(10) ORDER BY symbol) FILTER ({IS_SIGNAL}), '')"


def parse_date(date_key: str) -> str:
    """Return SQL that parses a YYYYMMDD key as a date, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({date_key}, '[1-9][0-9]{{7}}') THEN try_strptime({date_key}, '%Y%m%d')::DATE END"


def real(value: str) -> str:
    """Return SQL that replaces a non-finite value with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number(text: str) -> str:
    """Return SQL that parses a decimal string as a double, or yields null if it is invalid or non-finite."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {real(f'try_cast({text} AS DOUBLE)')} END"


def all_finite(columns: Iterable[str]) -> str:
    """Return a SQL predicate that checks that all columns are finite."""
    return " AND ".join(f"isfinite({name})" for name in columns)


def sanitized_columns(table: Table) -> str:
    """Return a select list of the table's columns, with non-finite values replaced by null."""
    return ", ".join(
        f"{real(name)} AS {name}" if data_type == DOUBLE else name
        for name, data_type in table.fields.items()
    )


def upsert_sql(table: Table, source_query: str) -> str:
    """Return a query for the table's contents after upserting the rows of ``source_query`` by key."""
    return f"""
        WITH new_rows AS ({source_query})
        FROM new_rows UNION ALL BY NAME FROM {table.name} ANTI JOIN new_rows USING ({", ".join(table.key)})
    """


def union_by_name(queries: Iterable[str]) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


def union_asset_classes(
    build_query: Callable[[AssetClass], str],
    assets: Iterable[AssetClass] = ASSET_CLASSES,
) -> str:
    """Union one query per asset class, adding the asset class code as ``type``."""
    return union_by_name(
        f"SELECT '{asset.code}' AS type, * FROM ({build_query(asset)})"
        for asset in assets
    )
