"""Test data builders. All symbols, prices and responses are synthetic."""

import datetime as dt
import json
import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.assets import LOGISTIC, AssetClass
from candlemill.frames import create_local_df
from candlemill.sources.tables import Table

FIRST_DAY = dt.date(2024, 1, 1)
NOON = dt.datetime(2024, 12, 31, 12)


class Bar(NamedTuple):
    symbol: str
    date: dt.date
    open: float
    high: float
    low: float
    close: float
    volume: float


class LandingFolder:
    """Writes rows to a landing directory as Parquet, one file per call, with increasing modification times."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._files = 0

    def add(
        self, table: Table, rows: Iterable[Sequence | dict], without: Sequence[str] = ()
    ) -> None:
        """Write rows given as dicts or as sequences in column order. Missing values default to null."""
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(table.columns, row, strict=False))
            )
            for row in rows
        ]
        self._files += 1
        file = Path(self.path, f"{table.name}.parquet", f"{self._files:04d}.parquet")
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)).drop_columns(
                list(without)
            ),
            file,
        )
        mtime = NOON.timestamp() + self._files
        os.utime(file, (mtime, mtime))


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(int(offset))


def key(offset: int) -> str:
    return day(offset).strftime("%Y%m%d")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def random_walk(symbol: str, day_offsets: Iterable[int], seed: int = 0) -> list[Bar]:
    """Generate random-walk bars for the given days, rounding prices so that ties occasionally occur."""
    rng = np.random.default_rng(seed)
    close = 50.0
    bars = []
    for offset in day_offsets:
        open_price = close
        close = round(close * (1 + rng.normal(0, 0.02)), 1)
        high = max(open_price, close) + rng.integers(4) / 10
        low = min(open_price, close) - rng.integers(4) / 10
        bars.append(
            Bar(
                symbol,
                day(offset),
                open_price,
                high,
                low,
                close,
                100.0 * rng.integers(50),
            )
        )
    return bars


def make_bars_df(spark: SparkSession, bars: Iterable[Bar]) -> DataFrame:
    schema = "symbol string, date date, open double, high double, low double, close double, volume double"
    return create_local_df(spark, bars, schema)


def make_history_rows(
    bars: Iterable[Bar], fetch_id: int, fetched_at: dt.datetime = NOON
) -> list[tuple]:
    """Convert bars to raw rows in the stock provider's format."""
    return [
        (
            fetch_id,
            bar.symbol,
            dt.datetime.combine(bar.date, dt.time()),
            *bar[2:],
            fetched_at,
        )
        for bar in bars
    ]


def make_candle(bar: Bar) -> list:
    open_time_ms = (bar.date - dt.date(1970, 1, 1)).days * 86_400_000
    return [
        open_time_ms,
        *(str(float(value)) for value in bar[2:]),
        open_time_ms + 86_399_999,
        "1",
        3,
        "1",
        "1",
        "0",
    ]


def candle_response(bars: Sequence[Bar], fetch_id: int) -> tuple:
    """Build a raw exchange response row from one coin's bars."""
    return (
        fetch_id,
        f"{bars[0].symbol}USDT",
        NOON,
        json.dumps([make_candle(bar) for bar in bars]),
    )


def instrument(
    coin: str,
    tick: str | None = "0.00001",
    lot: Sequence = ("1", "1", "9000000"),
    **changes,
) -> dict:
    """Build an instrument that passes the penny coin screen by default."""
    filters = [
        {"filterType": "PRICE_FILTER", "tickSize": tick},
        {
            "filterType": "LOT_SIZE",
            **dict(zip(("minQty", "stepSize", "maxQty"), lot, strict=False)),
        },
    ]
    defaults = {
        "status": "TRADING",
        "quoteAsset": "USDT",
        "isSpotTradingAllowed": True,
        "filters": filters,
    }
    return {"symbol": f"{coin}USDT", **defaults, **changes}


def make_instrument_page(
    fetch_id: int, week: int, *instruments: dict, body: str | None = None
) -> tuple:
    return (
        fetch_id,
        NOON + dt.timedelta(weeks=week),
        body or json.dumps({"symbols": instruments}),
    )


def make_logistic_run(
    asset: AssetClass,
    version: int,
    stage: str,
    intercept: float = 0.0,
    coef: float = 0.0,
) -> dict:
    """Build a model registry row with the same coefficient for every feature."""
    return {
        "run_id": f"{asset.name}-{version}",
        "name": asset.models[LOGISTIC],
        "version": version,
        "stage": stage,
        "created_at": NOON,
        "intercept": intercept,
        "terms": [
            {"feature": name, "mean": 1.0, "scale": 20.0, "coef": coef}
            for name in asset.inputs
        ],
    }


def make_labelled_df(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Build a training DataFrame with feature columns ``x0``, ``x1``, etc., in at most three partitions."""
    table = {
        "symbol": [f"S{i % 37}" for i in range(len(y))],
        "date": [key(i // 37) for i in range(len(y))],
        "label": y.astype(np.int32),
        **dict(zip(input_names(x), x.T, strict=True)),
        **columns,
    }
    return spark.createDataFrame(pa.table(table)).coalesce(3)


def input_names(x: np.ndarray) -> list[str]:
    return [f"x{i}" for i in range(x.shape[1])]


def make_noisy_dataset(
    n_rows: int, n_features: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate features on very different scales and imbalanced labels that depend on the first two features."""
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n_rows, n_features))
    y = rng.random(n_rows) < 1 / (1 + np.exp(1 - 1.5 * z[:, 0] + z[:, 1]))
    return 3 + z * 10.0 ** np.arange(-1, n_features - 1), y.astype(int)
