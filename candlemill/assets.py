"""Configuration for the three asset classes. Jobs are generic and read class-specific settings from here."""

import datetime as dt
from dataclasses import dataclass

from candlemill.errors import InvalidArgumentError
from candlemill.sources import tables
from candlemill.sources.tables import Table

LOGISTIC = "LOGISTIC"
DECISION_TREE = "DECISION_TREE"

# Input features for the stock and top-coin models.
TREND_INPUTS = (
    "price_change_ratio",
    "volume_mean_7_days_ratio",
    "volume_mean_20_days_ratio",
    "ma26_trend",
    "ma50_trend",
    "ma9_ma26_ratio",
    "ma9_ma50_ratio",
    "ma26_ma50_ratio",
    "macd",
    "macd_signal",
    "adx",
)

# Input features for the penny-coin model.
OSCILLATOR_INPUTS = (
    "price_change_ratio",
    "volume_mean_7_days_ratio",
    "volume_mean_20_days_ratio",
    "volume_mean_50_days_ratio",
    "ma7",
    "ma20",
    "ma50",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "stoch_k",
    "stoch_d",
    "adx",
    "mfi",
)

# Scoring either imputes a missing input with MISSING_INPUT, which saturates a logistic score, or skips the row.
SENTINEL = "sentinel"
SKIP = "skip"
MISSING_RULES = (SENTINEL, SKIP)
MISSING_INPUT = -1e11


@dataclass(frozen=True)
class CalendarDayLookback:
    """A window of ``days`` calendar days. Requires at least ``min_bars`` bars and a bar on the as-of date."""

    days: int
    min_bars: int

    def start(self, as_of_date: dt.date) -> dt.date:
        """Return the start date of the window ending on ``as_of_date``."""
        return as_of_date - dt.timedelta(self.days)


@dataclass(frozen=True)
class BarLookback:
    """A window of up to ``bars`` most recent bars, of any age. The feature row takes the latest bar's date."""

    bars: int
    days = None  # no time limit

    def start(self, as_of_date: dt.date) -> dt.date:
        """Return the earliest possible start date of the window ending on ``as_of_date``."""
        return dt.date.min


@dataclass(frozen=True, eq=False)
class AssetClass:
    """Feature engineering, training and scoring settings for one asset class."""

    name: str
    code: str  # the value of the `type` column
    history: Table  # raw responses in the landing zone
    bars: Table
    lookback: CalendarDayLookback | BarLookback
    features: Table
    inputs: tuple[str, ...]
    models: dict[str, str]  # model type -> registered model name
    relative_averages: bool = (
        False  # maN is close / moving average instead of the moving average itself
    )
    drops_outliers: bool = False
    replaces_whole_day: bool = (
        False  # a daily run overwrites all rows for its date instead of upserting
    )
    missing_rule: str = SKIP  # default; jobs can override it
    has_digest: bool = False

    def model_name(self, model_type: str) -> str:
        """Return this asset class's registered model name for ``model_type``."""
        if model_type not in self.models:
            raise InvalidArgumentError(
                f"{self.name} has no {model_type!r} model; choose from {', '.join(self.models)}"
            )
        return self.models[model_type]

    def rule_for_missing(self, override: str | None) -> str:
        """Return the missing-input rule: ``override`` if given, otherwise this asset class's default."""
        if override is not None and override not in MISSING_RULES:
            raise InvalidArgumentError(
                f"unknown rule {override!r} for missing inputs; choose from {', '.join(MISSING_RULES)}"
            )
        return override or self.missing_rule


STOCK = AssetClass(
    name="STOCK",
    code="1",
    history=tables.STOCK_HISTORY,
    bars=tables.STOCK_BARS,
    lookback=CalendarDayLookback(days=200, min_bars=100),
    features=tables.STOCK_FEATURE,
    inputs=TREND_INPUTS,
    models={LOGISTIC: "StockLogisticRegression", DECISION_TREE: "StockDecisionTree"},
    drops_outliers=True,
    replaces_whole_day=True,
    missing_rule=SENTINEL,
    has_digest=True,
)
TOP_COIN = AssetClass(
    name="TOP_COIN",
    code="2",
    history=tables.CANDLE_PAYLOADS,
    bars=tables.COIN_BARS,
    lookback=BarLookback(bars=150),
    features=tables.TOP_COIN_FEATURE,
    inputs=TREND_INPUTS,
    models={LOGISTIC: "TopCoinLogisticRegression"},
)
PENNY_COIN = AssetClass(
    name="PENNY_COIN",
    code="3",
    history=tables.CANDLE_PAYLOADS,
    bars=tables.COIN_BARS,
    lookback=BarLookback(bars=150),
    features=tables.PENNY_COIN_FEATURE,
    inputs=OSCILLATOR_INPUTS,
    models={LOGISTIC: "PennyCoinLogisticRegression"},
    relative_averages=True,
    drops_outliers=True,
)
ASSET_CLASSES = (STOCK, TOP_COIN, PENNY_COIN)
ALL_CLASSES = ",".join(asset.name for asset in ASSET_CLASSES)


def get_asset_class(name: AssetClass | str) -> AssetClass:
    """Look up an asset class by name."""
    if isinstance(name, AssetClass):
        return name
    for asset in ASSET_CLASSES:
        if asset.name == name.strip():
            return asset
    raise InvalidArgumentError(
        f"unknown asset class {name!r}; choose from {', '.join(a.name for a in ASSET_CLASSES)}"
    )


def parse_asset_classes(names: str) -> list[AssetClass]:
    """Parse a comma-separated list of asset classes, removing duplicates and preserving order."""
    return list(dict.fromkeys(get_asset_class(name) for name in names.split(",")))
