"""A small synthetic market dataset with learnable labels and a variety of edge-case rows."""

import math
import random

from candlemill.assets import (
    ASSET_CLASSES,
    DECISION_TREE,
    PENNY_COIN,
    STOCK,
    AssetClass,
)
from candlemill.models.tree import Node
from candlemill.sources import tables
from tests import brute_force
from tests.samples import (
    NOON,
    Bar,
    LandingFolder,
    candle_response,
    make_history_rows,
    instrument,
    make_instrument_page,
    make_logistic_run,
    random_walk,
)

STORED_VERSIONS = 2

_DAYS = range(230, 600)
_TREE = [
    Node(0, "price_change_ratio", 0.005, 1, 2, 0.5),
    Node(1, "adx", 20.0, 3, 4, 0.3),
    *(
        Node(node_id, None, None, None, None, probability)
        for node_id, probability in [(2, 0.8), (3, 0.2), (4, 0.6)]
    ),
]


def land_edge_case_market(landing: LandingFolder) -> None:
    rng = random.Random(0)
    for asset in ASSET_CLASSES:
        symbols = [
            f"{name}{asset.code}" for name in ("A", "a", " A", "É'", "霧", "BUSDT")
        ]
        series = [random_walk(symbol, _DAYS, rng.randrange(1000)) for symbol in symbols]
        _land_responses(landing, asset, series)
        _land_labelled_features(landing, asset, series, rng)
        landing.add(
            tables.WATCH_TARGETS,
            [(symbol, asset.code, int(symbol[0] != "a")) for symbol in [*symbols, "?"]],
        )
        runs = [
            make_logistic_run(asset, 1, "Production", -1.0, coef=1.0),
            make_logistic_run(asset, 2, "None", coef=-30.0),
        ]
        landing.add(tables.MODEL_RUNS, runs)
        if asset is PENNY_COIN:
            pages = [
                make_instrument_page(1, 0, *map(instrument, symbols)),
                make_instrument_page(2, 1, body="<html>"),
            ]
            landing.add(tables.INSTRUMENT_PAYLOADS, pages)
    tree_run = {
        "run_id": "tree",
        "name": STOCK.models[DECISION_TREE],
        "version": 2,
        "stage": "Production",
    }
    landing.add(
        tables.MODEL_RUNS,
        [tree_run | {"created_at": NOON, "nodes": [node._asdict() for node in _TREE]}],
    )


def _land_responses(
    landing: LandingFolder, asset: AssetClass, series: list[list[Bar]]
) -> None:
    """Write each series with duplicate rows, followed by a newer response with invalid (NaN) close prices."""
    responses = [*series, [bar._replace(close=math.nan) for bar in series[0][-9:]]]
    for fetch_id, bars in enumerate(responses, start=100 * int(asset.code)):
        rows = (
            make_history_rows(bars, fetch_id)
            if asset is STOCK
            else [candle_response(bars, fetch_id)]
        )
        landing.add(asset.history, rows * 2)


def _land_labelled_features(
    landing: LandingFolder,
    asset: AssetClass,
    series: list[list[Bar]],
    rng: random.Random,
) -> None:
    """Write feature rows and labels correlated with the price change.

    Some labels are non-binary, have no matching feature row, or have invalid feature values.
    """
    labels, feature_rows = [], []
    for row in (
        brute_force.compute_feature_row(bars, end, asset)
        for bars in series
        for end in range(100, len(bars))
    ):
        label = int(
            rng.random() < 1 / (1 + math.exp(0.9 - 70 * row["price_change_ratio"]))
        )
        if rng.random() < 0.01:
            row["date"] += "?"
        if rng.random() < 0.05:
            row[rng.choice(["adx", "volume_mean_7_days_ratio"])] = rng.choice(
                [None, math.nan, -math.inf, 5000.0]
            )
        labels.append(
            (
                row["symbol"],
                row["date"],
                rng.choice([2, -1]) if rng.random() < 0.01 else label,
                asset.code,
            )
        )
        if rng.random() < 0.9:
            feature_rows.append(row)
    landing.add(tables.TRADE_LABELS, labels)
    landing.add(asset.features, feature_rows)
