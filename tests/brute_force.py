"""Brute-force reference implementations that process one row or candidate at a time."""

import datetime as dt
import math
from collections.abc import Sequence
from itertools import pairwise
from statistics import fmean

import numpy as np

from candlemill.assets import PENNY_COIN, STOCK, AssetClass
from tests.samples import Bar


def compute_feature_row(
    series: Sequence[Bar], end_index: int, asset: AssetClass
) -> dict | None:
    """Compute the feature row for ``series[end_index]`` using only its lookback window."""
    last_bar = series[end_index]
    if asset is STOCK:
        bars = [
            bar
            for bar in series[: end_index + 1]
            if bar.date >= last_bar.date - dt.timedelta(200)
        ]
        if len(bars) < 100:
            return None
    else:
        bars = series[: end_index + 1][-150:]
    row = compute_indicators(bars) | {
        "symbol": last_bar.symbol,
        "date": last_bar.date.strftime("%Y%m%d"),
    }
    if asset is PENNY_COIN:
        row |= {f"ma{n}": _ratio(last_bar.close, row[f"ma{n}"]) for n in (7, 20, 50)}
    return {name: row[name] for name in asset.features.columns}


def compute_indicators(bars: Sequence[Bar]) -> dict[str, float | None]:
    """Compute all technical indicators for the last bar."""
    last_bar = bars[-1]
    closes = [bar.close for bar in bars]
    row = {"volume": last_bar.volume, "open": last_bar.open, "close": last_bar.close}
    row["price_change_ratio"] = _ratio(last_bar.close - last_bar.open, last_bar.open)
    for n in (7, 20, 50):
        row[f"volume_mean_{n}_days_ratio"] = _ratio(
            last_bar.volume, _mean([bar.volume for bar in bars], n)
        )
    for n in (7, 9, 14, 18, 20, 26, 50, 52):
        row[f"ma{n}"] = _mean(closes, n)
        row[f"ma{n}_trend"] = _ratio(_mean(closes, n), _mean(closes[:-7], n))
    for fast, slow in ((9, 26), (9, 50), (26, 50)):
        row[f"ma{fast}_ma{slow}_ratio"] = _ratio(row[f"ma{fast}"], row[f"ma{slow}"])
    return (
        row | _rsi(closes) | _macd(closes) | _stochastic(bars) | _adx(bars) | _mfi(bars)
    )


def replay_label_edits(labels: Sequence[tuple], edits: Sequence[tuple]) -> list[tuple]:
    """Deduplicate label edits and apply them sequentially in ID order."""
    labels_by_key = {
        (symbol, date, kind): label for symbol, date, label, kind in labels
    }
    for _, op, symbol, date, kind, label in sorted(set(edits)):
        if op == "delete":
            existing_kinds = sorted(
                existing_kind
                for *row_key, existing_kind in labels_by_key
                if row_key == [symbol, date]
            )
            labels_by_key.pop(
                (
                    symbol,
                    date,
                    existing_kinds[0] if kind is None and existing_kinds else kind,
                ),
                None,
            )
        elif None not in (symbol, date, kind, label):
            if op == "merge" or (
                op == "insert" and (symbol, date, kind) not in labels_by_key
            ):
                labels_by_key[symbol, date, kind] = label
    return sorted(
        (symbol, date, label, kind)
        for (symbol, date, kind), label in labels_by_key.items()
    )


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())


def standardize(x: np.ndarray) -> np.ndarray:
    return (x - x.mean(axis=0)) / x.std(axis=0)


def logistic_coefs(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Fit a class-balanced, L2-regularized logistic regression locally and return its intercept and coefficients."""
    design = np.column_stack([np.ones(len(y)), x])
    weights = c * len(y) / (2 * np.bincount(y))[y]
    ridge = np.diag([0.0] + [1.0] * x.shape[1])
    coefs = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * p * (1 - p)) @ design + ridge
        coefs -= np.linalg.solve(hessian, (weights * (p - y)) @ design + ridge @ coefs)
    return coefs


def logistic_scores(
    x: np.ndarray, y: np.ndarray, c: float, x_test: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on standardized ``x`` and predict probabilities for ``x_test``."""
    coefs = logistic_coefs(standardize(x), y, c)
    return (
        1
        + np.tanh(
            (coefs[0] + (x_test - x.mean(axis=0)) / x.std(axis=0) @ coefs[1:]) / 2
        )
    ) / 2


def variance_inflation_factors(x: np.ndarray) -> list[float | None]:
    """Compute each feature's variance inflation factor by regressing it on the other features."""
    factors = []
    for column_index, target in enumerate(x.T):
        predictors = np.delete(x, column_index, axis=1)
        residual = target - predictors @ np.linalg.lstsq(predictors, target)[0]
        factors.append(
            target @ target / (residual @ residual)
            if residual @ residual > 1e-10 * (target @ target)
            else None
        )
    return factors


def predict_leaf_ids(
    nodes_by_id: dict, x: np.ndarray, feature_names: Sequence[str]
) -> list[int]:
    """Traverse the decision tree for each row and return the leaf IDs."""
    leaf_ids = []
    for row in x:
        node = nodes_by_id[0]
        while node.feature:
            node = nodes_by_id[
                (
                    node.left_id
                    if row[feature_names.index(node.feature)] <= node.threshold
                    else node.right_id
                )
            ]
        leaf_ids.append(node.node_id)
    return leaf_ids


def mean_gini(labels: np.ndarray, probabilities: np.ndarray) -> float:
    """Compute the class-balanced mean Gini impurity from each row's leaf probability."""
    return float(
        np.average(
            2 * probabilities * (1 - probabilities),
            weights=1 / np.bincount(labels)[labels],
        )
    )


def _mean(values: Sequence[float], period: int) -> float | None:
    return fmean(values[-period:]) if len(values) >= period else None


def _ratio(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


def _percent(part: float, total: float) -> float:
    return 100 * part / total if total else 0.0


def _exponential_moving_average(
    values: Sequence[float], period: int, alpha: float
) -> list[float]:
    ema = [fmean(values[:period])] if len(values) >= period else []
    for value in values[period:]:
        ema.append(ema[-1] + (value - ema[-1]) * alpha)
    return ema


def _rsi(closes: Sequence[float]) -> dict:
    gains = _exponential_moving_average(
        [max(curr - prev, 0) for prev, curr in pairwise(closes)], 14, 1 / 14
    )
    losses = _exponential_moving_average(
        [max(prev - curr, 0) for prev, curr in pairwise(closes)], 14, 1 / 14
    )
    return {"rsi": _percent(gains[-1], gains[-1] + losses[-1]) if gains else None}


def _macd(closes: Sequence[float]) -> dict:
    macd_values = [
        fast - slow
        for fast, slow in zip(
            _exponential_moving_average(closes, 12, 2 / 13)[14:],
            _exponential_moving_average(closes, 26, 2 / 27),
            strict=True,
        )
    ]
    macd = _mean(macd_values, 1)
    signal = _mean(_exponential_moving_average(macd_values, 9, 2 / 10), 1)
    return {
        "macd": macd,
        "macd_signal": signal,
        "macd_hist": None if signal is None else macd - signal,
    }


def _stochastic(bars: Sequence[Bar]) -> dict:
    fast_k = []
    for end in range(max(14, len(bars) - 4), len(bars) + 1):
        low = min(bar.low for bar in bars[end - 14 : end])
        high = max(bar.high for bar in bars[end - 14 : end])
        fast_k.append(_percent(bars[end - 1].close - low, high - low))
    slow_k = [fmean(fast_k[end - 3 : end]) for end in range(3, len(fast_k) + 1)]
    return {"stoch_k": _mean(slow_k, 1), "stoch_d": _mean(slow_k, 3)}


def _adx(bars: Sequence[Bar]) -> dict:
    moves = [
        (curr.high - prev.high, prev.low - curr.low) for prev, curr in pairwise(bars)
    ]
    plus_dm = _exponential_moving_average(
        [up if up > max(down, 0) else 0 for up, down in moves], 14, 1 / 14
    )
    minus_dm = _exponential_moving_average(
        [down if down > max(up, 0) else 0 for up, down in moves], 14, 1 / 14
    )
    dx_values = [
        _percent(abs(plus - minus), plus + minus)
        for plus, minus in zip(plus_dm, minus_dm, strict=True)
    ]
    return {"adx": _mean(_exponential_moving_average(dx_values, 14, 1 / 14), 1)}


def _mfi(bars: Sequence[Bar]) -> dict:
    price_volumes = [
        ((bar.high + bar.low + bar.close) / 3, bar.volume) for bar in bars[-15:]
    ]
    positive_flow = sum(
        price * volume
        for (prev_price, _), (price, volume) in pairwise(price_volumes)
        if price > prev_price
    )
    negative_flow = sum(
        price * volume
        for (prev_price, _), (price, volume) in pairwise(price_volumes)
        if price < prev_price
    )
    return {
        "mfi": (
            _percent(positive_flow, positive_flow + negative_flow)
            if len(bars) >= 15
            else None
        )
    }
