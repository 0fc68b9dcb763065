"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from candlemill.plans import (
    datasets,
    datasets_sql,
    edits,
    edits_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    indicators,
    indicators_sql,
    instruments,
    instruments_sql,
    landed,
    landed_sql,
    predictions,
    predictions_sql,
    requests,
    requests_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    validation,
    validation_sql,
)
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    landed.stock_bars: landed_sql.STOCK_BARS,
    landed.coin_bars: landed_sql.COIN_BARS,
    landed.stock_quarantine: landed_sql.STOCK_QUARANTINE,
    landed.candle_quarantine: landed_sql.CANDLE_QUARANTINE,
    landed.candle_payload_audit: landed_sql.CANDLE_PAYLOAD_AUDIT,
    landed.watched_stock_history: landed_sql.WATCHED_STOCK_HISTORY,
    landed.fetch_market_dates: landed_sql.FETCH_MARKET_DATES,
    landed.import_stored_tables: landed_sql.IMPORTED_TABLE_SUMMARY,
    instruments.decode_instruments: instruments_sql.DECODED_INSTRUMENTS,
    instruments.instrument_screen: instruments_sql.INSTRUMENT_SCREENING_RESULTS,
    instruments.penny_list_changes: instruments_sql.PENNY_LIST_CHANGES,
    instruments.refresh_penny_targets: instruments_sql.REFRESHED_TARGETS,
    indicators.price_volume_ratios: indicators_sql.PRICE_VOLUME_RATIOS,
    indicators.moving_averages: indicators_sql.MOVING_AVERAGES,
    indicators.average_trends: indicators_sql.AVERAGE_TRENDS,
    indicators.price_to_average: indicators_sql.PRICE_TO_AVERAGE,
    indicators.mfi: indicators_sql.MFI,
    indicators.stochastic: indicators_sql.STOCHASTIC,
    indicators.rsi: indicators_sql.RSI,
    indicators.macd: indicators_sql.MACD,
    indicators.adx: indicators_sql.ADX,
    requests.request_windows: requests_sql.REQUEST_WINDOWS,
    requests.stock_request_gates: requests_sql.STOCK_REQUEST_ELIGIBILITY,
    requests.skipped_stock_targets: requests_sql.SKIPPED_STOCK_TARGETS,
    requests.coin_request_lookback: requests_sql.COIN_REQUEST_LOOKBACK,
    requests.asof_stored_features: requests_sql.ASOF_STORED_FEATURES,
    requests.labels_without_features: requests_sql.LABELS_WITHOUT_FEATURES,
    requests.revised_bar_impact: requests_sql.REVISED_BAR_IMPACT,
    features.stock_snapshots: features_sql.STOCK_SNAPSHOTS,
    features.top_coin_snapshots: features_sql.TOP_COIN_SNAPSHOTS,
    features.penny_coin_snapshots: features_sql.PENNY_COIN_SNAPSHOTS,
    features.backfill_stock_features: features_sql.BACKFILLED_STOCK_FEATURES,
    features.backfill_top_coin_features: features_sql.BACKFILLED_TOP_COIN_FEATURES,
    features.backfill_penny_coin_features: features_sql.BACKFILLED_PENNY_COIN_FEATURES,
    features.backfill_all_types: features_sql.BACKFILL_REPORT,
    features.daily_stock_features: features_sql.DAILY_STOCK_FEATURES,
    features.daily_top_coin_features: features_sql.DAILY_TOP_COIN_FEATURES,
    features.daily_penny_coin_features: features_sql.DAILY_PENNY_COIN_FEATURES,
    features.daily_features_all_types: features_sql.DAILY_FEATURE_REPORT,
    features.latest_features: features_sql.LATEST_FEATURES,
    edits.label_key_violations: edits_sql.LABEL_KEY_VIOLATIONS,
    edits.lookup_labels: edits_sql.LABEL_LOOKUPS,
    edits.append_labels: edits_sql.APPENDED_LABELS,
    edits.merge_labels: edits_sql.MERGED_LABELS,
    edits.delete_labels: edits_sql.LABELS_AFTER_DELETES,
    edits.replay_label_edits: edits_sql.REPLAYED_LABELS,
    edits.merge_targets: edits_sql.MERGED_TARGETS,
    datasets.training_set: datasets_sql.TRAINING_SET,
    datasets.iqr_bounds: datasets_sql.IQR_BOUNDS,
    datasets.outlier_rows: datasets_sql.OUTLIER_ROWS,
    datasets.clean_training_rows: datasets_sql.CLEAN_TRAINING_ROWS,
    datasets.training_preview: datasets_sql.TRAINING_PREVIEW,
    datasets.class_weights: datasets_sql.CLASS_WEIGHTS,
    datasets.standardize_inputs: datasets_sql.STANDARDIZED_INPUTS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.PREDICTION_ROC_AUC,
    evaluation.signal_hit_rate: evaluation_sql.SIGNAL_HIT_RATES,
    evaluation.score_with_tree: evaluation_sql.TREE_SCORES,
    evaluation.tree_importance: evaluation_sql.TREE_IMPORTANCE,
    evaluation.explain_signals: evaluation_sql.SIGNAL_CONTRIBUTIONS,
    predictions.scoring_set: predictions_sql.SCORING_SET,
    predictions.predict_stocks: predictions_sql.STOCK_PREDICTIONS,
    predictions.predict_stocks_with_tree: predictions_sql.STOCK_SCORES_WITH_TREE,
    predictions.predict_top_coins: predictions_sql.TOP_COIN_PREDICTIONS,
    predictions.predict_penny_coins: predictions_sql.PENNY_COIN_PREDICTIONS,
    predictions.rescore_stock_history: predictions_sql.RESCORED_STOCK_HISTORY,
    predictions.daily_stock_run: predictions_sql.DAILY_STOCK_SCORES,
    predictions.daily_top_coin_run: predictions_sql.DAILY_TOP_COIN_SCORES,
    predictions.daily_penny_coin_run: predictions_sql.DAILY_PENNY_COIN_SCORES,
    predictions.scheduled_stock_runs: predictions_sql.SCHEDULED_STOCK_RUNS,
    predictions.stored_signals: predictions_sql.STOCK_SIGNALS,
    predictions.signal_digest: predictions_sql.SIGNAL_DIGEST,
    predictions.signals_from_filled_inputs: predictions_sql.SIGNALS_FROM_FILLED_INPUTS,
    streams.stream_stock_bars: streams_sql.STOCK_BARS_WITH_FETCH,
    streams.stream_stock_scoring: streams_sql.STOCK_SCORE_HISTORY,
    streams.stream_coin_scoring: streams_sql.COIN_SCORE_HISTORY,
    streams.stream_penny_coin_features: streams_sql.CURRENT_PENNY_FEATURES,
    streams.stream_label_backfill: streams_sql.TOP_COIN_TRAINING,
    streams.stream_label_edits: edits_sql.REPLAYED_LABELS,
    streams.labels_as_of: edits_sql.LABELS_ON_RUN_DATE,
    streams.stream_penny_targets: instruments_sql.REFRESHED_TARGETS,
    streams.stream_signal_digest: streams_sql.SIGNALS_BY_DATE,
    streams.stream_stock_run: streams_sql.DIGESTS_AFTER_SCORING,
    upkeep.promote_staging_models: upkeep_sql.MODEL_PROMOTIONS,
    upkeep.calibrate_predictions: upkeep_sql.CALIBRATED_PREDICTIONS,
    upkeep.missing_bar_ranges: upkeep_sql.MISSING_BAR_RANGES,
    validation.backtest_signals: validation_sql.GAINS_AFTER_SIGNALS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
