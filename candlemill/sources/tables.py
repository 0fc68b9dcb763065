"""The schema, primary key and partitioning of every table. Schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from candlemill.errors import MissingColumnsError

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``key`` is the primary key. Key and ``required`` columns must not be null. ``partition_by`` may contain ``date``,
    ``type`` or ``run_id``. ``optional`` columns may be missing from landing files and are then read as null.
    """

    name: str
    fields: dict[str, DataType]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.fields.items()]
        )

    def require_columns(self, actual_columns: list[str]) -> None:
        """Raise if a non-optional column is missing; Spark would otherwise silently read it as null."""
        available_columns = {name.lower() for name in actual_columns} | set(
            self.optional
        )
        missing_columns = [
            name for name in self.fields if name not in available_columns
        ]
        if missing_columns:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing_columns)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` by name, in schema order and cast to the declared types."""
        actual_types = {
            field.name.lower(): field.dataType for field in df.schema.fields
        }
        self.require_columns(list(actual_types))
        if df.columns == self.columns and actual_types == self.fields:
            return df
        return df.selectExpr(
            *(
                f"cast({name if name in actual_types else 'null'} AS {data_type.simpleString()}) AS {name}"
                for name, data_type in self.fields.items()
            )
        )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(
        StructType([StructField(name, data_type) for name, data_type in fields.items()])
    )


def _double_fields(names: tuple[str, ...]) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


def _feature_table(name: str, features: tuple[str, ...]) -> Table:
    fields = dict(date=STRING, symbol=STRING, **_double_fields(features))
    return Table(name, fields, key=("date", "symbol"), partition_by=("date",))


# Join key for bars, feature rows, labels and predictions.
ROW_KEY = ["symbol", "date"]
BAR_VALUES = ("open", "high", "low", "close", "volume")

# The stored feature columns, in schema order.
VOLUME_RATIOS = (
    "volume_mean_7_days_ratio",
    "volume_mean_20_days_ratio",
    "volume_mean_50_days_ratio",
)
BAR_FEATURES = ("volume", "open", "close", "price_change_ratio", *VOLUME_RATIOS)
AVERAGES = ("ma7", "ma9", "ma14", "ma18", "ma20", "ma26", "ma50", "ma52")
PENNY_MOVING_AVERAGES = ("ma7", "ma20", "ma50")
OSCILLATORS = (
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "stoch_k",
    "stoch_d",
    "adx",
    "mfi",
)
TRENDS = (
    "ma9_ma26_ratio",
    "ma9_ma50_ratio",
    "ma26_ma50_ratio",
    "ma9_trend",
    "ma26_trend",
    "ma50_trend",
)
FULL_FEATURES = (*BAR_FEATURES, *AVERAGES, *OSCILLATORS, *TRENDS)
PENNY_FEATURES = (*BAR_FEATURES, *PENNY_MOVING_AVERAGES, *OSCILLATORS)

# Raw landing tables, which are read-only for jobs.

STOCK_HISTORY = Table(
    "stock_history",
    dict(
        fetch_id=LONG,
        symbol=STRING,
        time=TIMESTAMP,
        **_double_fields(BAR_VALUES),
        fetched_at=TIMESTAMP,
    ),
)
CANDLE_PAYLOADS = Table(
    "candle_payloads",
    dict(fetch_id=LONG, pair=STRING, fetched_at=TIMESTAMP, body=STRING),
)
INSTRUMENT_PAYLOADS = Table(
    "instrument_payloads", dict(fetch_id=LONG, fetched_at=TIMESTAMP, body=STRING)
)
LABEL_EDITS = Table(
    "label_edits",
    dict(
        edit_id=LONG,
        op=STRING,
        symbol=STRING,
        date=STRING,
        type=STRING,
        label=INT,
        edited_at=TIMESTAMP,
    ),
)
TARGET_EDITS = Table(
    "target_edits",
    dict(edit_id=LONG, symbol=STRING, type=STRING, status=INT, edited_at=TIMESTAMP),
)

# Stored tables, which may be seeded from landing data and are then maintained by jobs.

TRADE_LABELS = Table(
    "trade_labels",
    dict(symbol=STRING, date=STRING, label=INT, type=STRING),
    key=("symbol", "date", "type"),
    required=("label",),
    partition_by=("date",),
)
WATCH_TARGETS = Table(
    "watch_targets",
    dict(symbol=STRING, type=STRING, status=INT),
    key=("symbol", "type"),
    required=("status",),
    partition_by=("type",),
)
STOCK_FEATURE = _feature_table("stock_feature", FULL_FEATURES)
TOP_COIN_FEATURE = _feature_table("top_coin_feature", FULL_FEATURES)
PENNY_COIN_FEATURE = _feature_table("penny_coin_feature", PENNY_FEATURES)
PREDICTION_RESULT = Table(
    "prediction_result",
    dict(symbol=STRING, date=STRING, version=STRING, type=STRING, prediction=DOUBLE),
    key=("symbol", "date", "version", "type"),
    required=("prediction",),
    partition_by=("date", "type"),
)
_NODE_FIELDS = dict(
    node_id=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_id=INT,
    right_id=INT,
    probability=DOUBLE,
)
MODEL_RUNS = Table(
    "model_runs",
    dict(
        run_id=STRING,
        name=STRING,
        version=LONG,
        stage=STRING,
        created_at=TIMESTAMP,
        params=STRING,
        intercept=DOUBLE,
        terms=_struct_array(feature=STRING, mean=DOUBLE, scale=DOUBLE, coef=DOUBLE),
        nodes=_struct_array(**_NODE_FIELDS),
        inputs=ArrayType(STRING),
        metrics=MapType(STRING, DOUBLE),
        report=STRING,
    ),
    key=("name", "version"),
    required=("run_id", "stage", "created_at"),
    optional=("inputs", "metrics", "report"),
)
MARKET_TABLES = (
    TRADE_LABELS,
    WATCH_TARGETS,
    STOCK_FEATURE,
    TOP_COIN_FEATURE,
    PENNY_COIN_FEATURE,
    PREDICTION_RESULT,
)

# Derived tables, which start empty.

STOCK_BARS = Table(
    "stock_bars",
    dict(
        symbol=STRING,
        date=DATE,
        **_double_fields(BAR_VALUES),
        fetch_id=LONG,
        time=TIMESTAMP,
    ),
    key=("symbol", "date"),
    partition_by=("date",),
)
COIN_BARS = Table(
    "coin_bars",
    dict(
        symbol=STRING,
        date=DATE,
        **_double_fields(BAR_VALUES),
        fetch_id=LONG,
        position=INT,
    ),
    key=("symbol", "date"),
    partition_by=("date",),
)
CANDLE_FILES = Table(
    "candle_files",
    dict(file=STRING, stamp=STRING, date=DATE, pair=STRING),
    key=("file", "stamp", "date", "pair"),
    partition_by=("date",),
)
SCORED_BARS = Table(
    "scored_bars",
    dict(symbol=STRING, date=DATE, bar_hash=LONG),
    key=("symbol", "date"),
    partition_by=("date",),
)
SCORED_CANDLES = {
    table: Table(
        f"scored_bars_of_{table.name}",
        SCORED_BARS.fields,
        key=SCORED_BARS.key,
        partition_by=("date",),
    )
    for table in (TOP_COIN_FEATURE, PENNY_COIN_FEATURE)
}
SCORED_SPANS = {
    table: Table(
        f"scored_spans_of_{table.name}",
        dict(symbol=STRING, first_bar=DATE, recent=DATE),
        key=("symbol",),
    )
    for table in (TOP_COIN_FEATURE, PENNY_COIN_FEATURE)
}
TREE_NODES = Table(
    "tree_nodes",
    dict(run_id=STRING, **_NODE_FIELDS, depth=INT),
    key=("run_id", "node_id"),
    partition_by=("run_id",),
)
STOCK_QUARANTINE = Table(
    "stock_quarantine", dict(**STOCK_HISTORY.fields, reason=STRING)
)
CANDLE_QUARANTINE = Table(
    "candle_quarantine",
    dict(fetch_id=LONG, pair=STRING, position=INT, reason=STRING, content=STRING),
)
REFUSED_LABELS = Table(
    "refused_labels",
    dict(edit_id=LONG, symbol=STRING, date=STRING, type=STRING, reason=STRING),
    key=("edit_id",),
)
APPLIED_LABEL_EDITS = Table("applied_label_edits", dict(edit_id=LONG), key=("edit_id",))
LABEL_EDIT_LOG = Table(
    "label_edit_log",
    LABEL_EDITS.fields,
    key=("symbol", "date", "edit_id"),
    partition_by=("date",),
)
UNEDITED_LABELS = Table(
    "unedited_labels", TRADE_LABELS.fields, key=TRADE_LABELS.key, partition_by=("date",)
)
LAST_EDITS = {
    table: Table(
        f"last_edits_of_{table.name}",
        {name: table.fields[name] for name in table.key} | dict(edit_id=LONG),
        key=table.key,
        partition_by=table.partition_by,
    )
    for table in (TRADE_LABELS, WATCH_TARGETS)
}
SIGNAL_DIGESTS = Table(
    "signal_digests",
    dict(
        date=STRING,
        display_date=STRING,
        n_predictions=LONG,
        n_signals=LONG,
        symbol_lines=STRING,
        message=STRING,
    ),
    key=("date",),
    partition_by=("date",),
)
DIGESTED_PARTITIONS = Table(
    "digested_partitions", dict(name=STRING, folder=STRING), key=("name",)
)
STOCK_RUNS = Table(
    "stock_runs",
    dict(
        date=STRING,
        n_features=LONG,
        n_scored=LONG,
        mean_prediction=DOUBLE,
        history_hash=LONG,
    ),
    key=("date",),
)
SCORE_REVISIONS = Table(
    "score_revisions",
    dict(
        symbol=STRING,
        date=STRING,
        revision=LONG,
        is_correction=BOOLEAN,
        prediction=DOUBLE,
    )
    | dict(model_name=STRING, model_version=LONG, inputs=ArrayType(DOUBLE)),
    key=("symbol", "date", "revision"),
    partition_by=("date",),
    optional=("model_name", "model_version", "inputs"),
)
INPUT_SCALERS = Table(
    "input_scalers",
    dict(type=STRING, feature=STRING, mean=DOUBLE, scale=DOUBLE),
    key=("type", "feature"),
)
MODEL_COMPARISONS = Table(
    "model_comparisons",
    dict(name=STRING, production_version=LONG, staging_version=LONG, n=LONG)
    | dict(
        production_auc=DOUBLE,
        staging_auc=DOUBLE,
        std_error=DOUBLE,
        margin=DOUBLE,
        promoted=BOOLEAN,
    ),
    key=("name", "production_version", "staging_version"),
)
CALIBRATIONS = Table(
    "calibrations",
    dict(type=STRING, version=STRING, low=DOUBLE, high=DOUBLE, n=LONG, level=DOUBLE),
    key=("type", "version", "low"),
)
CURRENT_PENNY_FEATURES = Table(
    "current_penny_features", PENNY_COIN_FEATURE.fields, key=("symbol",)
)
PENNY_LOOKBACKS = Table(
    "penny_lookbacks", dict(symbol=STRING, first_bar=DATE), key=("symbol",)
)
CURRENT_PENNY_LISTING = Table(
    "current_penny_listing", dict(fetched_at=TIMESTAMP, symbol=STRING)
)
TOP_COIN_TRAINING = Table(
    "top_coin_training",
    dict(label=INT, **TOP_COIN_FEATURE.fields),
    key=("date", "symbol"),
    partition_by=("date",),
)

RAW_TABLES = (
    STOCK_HISTORY,
    CANDLE_PAYLOADS,
    INSTRUMENT_PAYLOADS,
    LABEL_EDITS,
    TARGET_EDITS,
)
