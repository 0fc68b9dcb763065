"""Column definitions and deduplication shared by stock and coin bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.sources.tables import BAR_VALUES

BAR_COLUMNS = ("symbol", "date", *BAR_VALUES)
# Content hash that detects whether a bar has changed since data was derived from it, regardless of source response.
BAR_HASH = f"xxhash64({', '.join(BAR_COLUMNS)})"


def get_latest_versions(versions: DataFrame, tie_breaker: str) -> DataFrame:
    """Deduplicate by symbol and date, keeping the row with the highest ``fetch_id``, then the highest ``tie_breaker``.

    Uses an aggregate rather than a window, so a frequently refetched symbol is partially aggregated before the
    shuffle and its days are spread across tasks. The result has at most one row per symbol and calendar day, which
    bounds the size of every downstream per-symbol window.
    """
    latest = F.expr(
        f"max(struct(fetch_id, {tie_breaker}, {', '.join(BAR_VALUES)})) AS newest"
    )
    latest_columns = (
        f"newest.{name}" for name in (*BAR_VALUES, "fetch_id", tie_breaker)
    )
    return (
        versions.groupBy("symbol", "date")
        .agg(latest)
        .selectExpr("symbol", "date", *latest_columns)
    )
