"""Expose the report's stages as SQL views for ad hoc queries."""

from pyspark.sql import DataFrame

from candlewick.schemas import DAILY_INDICATORS

# The indicators that each view exposes in addition to the bar columns.
VIEW_INDICATORS = {
    "bars": (),
    "bars_with_averages": ("ma_7", "ma_30"),
    "bars_with_returns": ("ma_7", "ma_30", "daily_return_pct", "volatility_7d"),
    "bars_with_trend": (
        "ma_7",
        "ma_30",
        "daily_return_pct",
        "volatility_7d",
        "trend_label",
    ),
}


def register_views(enriched: DataFrame) -> list[str]:
    """Register the four temporary views over enriched bars and return their names.

    The views share one plan; the optimizer prunes window expressions that a query does not use.
    """
    for name, indicators in VIEW_INDICATORS.items():
        excluded_columns = [
            column for column in DAILY_INDICATORS.names if column not in indicators
        ]
        enriched.drop(*excluded_columns).createOrReplaceTempView(name)
    return list(VIEW_INDICATORS)
