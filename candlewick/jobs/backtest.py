"""Backtest the report's signals against a buy-and-hold baseline."""

from pyspark.sql import DataFrame

from candlewick.operators import portfolios


def run_backtest(bars: DataFrame, output: str) -> DataFrame:
    """Write ``equity``, ``trades`` and ``summary`` to a new ``output`` and return the summary."""

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")

    curves = write_and_reload(portfolios.compute_equity_curves(bars), "equity")
    trades = write_and_reload(portfolios.extract_trades(curves), "trades")
    return write_and_reload(portfolios.summarize_strategies(curves, trades), "summary")
