"""Producer job that publishes recent bars for all watched tickers as JSON messages each cycle."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, current_timestamp

from candlewick.functions.payloads import encode_object
from candlewick.operators import vendor
from candlewick.schemas import BAR_PAYLOAD
from candlewick.sources.topics import Topic
from candlewick.workspace import cached, materialize

logger = logging.getLogger(__name__)

PUBLISHED_FEED_RANK = 2


def publish_cycle(
    vendor_bars: DataFrame,
    tickers: DataFrame,
    as_of: dt.date,
    topic: Topic,
    lookback_days: int = vendor.PUBLISH_LOOKBACK_DAYS,
    feed_rank: int = PUBLISHED_FEED_RANK,
) -> DataFrame:
    """Publish one message per bar in the lookback window, in arrival order.

    Returns the ``messages`` count for each of the ``tickers``, which must be distinct. A ticker
    without bars gets a count of 0 and is not treated as an error.
    """
    feed = vendor_bars.filter(col("feed_rank") == feed_rank)
    records = vendor.to_bar_records(
        vendor.filter_recent_watched_bars(feed, tickers, as_of, lookback_days)
    )
    outgoing = records.select(
        "ticker",
        # Ordering is only required per bar, so this key spreads a hot ticker across all partitions.
        concat_ws("@", "ticker", "date_time").alias("key"),
        col("row_id").alias("msg_id"),
        current_timestamp().alias("arrived_at"),
        encode_object(*BAR_PAYLOAD.names).alias("payload"),
    )
    with cached(outgoing) as messages:
        topic.publish(messages)
        counts = messages.groupBy("ticker").agg(count("*").alias("messages"))
        ticker_counts = tickers.select("ticker").join(counts, "ticker", "left")
        sent_counts = materialize(ticker_counts.fillna(0), "sent")
    total, num_empty = sent_counts.selectExpr(
        "coalesce(sum(messages), 0)", "count_if(messages = 0)"
    ).first()
    logger.info(
        "published %d messages as of %s; %d tickers had no bars",
        total,
        as_of,
        num_empty,
    )
    return sent_counts
