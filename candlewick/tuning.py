"""Performance settings, read from the Spark session. They affect execution but not results."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Setting(NamedTuple):
    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


# Inputs below this size fit in a single task, so skew detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.candlewick.smallInputBytes", 16 << 20)

# Rows per block of a long series; 0 derives it from the input and the shuffle partition count.
BLOCK_ROWS = Setting("spark.candlewick.blockRows", 0)

# A join side is broadcast only if its measured in-memory size is within this threshold.
BROADCAST_BYTES = Setting("spark.candlewick.broadcastBytes", 48 << 20)

# A stored table this many times the size of a batch is pre-filtered to the rows affected by the
# batch before it is shuffled.
NARROWING_RATIO = Setting("spark.candlewick.narrowingRatio", 8)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
