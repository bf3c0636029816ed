from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from candlewick.session import create_session
from tests.support import LARGE_INPUT_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    session = create_session(
        "candlewick-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "4g",
            # Thousands of tiny plans each run once, which suits the C1 JIT compiler best.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["small", "huge"])
def either_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default settings, then again with the large-input code paths forced."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "huge" else {}):
        yield
