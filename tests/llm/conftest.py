from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakestage.session import overridden


@pytest.fixture
def own_settings(spark: SparkSession) -> Iterator[None]:
    """Restore the session time zone after a CLI command overrides it."""
    key = "spark.sql.session.timeZone"
    with overridden(spark, {key: spark.conf.get(key)}):
        yield
