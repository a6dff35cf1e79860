from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tenderlake.session import overridden


@pytest.fixture(autouse=True)
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups span batches, as they do on large datasets."""
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        yield
