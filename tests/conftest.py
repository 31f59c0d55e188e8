import os

import pandas as pd
import pyarrow as pa
import pytest
from carelines.session import start_session


@pytest.fixture(scope="session")
def spark():
    """Create a shared local SparkSession, with the JVM tuned for fast startup rather than peak throughput."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
