import os
from pathlib import Path

import hypothesis
import pytest

from tests.awkward_data import write_edge_case_datasets
from tierforge.plans.inputs import Inputs
from tierforge.plans.warehouse import Warehouse
from tierforge.session import build_session

# Each example triggers at least one Spark job, so use a few examples with many values each.
hypothesis.settings.register_profile(
    "spark", max_examples=12, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")

# Limit the JIT to C1, since test queries are too small to benefit from C2 optimization.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.timezone=UTC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Scanned row counts come from stage metrics, which Spark starts evicting at 1,000 stages.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        # Use a zone with a large UTC offset and DST to expose session time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("tierforge tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_datasets(
        tmp_path_factory.mktemp("awkward"), seed=1, size=400
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture(scope="session")
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
