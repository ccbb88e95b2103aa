import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditloom.operators.ordered_groups import GROUP_LIMIT_SETTING
from creditloom.session import build_session
from tests.support import odd_rows
from tests.support.tables import extend_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset with DST, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to the smallest sample tables, extended with edge-case rows."""
    return extend_tables(
        data_dir / "sf0.001",
        tmp_path_factory.mktemp("tables"),
        odd_rows.EDGE_CASE_ROWS_BY_TABLE,
    )


@pytest.fixture(scope="session")
def larger_tables(data_dir: Path) -> str:
    """Return the path to sample tables with over 1,000 wallets, enough to evaluate models and sketches."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def tiny_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the group size limit to 30 rows so that small tables exercise the plans for oversized groups."""
    spark.conf.set(GROUP_LIMIT_SETTING, 30)
    yield
    spark.conf.unset(GROUP_LIMIT_SETTING)


@pytest.fixture
def hadoop_only(spark: SparkSession, tmp_path: Path) -> str:
    """Mount `tmp_path` on ViewFS and return a URI that is accessible only through Hadoop."""
    mount = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.m{mount}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://m{mount}/data"
