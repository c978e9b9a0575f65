from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cartlake.check_sql import build_check_sql
from cartlake.jobs import Job
from cartlake.session import build_session
from cartlake.sources.lake import Lake
from tests.made_up import generate_dirty_tables, write_export
from tests.support import assert_matches_sql, assert_scalable_plan, settings

# Disable broadcast joins and partition coalescing so that small tables get the same plans as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}

# Results must not depend on these settings. This time zone's spring DST transition skips the hour after midnight.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

CONCURRENT_COMPARISONS = 6


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def foreign_session(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NON_DEFAULT_SESSION_CONF):
        yield


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_export(data_folder: Path) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def messy_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "messy", "empty"])
def any_export(request: pytest.FixtureRequest) -> str:
    """Parametrize over the export kinds. The messy export also uses cluster-like and non-default session settings."""
    if request.param == "messy":
        request.getfixturevalue("like_a_cluster")
        request.getfixturevalue("foreign_session")
    return request.getfixturevalue(f"{request.param}_export")


@pytest.fixture(scope="module")
def checked_writes() -> Iterator[None]:
    """Check the plan of every Parquet write, since intermediate tables appear only as scans in the final plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def sql_comparisons(
    request: pytest.FixtureRequest, spark: SparkSession, checked_writes: None
) -> Iterator[dict[tuple[Job, str], Future]]:
    """Yield futures comparing job output to reference SQL, for each selected ``job`` and export ``kind`` in a module.

    Jobs on small tables leave most cores idle, so the comparisons run concurrently, each in its own session.
    """

    def compare_with_sql(job: Job, kind: str, export_dir: str) -> None:
        session = spark.newSession()
        with settings(
            session,
            CLUSTER_LIKE_CONF | NON_DEFAULT_SESSION_CONF if kind == "messy" else {},
        ):
            result = job(session, export_dir)
            assert_scalable_plan(result)
            assert_matches_sql(result, build_check_sql(job), export_dir)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        test.callspec.params
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    exports = {
        (case["job"], case["kind"]): request.getfixturevalue(f"{case['kind']}_export")
        for case in cases
    }
    pool = ThreadPoolExecutor(CONCURRENT_COMPARISONS)
    yield {
        case: pool.submit(compare_with_sql, *case, export_dir)
        for case, export_dir in exports.items()
    }
    pool.shutdown(cancel_futures=True)
