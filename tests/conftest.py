import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tallyweave.session import get_local_session
from tallyweave.sources.store import Store
from tests.support.tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # A large, fractional-hour UTC offset exposes date logic that depends on the session time zone.
    session = get_local_session(4, {"spark.sql.session.timeZone": "Asia/Kathmandu"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small tables, with hand-written edge-case rows added to each."""
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture
def stop_before_commit():
    """Return a context manager that allows ``after`` commits, then fails the job between its write and commit."""

    @contextmanager
    def inject_commit_failure(after: int = 0) -> Iterator[None]:
        original_commit, attempts = Store.commit, count()

        def commit_or_fail(store: Store, **progress: object) -> None:
            if next(attempts) == after:
                raise InterruptedError("stopped by the test")
            original_commit(store, **progress)

        with patch.object(Store, "commit", commit_or_fail), pytest.raises(
            Exception, match="stopped by the test"
        ):
            yield

    return inject_commit_failure


def _get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the input tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
