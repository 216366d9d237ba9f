from fnmatch import fnmatch

import pytest

from tests import extreme_tables, golden, odd_tables
from tests.helpers import get_test_data_dir, start_session, write_lines, write_tables
from tillroll.operators import joins
from tillroll.sources import saved_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def typical_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extreme"), **extreme_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Select a dataset by indirect parameter: small, typical, large, odd, extreme or empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def sales_file(tmp_path):
    return write_lines(tmp_path / "sales.dat", golden.SALES_LINES)


@pytest.fixture
def store_file(tmp_path):
    return write_lines(tmp_path / "store.dat", golden.STORE_LINES)


@pytest.fixture
def salted_keys(monkeypatch):
    """Treat keys with three or more rows as hot, and return a list of salted key counts per join."""
    find_hot_keys = joins._slices_of_hot_keys
    salted_key_counts = []

    def find_with_small_slices(df, key_hash, slice_rows):
        hot_keys = find_hot_keys(df, key_hash, 2)
        salted_key_counts.append(len(hot_keys))
        return hot_keys

    monkeypatch.setattr(joins, "_slices_of_hot_keys", find_with_small_slices)
    monkeypatch.setattr(joins, "HOT_KEYS", 20)
    return salted_key_counts


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make a job fail once, after writing an update but before committing it."""

    def inject_failure(pattern: str) -> None:
        create_marker = saved_table.create_empty_file

        def fail_or_create_marker(spark, path):
            if fnmatch(path, pattern):
                monkeypatch.setattr(saved_table, "create_empty_file", create_marker)
                raise InterruptedError("stopped for the test")
            create_marker(spark, path)

        monkeypatch.setattr(saved_table, "create_empty_file", fail_or_create_marker)

    return inject_failure
