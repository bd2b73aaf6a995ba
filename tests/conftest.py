import os
import tempfile

import pytest

from ventasol.session import build_session


@pytest.fixture(scope="session")
def spark():
    workspace = tempfile.mkdtemp(prefix="ventasol-test-")
    session = build_session(master="local[4]", app_name="ventasol-tests", shuffle_partitions=4,
                            extra={"spark.sql.shuffle.partitions": "4"})
    session.conf.set("ventasol.workspace", workspace)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(workspace, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_root):
    return os.path.join(test_data_root, "sf0.001")


def rows(df, order=None):
    """Collected rows as tuples, sorted for comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
