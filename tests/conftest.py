import tempfile

import pytest
from pyspark.sql import SparkSession

from lakeshelf.session import build_session, has_shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "lakeshelf-tests", 8)
    if not has_shared_dir(session):
        # Tests run on one machine; a cluster names a shared folder instead.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshelf-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def work_dir(spark: SparkSession):
    from lakeshelf.session import new_work_dir
    return new_work_dir(spark, "test")
