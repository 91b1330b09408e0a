import pytest

from tests.support.sessions import override_conf


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
