import pytest

from smeltery.storage import scratch


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins, as if every lookup table exceeded the broadcast threshold."""
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
