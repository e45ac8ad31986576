"""Fixtures that force small corpora to use the same query plans as large ones."""

import pytest

from freightloom.llm import frames
from freightloom.operators import lookup


@pytest.fixture
def spark_at_scale(spark, monkeypatch):
    """Return a session with size-based broadcast joins disabled and every hot key salted."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "TINY_TABLE_BYTES", -1)
    monkeypatch.setattr(lookup, "SAMPLE_ONE_IN", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    """Parametrize a test over the default session and ``spark_at_scale``."""
    return request.getfixturevalue(request.param)
