"""Fixtures for the corpus operators."""

import pytest

from pagetally.llm import corpus


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins by making every table exceed the broadcast thresholds."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
