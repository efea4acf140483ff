import pytest

from pricedesk.llm import tables


@pytest.fixture
def as_at_scale(configure, monkeypatch):
    """Return a function that disables broadcast joins to simulate large tables."""

    def disable_broadcast() -> None:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)

    return disable_broadcast
