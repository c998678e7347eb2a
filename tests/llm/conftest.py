import pytest
from hypothesis import HealthCheck, settings

from eventkeep.operators import joins

# Use deterministic examples and disable timing checks, which are flaky under Spark's load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture
def as_if_large(configure, many_partitions, monkeypatch):
    """Disable broadcast joins to exercise the code paths used for a large corpus."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", -1)
