"""Disable Hypothesis time limits, since property-based tests compete with a Spark session for resources."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "beside_spark",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    derandomize=True,
)
settings.load_profile("beside_spark")
