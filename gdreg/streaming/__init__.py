"""Structured Streaming jobs over the observation and request streams."""

from gdreg.streaming.jobs import (
    feature_stats_stream,
    gradient_at_model_stream,
    metrics_per_day_stream,
    online_mini_batch_fit_stream,
    score_requests_stream,
    validate_observations_stream,
)

__all__ = [
    "validate_observations_stream",
    "feature_stats_stream",
    "metrics_per_day_stream",
    "gradient_at_model_stream",
    "score_requests_stream",
    "online_mini_batch_fit_stream",
]
