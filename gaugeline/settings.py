"""Thresholds and flags that control the published metrics."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    Attributes:
        require_verified: Include only documents whose content passed the integrity check.
        min_bucket_queries: Minimum query count for a bucket to be evaluated.
        min_success_rate: An evaluated bucket strictly below this rate is flagged as bad.
        credible_queries: Minimum daily deployment queries for an indexer to be a credible peer.
        credible_peers: Minimum credible peers required to compute a deployment's lag floor.
        lag_limit_seconds: Traffic whose lag behind the floor exceeds this limit counts as stale.
    """

    require_verified: bool = True
    min_bucket_queries: float = 50
    min_success_rate: float = 0.9
    credible_queries: float = 100
    credible_peers: int = 3
    lag_limit_seconds: float = 300


DEFAULTS = Settings()
