"""Device activity jobs: churn prediction, lapsed device detection and win-back reward targeting."""
