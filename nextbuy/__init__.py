"""Train, serve and monitor a 30-day customer purchase propensity model."""

__version__ = "0.1.0"
