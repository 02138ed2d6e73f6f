"""Citation-impact bands for scholarly works: ingestion, validation, features, models and scoring on Spark."""

__version__ = "0.1.0"
