"""fxloom: exchange-rate ingestion, modelling and quality checks on Apache Spark.

The package turns landed rate-provider responses into one JSON envelope per
poll, flattens envelope messages into a raw quote table (in batch or with
Structured Streaming), keeps a staging view and a fingerprinted, incrementally
loaded quote history, and evaluates declarative data-quality rules.  Every job
is a DataFrame plan built from Spark's own expressions.
"""

__version__ = "0.1.0"
