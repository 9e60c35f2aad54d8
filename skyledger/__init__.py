"""An aviation warehouse on Spark: raw Bronze feeds to validated Silver tables to a Gold star schema."""

__version__ = "0.1.0"
