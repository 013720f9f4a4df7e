"""encore: curation, state and mart jobs for user-track interaction logs, built on Spark DataFrames."""

__version__ = "0.1.0"
