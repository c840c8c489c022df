"""candela: trade intake, one-minute OHLCV bars and a star-schema warehouse on Spark.

The package is a set of DataFrame -> DataFrame operators (``candela.operators``),
column expressions (``candela.functions``), table readers and writers
(``candela.sources``), composed batch jobs (``candela.plans``) and Structured
Streaming jobs (``candela.streaming``).
"""

__version__ = "0.1.0"
