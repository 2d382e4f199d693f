"""tickflow: market-tick analytics as composable Spark DataFrame jobs.

Quotes become ticks, ticks become one-minute bars per symbol (batch or
watermarked Structured Streaming), bars become a fact table that is staged,
rolled up into a daily mart, checked for data quality and exported as dated
JSON. Every step is a DataFrame -> DataFrame function built from Spark's
built-in expressions, so Catalyst and whole-stage codegen run all of it.
"""

__version__ = "0.1.0"
