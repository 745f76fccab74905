"""tillroll: customer and sales analytics for invoice-line retail data, on Spark.

The library turns raw invoice lines into typed staging lines, calendar and
customer dimensions, eight reporting marts, summaries, data-quality checks and
exports. Every operator is a plain function from DataFrames to a DataFrame made
of Spark built-ins, so Catalyst plans it and it runs at cluster scale.
"""

from tillroll.config import Settings

__all__ = ["Settings"]
