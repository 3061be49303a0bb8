"""Dealership analytics on Spark.

Stock and revenue reports, keyword search with a recency rule, validated bulk
intake of new listings and of sales, batch credential audits and data-quality
jobs over a car fact table and its make, model, buyer and salesperson
dimensions.  Every operation is a DataFrame or Spark SQL plan.
"""

__all__ = ["tables", "session"]
