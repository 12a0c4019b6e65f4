"""ratingsmith: product-review analytics and recommendations on Spark.

Converts `key: value` review dumps into typed review tables, cleans them, searches users and
products, computes histories, summaries, rating distributions and rankings, and trains one
ALS recommender per category with a best-rated fallback for unknown users. Every operator is a
function from DataFrames to DataFrames, so one call serves one user or all of them.
"""

__version__ = "0.1.0"
