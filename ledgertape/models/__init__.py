"""Statistical models of prices and fundamentals, fitted with Spark aggregations or Spark ML."""
