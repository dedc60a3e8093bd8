"""custlens: customer-value analytics on Spark.

Cleaning and normalising order lines, recency/frequency/monetary analysis, cohorts,
churn lists, windowed customer features, product co-purchase vectors, value models
with calibrated intervals, evaluation metrics, and campaign uplift analysis, all as
DataFrame jobs that partition and shuffle on Spark.

Subpackages:
    sources    -- readers with declared schemas, header resolution, writers for reports
    functions  -- column expressions (money, elapsed days, portable hashing, lenient parsing)
    operators  -- reusable DataFrame operators (distributed ranking, metrics, graph, uplift)
    plans      -- the named jobs that read tables and return result DataFrames
    streaming  -- Structured Streaming versions of the ingest and rollup jobs
"""

__version__ = "0.1.0"
