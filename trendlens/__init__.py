"""trendlens: trending-video statistics, multilingual text preparation, text
classification and customer-churn modelling as Spark DataFrame and MLlib jobs.

Subpackages
-----------
sources    readers with declared schemas, CSV/JSON scans, raw CSV export ingest
operators  filters, aggregations, rankings, exact splits and samples, profiling
functions  column-level helpers: language n-grams, emoji matching, tokens
ml         TF-IDF features, classifiers, reports, tuning, persistence
plans      whole jobs that chain the above and write their tables
streaming  Structured Streaming versions of the ingest and rolling statistics
"""

__version__ = "0.1.0"
