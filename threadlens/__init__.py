"""threadlens: Spark jobs that take crawled, annotated forum discussions through
deduplication, enrichment and cleaning to descriptive statistics, correlation,
hypothesis tests and model-ready features.

Every operator takes and returns a ``pyspark.sql.DataFrame``; rule tables
(emotion terms, theme keywords, intensity defaults, test specs) are passed as
data, not hard-coded.
"""

__version__ = "0.1.0"
