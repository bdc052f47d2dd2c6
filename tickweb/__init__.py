"""tickweb: web-traffic and stock-market data jobs on Spark DataFrames.

Subpackages:

* ``sources``   - readers and writers (tables, text, JSON, JDBC, encoded pages, message files)
* ``functions`` - column expressions shared by the jobs (line and word splitting, numbers, times)
* ``operators`` - reusable relational, ranking and sketch operators
* ``plans``     - the batch jobs: access logs, page views, stock history, symbols, scores, text
* ``streaming`` - Structured Streaming jobs over message and line streams
"""

__all__ = ["session"]
