"""Cricket league statistics on Spark.

The package turns raw match and ball-by-ball records into a cleansed lake and a set of
season statistics (team records, batting runs, bowling wickets), plus report and
data-quality queries over them. Every function takes and returns Spark DataFrames; the
caller owns the SparkSession.

Layout:
    functions   column expressions (season years, result codes, null tokens, ...)
    sources     table reads, landed-file decoding, lake and warehouse writes
    operators   cleansing, joins, statistics, reports and quality checks
    plans       end-to-end jobs: ingest, publish, refresh, merge, republish
    streaming   continuous variants of ingest and batting totals
"""

__version__ = "0.1.0"
