"""vidcat: a PySpark engine for catalogues of video metadata.

The package turns raw tab-separated dumps, stored API responses and scraped
id lists into a typed, deduplicated video table and reports on it.  Every
operator is a lazy DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst plans the whole job and the same code runs on a
laptop or on a cluster.

Layout:
    functions/  column expressions: field splitting, number and date parsing,
                JSON payload schemas, report text
    operators/  DataFrame operators: cleaning, ranking, aggregation, ingest,
                crawl, audits, approximate statistics, graph and learning
    sources/    readers and writers for tables, text folders and reports
    plans/      named queries of (spark, data_dir) that read the catalogue
                tables and compose operators, plus end-to-end jobs
    streaming/  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
