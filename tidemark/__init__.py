"""tidemark: a Spark-native engine for landing, checking and reporting on market data.

Landed API pages, CSV quote files and news-feed responses are scanned, validated,
normalized and upserted into a current coin table; records are linked to master
entities, checked for schema drift, and the pipeline's own run log is summarized
into listings, run statistics, metrics and run-to-run anomaly reports.  Every
operator takes and returns DataFrames, so the work is planned by Catalyst and
runs on the cluster.
"""

__version__ = "0.1.0"
