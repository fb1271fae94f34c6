"""reviewlake: Spark-native processing of mobile-store review feeds.

The package turns crawled Apple review API pages, Apple review web pages and
Google Play records into per-app JSON snapshots, conforms the three stored feeds
into one cleaned six-column review table, and builds the reports, term
statistics, change detection, models and streaming aggregates that run on top
of it.  Every function is a DataFrame transformation; the caller owns the
SparkSession and the storage locations.
"""

__version__ = "0.1.0"
