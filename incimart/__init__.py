"""Batch analytics for street-incident records on Apache Spark.

The package turns yearly incident extracts into a clean incident table and a star schema
(offence, location, hour and calendar dimensions around one fact table), and computes the
profiles, statistics and reports analysts run over them. Every step is a DataFrame function
built on Spark's own operators, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
