"""riskloom: anti-money-laundering table jobs on Apache Spark.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL
built-ins so Catalyst can prune, push down and plan it.  Jobs that must leave
files behind (quarantine tables, versioned list snapshots, CSV exports) have a
separate writer next to them.
"""

__version__ = "0.1.0"
