"""tripmart: a bike-share trip star schema built as Spark DataFrame jobs.

Monthly trip files are landed as month-partitioned Parquet, cleaned and
flagged without dropping trips, and modelled as a trip fact, station and
calendar dimensions and a daily per-station flow table. A suite of data
tests decides whether a rebuilt set of marts is published.
"""

__version__ = "0.1.0"
