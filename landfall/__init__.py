"""Landfall: build, validate and query a star schema of border arrivals with PySpark.

A *job* is a function that takes a Spark session and the source locations and returns a
DataFrame. The underlying transformations take and return DataFrames and can be used on their own.
"""

__version__ = "0.1.0"
