"""simwatch: IoT SIM usage analytics and card-diversion detection on Spark.

The package turns raw pipe-delimited usage feeds (data sessions, SMS, voice
calls), daily account snapshots and a customer directory into daily card
profiles and seven-day card panels, and trains, saves and applies a suite of
classifiers that separate diverted cards from normal ones.  Every stage is a
function from DataFrames to DataFrames (or a ``pyspark.ml`` stage), with day and
cohort carried as columns, so one plan covers any range of days.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
