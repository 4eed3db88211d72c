"""encore: batch ETL for a music-streaming service's activity log and song catalogue, on Spark.

The package stages raw JSON and CSV inputs into typed tables, matches plays to
catalogue songs, builds a star schema (song plays, users, songs, artists, time)
under four load profiles, answers session and listener lookups from keyed
tables, keeps tables current from streams of daily files, and checks data
quality.  Everything is expressed with the DataFrame API.
"""

__version__ = "0.1.0"
