"""Entry points: each job takes a session and the folder holding the raw tables.

Jobs read ``game_feed``, ``game_store``, ``team_feed``, ``season_feed``,
``season_store`` and ``pbp_fetches`` from that folder (as
``<name>.parquet``), run on Spark, and return a DataFrame.  Jobs whose
purpose is to maintain a table also write it under the session's
checkpoint folder before returning it.
"""
