"""Whole jobs. Each takes ``(spark, data_dir)`` (the folder holding the input tables) and returns a
DataFrame; jobs that keep tables or reports write them under the session's shared working folder."""
