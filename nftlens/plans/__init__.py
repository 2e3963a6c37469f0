"""Whole jobs: each takes ``(spark, data_dir)`` plus options and returns a
DataFrame; pipeline jobs also write the lake."""
