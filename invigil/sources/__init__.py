"""Readers that turn stored tables, text exports, request logs and image folders into DataFrames."""
