"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input
tables, and returns a DataFrame; jobs that publish tables write them under the
session's shared checkpoint folder (or a folder passed in)."""
