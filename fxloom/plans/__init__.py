"""Jobs: the operators composed over a folder of landed tables.

Every job takes a SparkSession and the folder holding the tables
(`<folder>/<name>.parquet`) and returns a DataFrame; jobs that maintain tables
write them under the shared working root first and return what they wrote.
"""
