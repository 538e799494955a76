"""End-to-end jobs.  Each ``run_*`` function takes a SparkSession and the folder
holding the tables (``<name>.parquet``) plus its own parameters, and returns the
job's result as a DataFrame."""
