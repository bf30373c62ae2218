"""Job plans: each function takes a SparkSession and the folder holding the
exported tables (``<folder>/<table>.parquet``) and returns the job's result."""
