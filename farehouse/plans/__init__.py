"""ETL jobs that read, validate and write monthly batches across the warehouse layers.

Every job is safe to rerun after a failure. Most accept one or more months and use the same number
of Spark writes regardless of how many months they load.
"""
