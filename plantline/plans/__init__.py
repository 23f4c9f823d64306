"""Named jobs. Each takes ``(spark, root)``, where ``root`` is the folder of
stored tables, and returns a DataFrame (writing tables where the job's
purpose is to store something)."""
