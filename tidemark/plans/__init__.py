"""Jobs: each reads the stored tables under a base folder and returns its result.

Every job has the signature ``job(spark, base_dir) -> DataFrame``. Batch jobs
return a lazy DataFrame; streaming jobs run their stream to the end of the
landed input, then return the table they wrote.
"""
