"""Dataset recipes: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the raw tables as ``{name}.parquet``. Recipes are lazy; nothing
runs until the caller writes or collects the result.
"""
