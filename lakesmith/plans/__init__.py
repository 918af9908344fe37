"""Jobs over the retail exports; each takes ``(spark, folder)`` and returns a DataFrame."""
