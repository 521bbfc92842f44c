"""Ready-made jobs: each takes ``(spark, root, ...)``, reads the tables it
needs from ``root`` and returns the result as a DataFrame."""
