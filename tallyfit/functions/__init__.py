"""Column expressions and small numeric helpers. Nothing here triggers a Spark job."""
