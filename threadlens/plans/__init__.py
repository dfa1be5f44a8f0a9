"""The three jobs (enrich, clean, model-ready features) and the analyses over their
tables. Every public function with the signature ``(spark, root)`` reads the tables
of the data folder ``root`` and returns a DataFrame."""
