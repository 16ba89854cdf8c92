"""Ingest landing-zone CSV files into raw tables with Spark, then validate and transform them."""
