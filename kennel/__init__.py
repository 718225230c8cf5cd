"""Retail sales analytics on Spark: load, validate and profile sales exports, split them into a
snowflake schema in batch or from a message stream, and compute ranked marts and reports."""
