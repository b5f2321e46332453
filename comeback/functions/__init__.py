"""Spark SQL expression builders. They take and return SQL strings without accessing data."""
