"""Retail catalog cleaning, order processing and sales analytics on PySpark."""
