"""Hospital operations analytics on PySpark: a medallion data lake (bronze, silver, gold), a warehouse and reports."""

__version__ = "0.1.0"
