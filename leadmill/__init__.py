"""Sales and marketing analytics over CRM dumps, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
