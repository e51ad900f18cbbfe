"""Sales-order warehouse on Spark that builds a star schema and reports from dirty ERP exports."""

__version__ = "0.1.0"
