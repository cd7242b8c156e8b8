"""An insurance-claims lakehouse on PySpark: validation, a versioned lake, KPI models, reports and streams."""

__version__ = "0.1.0"
