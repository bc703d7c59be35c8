"""Clinical event analytics on PySpark: cohorts, features, outcome models and phenotypes."""

__version__ = "0.1.0"
