"""Company filings and stock prices on Spark: load, reconcile, analyse and audit."""

__version__ = "0.1.0"
