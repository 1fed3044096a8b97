"""Raw, Silver and Gold layers for public travel expenses, built and analysed on Spark."""

__version__ = "0.1.0"
