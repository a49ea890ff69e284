"""Sales analytics on Spark: read, clean and store order lines, then report on them."""

__version__ = "0.1.0"
