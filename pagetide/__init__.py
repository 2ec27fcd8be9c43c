"""Web-traffic analytics on Spark: page catalog, attribution, traffic reports and their warehouse."""

__version__ = "0.1.0"
