"""brasa: a PySpark engine that turns fire-dispatch posts into a curated incident table."""

__version__ = "0.1.0"
