"""Mirror published statistics to an object store and build reports with Spark."""

__version__ = "0.1.0"
