"""plantlens: sensor statistics and gear-manufacturing reports as Spark DataFrame jobs."""

__version__ = "0.1.0"
