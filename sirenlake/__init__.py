"""Emergency dispatch analytics on Apache Spark.

The package contains column expressions (``functions``), readers and writers (``sources``),
DataFrame transformations (``operators`` and ``models``), streaming jobs (``streaming``), and the
predefined jobs and queries built from them (``plans``).
"""

__version__ = "0.1.0"
