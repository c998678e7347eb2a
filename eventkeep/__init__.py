"""Event analytics and data lifecycle jobs on PySpark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame transforms), ``sources``
(readers and writers), ``plans`` (batch jobs), ``streaming`` (streaming jobs), ``models`` (ML
models), and ``queries`` (predefined queries that run these on a directory of Parquet datasets).
"""

__version__ = "0.2.0"
