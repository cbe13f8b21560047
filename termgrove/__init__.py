"""Build, maintain and query clinical concept trees on Apache Spark.

``termgrove.plans`` and ``termgrove.streaming`` contain the jobs, ``termgrove.operators`` the
DataFrame transformations they use, ``termgrove.functions`` the column expressions and
``termgrove.sources`` the code for reading and publishing tables.
"""

__version__ = "0.1.0"
