"""A retail sales and inventory warehouse on PySpark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` handles I/O, ``plans`` and ``streaming`` contain the jobs that maintain
stored tables, and ``queries`` provides predefined reports over a directory of tables.
"""

__version__ = "0.1.0"
