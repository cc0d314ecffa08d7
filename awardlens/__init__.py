"""Clean and analyze a public register of government contracts with PySpark.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations.
``plans`` and ``streaming`` contain the jobs that read and write directories, and ``queries``
runs each of them against a directory of register tables.
"""

__version__ = "0.1.0"
