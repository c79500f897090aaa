"""Bronze, Silver and Gold tables of security incidents and their cost, built with Spark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations, ``sources`` readers
and writers, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
