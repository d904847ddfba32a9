"""stumpline: ball-by-ball match analytics on Spark.

The package loads nested match documents into four tables (players, matches,
innings, deliveries) and runs team, batting, bowling, graph and data-quality
reports over them as Spark DataFrame plans.
"""

__version__ = "0.1.0"
