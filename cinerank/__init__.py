"""cinerank: a PySpark engine for movie ratings analytics and recommendations.

Every function takes and returns DataFrames; the caller owns the SparkSession.
Importing the package starts no Spark work.
"""

__version__ = "0.1.0"
