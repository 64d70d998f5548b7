"""tripworks: trip-table pipelines and Spark run diagnostics on the PySpark DataFrame API.

Every public function takes and returns DataFrames (or writes them); nothing is collected
to the driver except small, bounded summaries such as a 72-row period check.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
