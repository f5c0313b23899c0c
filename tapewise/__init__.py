"""tapewise: storage and job-log analytics on Apache Spark.

From archived batch-job reports and a dataset catalog, tapewise works out
which datasets are read each day and week, and what a "delete after N idle
weeks" disk policy would cost: the disk it needs, the bytes it must recall
from tape and the bytes it frees, for many policies and tier slices in one
Spark plan. It also measures how soon new datasets are first read,
summarises job retries and reconciles the derived tables.

Every operator is a function from DataFrames to DataFrames built from Spark
built-ins; nothing inside collects data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
