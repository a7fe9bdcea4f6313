"""Card-spending analytics on Spark.

Repairs raw card-transaction exports, cleans them through bronze, silver and
gold tables, categorises merchants, builds a 55-feature behavioural profile per
customer, segments customers with MLlib and reports on spending by time,
place, category, cohort and segment.  Every operator is a plain
``DataFrame -> DataFrame`` function; ``cardlens.plans.jobs`` wires them to a
folder of Parquet tables.
"""

from cardlens.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
