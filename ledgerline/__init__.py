"""ledgerline: a PySpark engine for retail transaction warehousing and customer analytics.

Dirty landed sales lines are profiled, cleaned under three rule sets (exploration,
load-file preparation and warehouse), loaded batch by batch into a stage -> core -> mart
star schema with a Type 2 customer dimension, and summarised into business measures
(revenue trends, cohort retention, RFM segments, role-filtered KPIs).

Every operator is a DataFrame -> DataFrame function built from Spark SQL expressions, so
Catalyst plans it and the work stays in the JVM.
"""

__version__ = "0.1.0"
