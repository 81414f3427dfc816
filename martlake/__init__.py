"""Retail analytics on Apache Spark.

Lands raw retail feeds, harmonises and quarantines them (silver), builds a star
schema with revenue, return and vendor marts (gold), and runs return-risk
scoring, executive KPIs, dashboard measures, retrieval and report generation on
top, all as DataFrame jobs.
"""

__version__ = "0.1.0"
