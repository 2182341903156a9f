"""starflow: a Spark warehouse for periodic files of raw taxi-trip records.

Landed trip lines are typed and validated, deduplicated by business key, loaded
incrementally into a star schema (calendar, zone and code dimensions, trip fact),
rolled up into a reporting summary and logged load by load. Every step is a
DataFrame job, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
