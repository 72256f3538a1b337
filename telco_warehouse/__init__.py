"""A Spark warehouse for telecom subscribers, complaints and revenue.

It lands operational source tables and daily change feeds into keyed landing
tables, enriches subscribers and complaints into detail tables, keeps the
newest version of every record in final tables, and reports active
subscribers and revenue per country.  Every step is a DataFrame plan that
Spark optimises and distributes; see the README for the jobs and queries.
"""

__version__ = "0.1.0"
