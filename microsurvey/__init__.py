"""Household-survey microdata on Spark.

Ingest yearly survey waves, harmonise them across questionnaire eras, link
people to households, and compute weighted income, poverty and inequality
statistics as ordinary DataFrame plans.

Layout:

- ``functions``: column expressions (null rules, era switches, CSV cells).
- ``operators``: estimators over any DataFrame (prefix sums, quantiles,
  means with standard errors, Gini, Lorenz, poverty indices).
- ``sources``: stored tables, raw wave deliveries, dictionary, export.
- ``plans``: the survey's own tables and reports, built from the above.
- ``streaming``: continuous ingest of wave deliveries.
"""

__version__ = "0.1.0"
