"""tessera: validation, maintenance and reporting over related tables, built on Spark.

The worked domain is conference management: venues, conferences, dated sessions, talks,
extras, admissions of participants to sessions, organizer teams and funders.  Every
operator is a function from DataFrames to DataFrames, so the rules scale with the cluster
and are planned by Catalyst; the conference model in :mod:`tessera.model` is one
configuration of them.
"""

__all__ = ["model"]
