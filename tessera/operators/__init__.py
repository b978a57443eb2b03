"""DataFrame operators: constraints, referential actions, business rules, folds, keys and reports.

Operators take DataFrames plus column names and return DataFrames; none collects data to
the driver.  Violations come back as rows carrying the name of the failed rule.
"""
