"""Jobs: each reads the model's tables under a root folder and returns its result DataFrame.

Every job has the signature ``job(spark, root)``.  Jobs whose work is a write (a snapshot, a
quarantine) perform it in a fresh run folder under :func:`tessera.session.snapshot_root`
and return the written result read back.  Reference SQL for a job, where its result can be
stated in SQL, lives in ``sql/<job>.sql`` and is loaded with :func:`reference_sql`.
"""

from tessera.plans.sql import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
