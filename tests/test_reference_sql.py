"""Every job with reference SQL returns exactly the rows that SQL states, run in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from tessera.plans import reference_sql, reference_sql_names
from tests.conftest import data_dir
from tests.oracle import diff, duck

MODULES = [importlib.import_module(f"tessera.plans.{m}") for m in ("reports", "audits", "actions", "bookings", "ingest", "streams", "sketches", "schedules", "planning", "changes", "billing")]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    found = diff(job(name)(spark, root), duck(root), reference_sql(name))
    assert found is None, found
