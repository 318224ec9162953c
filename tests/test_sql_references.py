"""Every job that carries a ``<NAME>_SQL`` reference must return exactly the
rows DuckDB computes from that SQL over the same input tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import tables_dir
from tests.oracle import assert_same

PLAN_MODULES = ("load_log", "staging", "viewer", "landing", "extract", "ingest", "streams", "uploads", "history")


def _references():
    out = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"revcast.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            job = attr[: -len("_SQL")].lower()
            if callable(getattr(mod, job, None)):
                out.append(pytest.param(mod, job, getattr(mod, attr), id=f"{mod_name}.{job}"))
    return out


@pytest.mark.parametrize("module,job,sql", _references())
def test_job_matches_sql(spark, sf_dir, module, job, sql):
    assert_same(getattr(module, job)(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("module,job,sql", _references())
def test_job_matches_sql_on_irregular_rows(spark, module, job, sql):
    """The same check over the small tables holding NULLs, repeated rows and repeated keys."""
    odd = tables_dir("odd")
    assert_same(getattr(module, job)(spark, odd), sql, odd)
