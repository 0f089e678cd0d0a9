"""Every analysis that has reference SQL must return the same rows as DuckDB
running that SQL over the raw tables, on the sf0.01 tables and on the small
odd copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import reviewlake.operators as ops_pkg
import reviewlake.plans as plans_pkg
import reviewlake.sources as src_pkg
import reviewlake.streaming as stream_pkg
from reviewlake.plans import integrity, jobs, studies, warehouse
from reviewlake.streaming import jobs as streams
from tests.compare import diff, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import duck


def reference_sql() -> dict[str, str]:
    """``NAME_SQL`` constants of the library, keyed by the job name."""
    found = {}
    for pkg in (ops_pkg, plans_pkg, src_pkg, stream_pkg):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for attr, value in vars(mod).items():
                if attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_"):
                    found[attr[:-4].lower()] = value
    return found


def job(name):
    for mod in (jobs, warehouse, studies, integrity, streams):
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


CASES = sorted(n for n in reference_sql() if job(n) is not None)


def test_reference_sql_found():
    assert len(CASES) > 20


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    got = job(name)(spark, data)
    expected = duck(data).sql(reference_sql()[name])
    assert list(got.columns) == [c for c in expected.columns], (got.columns, expected.columns)
    a, b = rows_of_spark(got), rows_of_duck(expected)
    assert same_rows(a, b), diff(a, b)
