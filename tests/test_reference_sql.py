"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from admitflow.operators import funnel_sql
from admitflow.plans import jobs, report_sql
from admitflow.sources import tables_sql
from tests.compare import assert_same, duckdb_for
from tests.conftest import data_root


def _pairs():
    out = []
    for module in (funnel_sql, report_sql, tables_sql):
        for attr in dir(module):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                out.append((name, getattr(module, attr)))
    return sorted(out)


PAIRS = _pairs()


def _folders():
    root = data_root()
    return [str(root / "sf0.01"), str(root / "odd")] if (root / "odd").exists() else [str(root / "sf0.01")]


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: p.rsplit("/", 1)[-1])
def folder(request):
    return request.param


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, folder, name, sql):
    job = getattr(jobs, f"run_{name}")
    con = duckdb_for(folder)
    assert_same(job(spark, folder), con, sql, f"{name}@{folder}")
