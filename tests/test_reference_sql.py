"""Every query that has reference SQL beside its code gives the same rows as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import labelloop
from tables import sf
from oracle import assert_same

ROOT = Path(labelloop.__file__).resolve().parent


def _jobs():
    found = {}
    for sql in sorted(ROOT.glob("**/sql/*.sql")):
        package = ".".join(["labelloop", *sql.parent.parent.relative_to(ROOT).parts])
        pkg = importlib.import_module(package)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{package}.{info.name}")
            job = getattr(module, f"{sql.stem}_job", None)
            if job is not None:
                found[sql.stem] = (job, sql.read_text())
    return found


JOBS = _jobs()


def test_every_sql_file_has_a_job():
    stems = {p.stem for p in ROOT.glob("**/sql/*.sql")}
    assert stems == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, name):
    job, sql = JOBS[name]
    folder = sf("0.01")
    assert_same(job(spark, folder), folder, sql)
