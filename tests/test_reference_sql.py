"""Queries whose result plain SQL can state, compared with naive DuckDB SQL over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from stowage.operators.sql import reference_names, reference_sql
from stowage.plans import batch, streams

TABLES = ("photo", "disk", "ram", "photo_on_disk", "ram_on_disk", "change_requests", "lookups")


def _job(name):
    return getattr(batch, name, None) or getattr(streams, name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    src = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    return con, src


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, duck, name):
    con, src = duck
    df = _job(name)(spark, src)
    res = con.execute(reference_sql(name))
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())
