"""Jobs compared with their reference SQL run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from spokewise import catalog
from spokewise.oracles import ORACLES

TABLES = ["file_lines", "landed_files", "system_profiles", "source_ledger"]


def normalize(value):
    if isinstance(value, list):
        return tuple(value)
    return value


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    got = sorted((tuple(normalize(v) for v in r) for r in getattr(catalog, name)(spark, folder).collect()), key=repr)
    assert got == duck_rows(folder, ORACLES[name])
