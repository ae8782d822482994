"""Compare a DataFrame with the rows of a DuckDB statement over the same tables."""

import os

import duckdb
import pandas as pd


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con.execute(sql).df()


def _cell(v):
    import datetime as dt
    import decimal

    import numpy as np

    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_cell(e) for e in list(v)])
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, float) and np.isnan(v):
        return "None"
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, (int, np.integer, float, np.floating, decimal.Decimal)) and not isinstance(v, bool):
        return repr(round(float(v), 6))
    return str(v)


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in row) for row in frame[columns].itertuples(index=False, name=None))


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    """The DataFrame holds exactly the rows of the DuckDB statement (as a multiset)."""
    ours = df.toPandas()
    expected = duck_frame(tables_dir, sql)
    columns = list(ours.columns)
    assert set(columns) <= set(expected.columns), (columns, list(expected.columns))
    assert rows_of(ours, columns) == rows_of(expected, columns)
