"""Compare a Spark DataFrame with rows computed by DuckDB or by hand."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck_rows(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else str(a) == str(b)
    try:
        from decimal import Decimal
        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return abs(float(a) - float(b)) <= tol
    except TypeError:
        pass
    return a == b


def _key_text(value):
    if value is None:
        return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def assert_same_rows(spark_df, expected: pd.DataFrame, key, tol: float = 1e-6):
    """Every column of ``spark_df`` equals ``expected`` row for row, matched on ``key``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) <= set(expected.columns), (cols, list(expected.columns))
    exp = expected[cols].copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date":
            exp[field.name] = pd.to_datetime(exp[field.name]).dt.date
            exp[field.name] = exp[field.name].astype(object).where(exp[field.name].notna(), None)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"

    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(_key_text(_norm(rec[c])) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = {c: _norm(v) for c, v in rec.items()}
        return out

    g, e = keyed(got), keyed(exp)
    missing = set(e) - set(g)
    assert not missing, f"missing keys, e.g. {sorted(missing, key=str)[:5]}"
    bad = []
    for k, row in e.items():
        for c in cols:
            if not _close(g[k][c], row[c], tol):
                bad.append((k, c, g[k][c], row[c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
