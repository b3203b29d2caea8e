"""Every job with an SQL statement of what it returns must give the same rows as DuckDB running it."""

import importlib
import pathlib
import pkgutil

import pytest

import meterflow.plans
from tests.compare import columns_of_duck, diff, duck, rows_of_duck, rows_of_spark

SQL_DIR = pathlib.Path(meterflow.plans.__file__).parent / "sql"


def _jobs():
    jobs = {}
    for info in pkgutil.iter_modules(meterflow.plans.__path__):
        module = importlib.import_module(f"meterflow.plans.{info.name}")
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
                jobs[name] = fn
    return jobs


JOBS = _jobs()
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_sql(spark, name, dataset, request):
    root = request.getfixturevalue(dataset)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    df = JOBS[name](spark, root)
    con = duck(root)
    assert df.columns == columns_of_duck(con, sql)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert got == want, diff(got, want)
