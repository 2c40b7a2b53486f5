"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from pricewise.plans import panels, panels_sql, period_prices, period_prices_sql, quotes, quotes_sql
from tests.compare import duck_tables, mismatches

TABLES = ["quotes", "monthly_prices", "annual_prices", "member_returns", "constituents"]
JOBS = {**{n: getattr(period_prices, n) for n in period_prices_sql.REFERENCE_SQL},
        **{n: getattr(quotes, n) for n in quotes_sql.REFERENCE_SQL},
        **{n: getattr(panels, n) for n in panels_sql.REFERENCE_SQL}}
SQL = {**period_prices_sql.REFERENCE_SQL, **quotes_sql.REFERENCE_SQL, **panels_sql.REFERENCE_SQL}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    base = f"{data_dir}/{dataset}"
    want = duck_tables(base, TABLES).sql(SQL[name]).df()
    got = JOBS[name](spark, base).toPandas()
    assert mismatches(got, want) == []
