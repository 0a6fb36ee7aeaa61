"""Results that SQL can state equal what DuckDB computes from the tables that the build has written.

The written tables themselves are checked on hand-made rows in test_fixture_pipeline.py.
"""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from grainmart import jobs
from grainmart.plans import build
from grainmart.plans.pipeline import pipeline_for
from tests.compare import row_set

SQL = {p.stem: p for p in (Path(build.__file__).parent / "sql").glob("*.sql")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def duck(spark, folder):
    p = pipeline_for(spark, folder)
    build.build_layers(p, ["stg", "int", "mart"])
    p.campaign_lines()
    con = duckdb.connect()
    for name, table in p.folders.items():
        if not name.startswith("raw_"):
            # The facts' months are in the names of their folders.
            months = ", hive_types = {purchase_month: DATE}" if name.startswith("fct_") else ""
            files = f"read_parquet('{table.removeprefix('file:')}/**/*.parquet'{months})"
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM {files}")
    deliveries, sales = "has_delivery_measurement AND in_analysis_window", "is_sale_eligible AND in_analysis_window"
    con.execute(f"CREATE VIEW measured AS SELECT * FROM fct_orders WHERE {deliveries}")
    con.execute(f"CREATE VIEW measured_lines AS SELECT * FROM fct_order_items WHERE {deliveries}")
    con.execute(f"CREATE VIEW sale_window AS SELECT * FROM fct_orders WHERE {sales}")
    con.execute("CREATE VIEW benchmark AS SELECT 100 * avg(is_late::INT) AS benchmark FROM measured")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, folder, duck, name):
    expected = duck.execute(SQL[name].read_text())
    columns = [d[0] for d in expected.description]
    got = getattr(jobs, name)(spark, folder)
    assert name == "business_checks" or got.columns == columns
    assert row_set(got.select(*columns).collect()) == row_set(expected.fetchall())
