"""How often reports go over the sales, and what they move. All rows are made up for the tests."""

import pytest

from bronze_rows import us, write_bronze
from shelfwise import jobs


@pytest.fixture
def folder(spark, tmp_path):
    return write_bronze(
        spark, str(tmp_path / "bronze"), products=[(1, "Alpha", "A", "$6.00", "$10.00"), (2, "Beta", "B", "$1.00", "$5.00")],
        stores=[(1, "North", "X", "Mall", "2020-01-01")], calendar=[(us("2024-01-02"),), (us("2024-01-09"),)],
        sales=[(1, "2024-01-02", 1, 1, 2), (2, "2024-01-09", 1, 2, 2), (3, "2024-01-09", 1, 1, 1), (3, "2024-01-09", 1, 1, 1)])


def test_margin_drivers_build_the_sales_once(spark, folder):
    drivers = jobs.margin_change_drivers(spark, folder)
    assert not any("bronze_sales" in f for f in drivers.inputFiles())
    moved = {(r["level"], r["member"]): r["contribution_pp"] for r in drivers.collect()}
    # From 40% (one product) to 12 of 20.
    assert sum(v for (level, _), v in moved.items() if level == "product") == pytest.approx(20)


def test_restatements_move_no_prices(spark, folder):
    states = jobs.revenue_restatements(spark, folder)
    lists = [x for x in states._jdf.queryExecution().optimizedPlan().toString().splitlines() if "collect_list(" in x]
    assert lists and not any("amount" in x or "price" in x for x in lists)
    assert [(r["year_month"], r["revenue_now"]) for r in states.collect()] == [("2024-01", 40)]
