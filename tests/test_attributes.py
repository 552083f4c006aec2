"""Hand-computed results of filtered stock measures, transfers, exact bands and
published reports. All rows are made up."""

import datetime as dt

import pytest

from bronze_rows import us, write_bronze
from shelfwise import jobs
from shelfwise.operators import attributes, periods, reports
from shelfwise.operators.star import Filters, Star
from shelfwise.sources.bronze import Bronze

PRODUCTS = [(1, "Alpha", "Cat A", "$6.00", "$10.00"), (2, "Beta", None, "$2.00", "$5.00")]
STORES = [(1, "North", "City X", "Mall", "2020-01-01"), (2, "South", "City Y", "Mall", "2020-01-01"),
          (3, "West", "City Y", "Outlet Park", "2024-06-02")]
CALENDAR = [(us(str(dt.date(2023, 6, 1) + dt.timedelta(days=i))),) for i in range(122)]      # to 2023-09-30
SALES = [(1, "2023-09-28", 1, 1, 30), (2, "2023-09-20", 1, 1, 30), (3, "2023-09-28", 2, 1, 3),
         (4, "2023-09-28", 9, 2, 4), (5, "2023-10-02", 2, 2, 1)]
STOCK = [(1, 1, 4), (2, 1, 12), (3, 1, 5), (2, 2, 7), (9, 2, 1)]


@pytest.fixture
def folder(spark, tmp_path):
    return write_bronze(spark, str(tmp_path / "bronze"), SALES, PRODUCTS, STORES, STOCK, CALENDAR)


@pytest.fixture
def star(spark, folder):
    return Star.from_bronze(Bronze(spark, folder))


def test_transfers_serve_needs_from_the_largest_surplus(star):
    # Store 1 sells 60 a month, so 7 days need 14: it lacks 10. Store 2 can give
    # 12 - 2 * 3 = 6, store 3 all of its 5.
    got = {tuple(r) for r in jobs.transfers.stock_transfer_plan(star).collect()}
    assert got == {(1, 2, 1, 6), (1, 3, 1, 4)}


def test_default_date_ignores_sales_after_the_calendar(star):
    rows = {(r[0], r[1]): r for r in attributes.period_comparison_by_attributes(star).collect()}
    assert set(rows) == {("City X", "Cat A"), ("City Y", "Cat A"), (None, None)}
    assert (rows["City X", "Cat A"]["units_current"], rows["City X", "Cat A"]["units_previous"]) == (30, 30)
    by_store = {r["store_id"]: r["units_current"] for r in periods.period_comparison_by_store(star).collect()}
    assert by_store == {1: 30, 2: 3, 3: 0}


def test_unchanged_margin_is_up(star):
    # 30 units in both periods at one price and cost.
    bands = {r["store_id"]: r for r in reports.change_bands(star).collect()}
    assert (bands[1]["margin_band"], bands[1]["revenue_change_band"]) == ("up", "up")
    assert bands[3]["margin_band"] is None


def test_stock_filters(spark, folder, star):
    rows = {(r[0], r[1]): r for r in attributes.stock_by_attributes(star, filters=Filters(exclude={"product_category": ["Cat A"]})).collect()}
    assert {k: (r["stock_on_hand"], r["recent_units"]) for k, r in rows.items()} == {("City Y", None): (7, 1), (None, None): (1, 4)}
    only = {"include": {"store_city": ["City Y"]}}
    assert {(r["store_name"], r["product_name"]) for r in jobs.overstock_positions(spark, folder, **only).collect()} == {
        ("South", "Alpha"), ("South", "Beta"), ("West", "Alpha")}
    assert jobs.replenishment_alerts(spark, folder, **only).count() == 0
    assert [r["store_name"] for r in jobs.replenishment_alerts(spark, folder).collect()] == ["North"]


def test_a_filter_does_not_narrow_its_own_values(star):
    got = attributes.available_filter_values(star, Filters(include={"store_city": ["City Y"]})).collect()
    values = lambda a: [r["value"] for r in sorted(got, key=lambda r: r["sort_order"]) if r["attribute"] == a]
    assert values("store_city") == ["City X", "City Y"] and values("store_name") == ["South", "West"]
    assert values("month_name") == ["June", "July", "August", "September"]


def test_single_store_trend(star):
    trend = lambda city: periods.selected_store_trend(star, Filters(include={"store_city": [city]}), "2023-09-30").collect()
    assert [(str(r["week_start_date"]), int(r["revenue"])) for r in trend("City X")] in (
        [("2023-09-18", 300), ("2023-09-25", 300)], [("2023-09-25", 300), ("2023-09-18", 300)])
    assert trend("City Y") == []
