"""Hand-made cases for the rules that are easy to get wrong: deduplication
order, window bounds, blank margins, exact thresholds, demand anchors, ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bronze_rows import us, write_bronze
from shelfwise.operators import conform, inventory, periods, reports
from shelfwise.operators.star import Filters, Star
from shelfwise.sources.bronze import BRONZE_SCHEMAS, SALES, Bronze

PRODUCTS = [(1, "Alpha", "Cat A", "$6.00 ", "$10.00 "), (2, "Beta", "Cat B", "$2.00 ", "$5.00 "),
            (3, "Gamma", "Cat A", "$1.00 ", "$0.00 ")]
# Stores 1 and 3 share a name on purpose.
STORES = [(1, "North", "City X", "Mall", "2020-01-01"), (2, "South", "City Y", "Mall", "2020-01-01"),
          (3, "North", "City Z", "Outlet Park", "2020-01-01")]
CALENDAR = [(us(str(dt.date(2023, 6, 1) + dt.timedelta(days=i))),) for i in range(153)]


def star_of(spark, tmp_path, sales, inventory_rows=()):
    folder = write_bronze(spark, str(tmp_path), sales=sales, products=PRODUCTS, stores=STORES,
                          inventory=inventory_rows, calendar=CALENDAR)
    return Star.from_bronze(Bronze(spark, folder))


def test_dedup_keeps_latest_delivery_with_tie_breaks(spark):
    rows = [
        (5, "2024-01-01", 1, 1, 3, "2024-02-01T00:00:00.000000Z", "sales_2024_01.csv"),
        (5, "2024-01-01", 1, 1, 4, "2024-03-01T00:00:00.000000Z", "sales_2024_01.csv"),
        (6, "2024-01-02", 1, 1, 1, "2024-02-01T00:00:00.000000Z", "a"),
        (6, "2024-01-02", 1, 1, 2, "2024-02-01T00:00:00.000000Z", "b"),
        (7, "2024-01-03", 1, 1, 1, "2024-02-01T00:00:00.000000Z", "a"),
        (7, "2024-01-03", 1, 1, 1, "2024-02-01T00:00:00.000000Z", "a"),
        (None, "2024-01-04", 1, 1, 1, "2024-02-01T00:00:00.000000Z", "a"),
        (None, "2024-01-05", 2, 1, 1, "2024-02-01T00:00:00.000000Z", "a"),
    ]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMAS[SALES])
    conformed = conform.conform_sales(bronze)
    got = {r["sale_id"]: r for r in conform.dedup_sales(conformed).collect()}
    assert len(got) == 4
    assert got[5]["units"] == 4
    assert got[6]["source_file"] == "b"
    assert got[None]["store_id"] == 2
    counts = conform.duplicate_sales_count(conformed).collect()[0].asDict()
    assert counts == {"delivered_rows": 8, "distinct_sale_ids": 3, "null_id_rows": 2,
                      "duplicates_removed": 4}


@pytest.mark.parametrize("days,cur,prev", [
    (1, ("2023-09-30", "2023-09-30"), ("2023-09-23", "2023-09-23")),
    (7, ("2023-09-24", "2023-09-30"), ("2023-09-17", "2023-09-23")),
    (30, ("2023-09-01", "2023-09-30"), ("2023-08-02", "2023-08-31")),
])
def test_period_windows(spark, tmp_path, days, cur, prev):
    star = star_of(spark, tmp_path, [(1, "2023-09-30", 1, 1, 1)])
    r = periods.resolve_period_windows(star, "2023-09-30", days).collect()[0]
    assert (str(r["current_start"]), str(r["current_end"])) == cur
    assert (str(r["previous_start"]), str(r["previous_end"])) == prev


def _by_store(spark, tmp_path):
    sales = [
        (1, "2023-09-20", 1, 1, 10),   # store 1: previous 100 at 40 profit, no current sales
        (2, "2023-09-20", 3, 1, 10),   # store 3: previous 100 ...
        (3, "2023-09-27", 3, 1, 9),    # ... current 90, same margin: exactly -10%
        (4, "2023-09-30", 9, 2, 1),    # an unknown store, left out of store rows
    ]
    star = star_of(spark, tmp_path, sales)
    return {r["store_id"]: r for r in
            periods.period_comparison_by_store(star, None, "2023-09-30", 7).collect()}


def test_store_that_stops_selling_loses_its_whole_margin(spark, tmp_path):
    r = _by_store(spark, tmp_path)[1]
    assert float(r["revenue_previous"]) == 100 and float(r["revenue_current"]) == 0
    assert r["revenue_change_pct"] == -1.0
    assert r["margin_current"] is None and r["margin_previous"] == pytest.approx(0.4)
    assert r["margin_change_pp"] == pytest.approx(-40.0)
    assert r["attention_flag"] == 1


def test_store_without_sales_has_zero_sums_and_no_flag(spark, tmp_path):
    rows = _by_store(spark, tmp_path)
    assert set(rows) == {1, 2, 3}
    r = rows[2]
    assert float(r["revenue_current"]) == 0 and r["units_previous"] == 0
    assert r["revenue_change_pct"] is None and r["margin_change_pp"] is None
    assert r["attention_flag"] == 0


def test_exact_ten_percent_drop_is_flagged(spark, tmp_path):
    r = _by_store(spark, tmp_path)[3]
    assert r["revenue_change_pct"] == pytest.approx(-0.1)
    assert r["attention_flag"] == 1


def test_names_merge_in_lists_but_count_by_id(spark, tmp_path):
    sales = [(1, "2023-09-20", 1, 1, 10), (2, "2023-09-20", 3, 1, 10), (3, "2023-09-27", 3, 1, 9)]
    star = star_of(spark, tmp_path, sales)
    listed = reports.stores_requiring_attention(star, None, "2023-09-30", 7).collect()
    assert [r["store_name"] for r in listed] == ["North"]
    assert float(listed[0]["revenue_previous"]) == 200
    count = periods.stores_requiring_attention_count(star, None, "2023-09-30", 7).collect()[0][0]
    assert count == 2


def test_weekday_average_skips_days_without_sales(spark, tmp_path):
    # Fridays in the 30-day window ending 2023-09-30: 09-01, 08, 15, 22, 29.
    sales = [(1, "2023-09-08", 1, 2, 2), (2, "2023-09-22", 1, 2, 6)]
    star = star_of(spark, tmp_path, sales)
    rows = {r["day_name"]: r for r in periods.revenue_by_weekday(star, "2023-09-30", 30).collect()}
    assert rows["Friday"]["avg_current"] == pytest.approx(20.0)


def test_weekly_trend_cuts_the_last_week_at_the_report_date(spark, tmp_path):
    sales = [(1, "2023-09-25", 1, 2, 1), (2, "2023-09-27", 1, 2, 1), (3, "2023-09-29", 1, 2, 10),
             (4, "2023-07-10", 1, 2, 1), (5, "2023-07-09", 1, 2, 1)]
    star = star_of(spark, tmp_path, sales)
    rows = periods.revenue_trend_12w(star, "2023-09-27").collect()
    assert [str(r["week_start_date"]) for r in rows] == ["2023-07-10", "2023-09-25"]
    last = rows[-1]
    assert float(last["revenue"]) == 10.0 and last["units"] == 12


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([(f"p{i}", v) for i, v in
                                enumerate([100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 10, 5])],
                               "name string, units long")
    got = reports.top_n_with_ties(df, "units", 10).collect()
    assert len(got) == 11
    few = reports.top_n_with_ties(df.limit(3), "units", 10).collect()
    assert len(few) == 3


def _positions(spark, tmp_path):
    last = "2023-09-30"
    sales = [(10 + i, last, s, p, 30) for i, (s, p) in enumerate([(1, 1), (1, 2), (2, 1), (2, 2)])]
    sales += [(20, "2023-09-15", 3, 1, 23),
              (21, "2023-07-02", 3, 3, 30)]  # 90 days before the chain's last sale
    inv = [(1, 1, 0), (1, 2, 2), (2, 1, 3), (2, 2, 7), (3, 1, 46), (3, 2, 5), (2, 3, 0), (3, 3, 5)]
    return star_of(spark, tmp_path, sales, inv)


def test_supply_status_and_flags(spark, tmp_path):
    star = _positions(spark, tmp_path)
    rows = {(r["store_id"], r["product_id"]): r
            for r in inventory.inventory_positions(star, "group").collect()}
    status = {k: r["supply_status"] for k, r in rows.items()}
    assert status[(1, 1)] == "Out of Stock"
    assert status[(1, 2)] == "Critical"
    assert status[(2, 1)] == "Warning"
    assert status[(2, 2)] == "Normal"
    assert status[(3, 2)] == "No Recent Demand" and rows[(3, 2)]["overstock_flag"] == 1
    assert status[(2, 3)] == "No Recent Demand" and rows[(2, 3)]["overstock_flag"] == 0
    # 46 units of stock against 23 recent units is exactly 60 days.
    assert rows[(3, 1)]["days_of_supply"] == pytest.approx(60.0)
    assert rows[(3, 1)]["overstock_flag"] == 1
    assert rows[(1, 1)]["replenishment_risk"] == 1 and rows[(2, 2)]["replenishment_risk"] == 0


def test_demand_anchor_group_versus_global(spark, tmp_path):
    star = _positions(spark, tmp_path)
    grp = {(r[0], r[1]): r for r in inventory.inventory_positions(star, "group").collect()}
    glo = {(r[0], r[1]): r for r in inventory.inventory_positions(star, "global").collect()}
    assert grp[(3, 3)]["supply_status"] == "Warning"
    assert glo[(3, 3)]["supply_status"] == "No Recent Demand"
    assert glo[(3, 3)]["overstock_flag"] == 1 and glo[(3, 3)]["recent_units"] is None


def test_sliced_kpis_include_and_exclude(spark, tmp_path):
    sales = [(1, "2023-09-20", 1, 1, 10), (2, "2023-09-21", 2, 2, 4), (3, "2023-09-22", 9, 1, 1)]
    star = star_of(spark, tmp_path, sales)
    everything = periods.sliced_sales_kpis(star, Filters()).collect()[0]
    assert everything["transaction_count"] == 3
    mall_b = periods.sliced_sales_kpis(star, Filters(include={"store_location": ["Mall"]},
                                                     exclude={"product_category": ["Cat A"]})).collect()[0]
    assert mall_b["transaction_count"] == 1 and float(mall_b["revenue"]) == 20.0


def test_zero_price_gives_no_margin_percentage(spark, tmp_path):
    star = star_of(spark, tmp_path, [])
    pct = {r["product_id"]: r["unit_margin_pct"] for r in star.dim_product.collect()}
    assert pct[3] is None and float(pct[1]) == 0.4


def test_plans_use_no_python_functions(spark, tmp_path):
    star = _positions(spark, tmp_path)
    for df in (periods.period_comparison_by_store(star, None, "2023-09-30", 7),
               inventory.supply_status_counts(star), reports.attention_history(star)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
