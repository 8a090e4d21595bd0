"""Wide rows are shuffled once for all that is done with them by the same keys."""

from __future__ import annotations

import datetime as dt

from lotlens.operators import entity as E
from lotlens.operators import master as M
from lotlens.operators import series

LOTS = ("catalog_item_id long, catalog_header_id long, garden_id long, grade_id long, final_component_id long, lot_number string, "
        "e_auction_lot_num string, sale_date timestamp_ntz, offer_date timestamp_ntz, purchased_quantity double, purchased_price double")
HEADERS = "catalog_header_id long, buying_center_id long, buying_type_id long, buying_channel_id long"
SALES = ("garden_name string, full_component_code string, quality_variance string, date timestamp_ntz, purchase_flag string, "
         "channel string, purchased_price_detail double, purchased_quantity_detail double, invoice_wt double")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_a_lot_are_one_lot_to_agent_matching(spark):
    day = dt.datetime(2024, 1, 3)
    agent = (1, 10, 5, 6, None, "L1", None, None, day, 40.0, None)
    auction = (2, 20, 5, 6, None, None, "L1", day, None, None, 9.0)
    headers = spark.createDataFrame([(10, 1, 2, M.AGENT_CHANNEL), (20, 1, 1, 1)], HEADERS)

    def links(*rows):
        found = M.match_agent_lots(spark.createDataFrame(rows, LOTS), headers)
        return [(r["agent_item_id"], r["auction_item_id"], r["agent_quantity"]) for r in found.collect()]

    assert links(agent, auction, auction, agent) == [(1, 2, 40.0)]
    # The same price and quantity, but in other columns: not a copy.
    assert links(agent, auction, (2, 20, 5, 6, None, "L1", "L1", day, None, None, 9.0)) == []


def test_lookups_by_the_same_key_share_one_shuffle(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3)] + [dt.datetime(2024, 3, 1)]
    rows = spark.createDataFrame([("b", "c", d) for d in days] + [(None, "c", days[2]), ("b", None, days[2])],
                                 "buying_center_code string, full_component_code string, date timestamp_ntz")
    one = spark.createDataFrame([("c", days[0], 1.0), ("c", days[1], 2.0)], "full_component_code string, date timestamp_ntz, x double")
    two = spark.createDataFrame([("b", "c", days[1], 7.0)],
                                "buying_center_code string, full_component_code string, date timestamp_ntz, y double")
    out = series.look_up(rows, [series.latest_lookup(one, ["full_component_code"], ["x"], rows),
                                series.latest_lookup(two, ["buying_center_code", "full_component_code"], ["y"], rows)])
    assert _plan(out).count("REPARTITION_BY_COL") == 1
    assert sorted(map(str, out.collect())) == sorted(str(r) for r in spark.createDataFrame(
        [("b", "c", days[0], None, None), ("b", "c", days[1], 1.0, None), ("b", "c", days[2], 2.0, 7.0),
         ("b", "c", days[3], 2.0, 7.0), (None, "c", days[2], 2.0, None), ("b", None, days[2], None, None)],
        "buying_center_code string, full_component_code string, date timestamp_ntz, x double, y double").collect())


def test_features_at_cutoff_shuffle_sales_and_then_only_the_last_ones(spark):
    def sale(day, price, weight=1.0):
        return ("g", "c", "+", dt.datetime(2023 + day // 300, 1, 1) + dt.timedelta(days=day % 300), "T", "Auction", price, 2.0, weight)

    sales = spark.createDataFrame([sale(1, 10.0), sale(2, 12.5), sale(301, 20.0), sale(302, None, 5.0)], SALES)
    names = ["A_A_G_C_AP_MA2", "T_A_G_C_PD_MA3", "A_A_G_C_AP_MA4", "A_A_G_C_IW_MA2", "T_P_G_C_AP_MA1"]
    out = E.features_at_cutoff(sales, "GC", names)
    assert _plan(out).count("Exchange") == 2
    # Price steps are 10, 2 (2.5 to even) and 8 (7.5 to even); the last snapshot has a weight but no price.
    assert [tuple(r) for r in out.collect()] == [("g", "c", 16.25, 20.0 / 3, None, 3.0, None)]


def test_splitting_purchases_keeps_lots_in_the_order_of_their_join(spark):
    rows = [(1, 5.0, 71, 2.0), (1, 5.0, 72, 3.0), (2, None, 71, 4.0), (3, 6.0, None, None)]
    lots = (spark.createDataFrame(rows, "catalog_item_id long, own_quantity double, competitor_id long, competitor_quantity double")
            .repartition("catalog_item_id").sortWithinPartitions("catalog_item_id"))
    out = M.segment_purchases(lots)
    plan = _plan(out)
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    found = sorted((r["catalog_item_id"], r["purchase_flag"], r["split_flag"], r["quantity"]) for r in out.collect())
    assert found == [(1, "C", "Y", 2.0), (1, "C", "Y", 3.0), (1, "T", "Y", 5.0), (2, "C", "N", 4.0), (3, "T", "N", 6.0)]


def test_prices_before_a_block_are_averaged_before_rows_are_expanded(spark):
    sales = spark.createDataFrame([("g", "c", "+", dt.datetime(2023, 1, 1), "T", "Auction", 10.0, 2.0, 1.0)], SALES)
    plan = _plan(E.price_lookup(sales, "GC").added[0])
    assert plan.rindex("HashAggregate") > plan.rindex("Generate")  # the leaves of a plan come last
