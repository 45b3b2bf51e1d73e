"""Visitor reports on hand-written rows."""

import datetime as dt
import os

from daylake.plans import customers

PRODUCT = "track_id string, timestamp timestamp_ntz, interaction_type string, r42_product_id string"
ORDER = "track_id string, timestamp timestamp_ntz, r42_order_id string, r42_product_id string"


def at(minute, second=0, day=1):
    return dt.datetime(2024, 1, day, 10, minute, second)


def test_funnel_steps_follow_one_another(spark):
    views = spark.createDataFrame([("a", at(5)), ("a", at(1)), ("b", at(0)), ("c", at(9, day=2)), ("d", None), (None, at(0))], "track_id string, timestamp timestamp_ntz")
    products = spark.createDataFrame([
        ("a", at(0), "add_to_cart", "x"), ("a", at(1), "view", "x"), ("a", at(1, 30), "add_to_cart", "x"), ("b", at(3), "view", "x"),
        ("b", at(2), "add_to_cart", "x"), ("c", at(8, day=2), "add_to_cart", "x"), ("d", at(3), "view", "x")], PRODUCT)
    orders = spark.createDataFrame([("a", at(1, 30), "o1", "x"), ("b", at(1), "o2", "x"), ("b", at(9), None, "x")], ORDER)
    got = [tuple(r) for r in customers.funnel(views, products.unionByName(products), orders).orderBy("day").collect()]
    # a orders in the second it adds to the cart; b's order comes before its cart; c only acts before its first view.
    assert got == [(dt.date(2024, 1, 1), 2, 2, 2, 1), (dt.date(2024, 1, 2), 1, 0, 0, 0)]


def test_carts_end_with_removal_or_order(spark, scratch_dir):
    products = spark.createDataFrame([
        ("a", at(1), "add_to_cart", "x"), ("a", at(2), "remove_from_cart", "x"), ("a", at(3), "add_to_cart", "x"), ("a", at(4), "add_to_cart", "y"),
        ("b", at(1), "add_to_cart", "x"), ("b", at(1), "remove_from_cart", "x"), ("c", at(1), "add_to_cart", "x"), ("c", at(5), "add_to_cart", None),
        ("e", at(1), "add_to_cart", "x")], PRODUCT)
    orders = spark.createDataFrame([("c", at(2), None, "x"), ("a", at(4, 1), "o", "y"), ("e", at(0), "o", "x"), ("e", at(9), "o", "z")], ORDER)
    carts = customers.left_in_cart(products, orders)
    assert sorted(map(tuple, carts.collect())) == [("a", 1, at(3)), ("e", 1, at(1))]
    links = spark.createDataFrame([("a", "042", "k1"), ("a", "42", "k2"), ("a", "7", None), ("b", "42", "k3")], "UUID string, key string, Value string")
    written = customers.write_audience(carts, links, scratch_dir + "/audience")
    assert sorted((r.key, r.cookie) for r in written.collect()) == [("042", "k1"), ("42", "k2")]
    assert {p.rsplit("=")[-1] for p in os.listdir(scratch_dir + "/audience") if "=" in p} == {"042", "42"}


def test_visitors_belong_to_the_customer_named_last(spark):
    views = spark.createDataFrame([("a", at(1), 1, 70), ("a", at(2), 2, 80), ("a", at(3), 3, None), ("b", at(1), 4, 80), ("b", at(1), 5, 70), ("b", None, 6, 80), ("c", at(1), 7, None)],
                                  "track_id string, timestamp timestamp_ntz, id bigint, cx_id bigint")
    assert sorted(map(tuple, customers.visitor_owners(views).collect())) == [("a", 80), ("b", 70)]
    orders = spark.createDataFrame([
        ("o1", at(1), 2, None, "pending", 5), ("o1", at(1), 2, "a", "pending", 9), ("o1", at(5), 3, "b", "paid", None), ("o2", at(1), 4, "a", "paid", 3),
        ("o2", at(2), 5, "a", "refunded", 3), ("o3", None, 6, "a", "paid", 1)], "r42_order_id string, timestamp timestamp_ntz, id bigint, track_id string, r42_payment_status string, r42_total_price int")
    assert sorted(map(str, customers.customer_orders(orders).collect())) == sorted(map(str, [
        *spark.createDataFrame([("a", 9), ("a", None), (None, 1)], "track_id string, paid int").collect()]))


def test_a_view_stored_under_two_paths_counts_in_each(spark):
    views = spark.createDataFrame([(1, 101, "http://a.test/x?y"), (1, 101, "http://a.test/z"), (2, 101, "http://a.test/x#f"), (3, None, None)], "id bigint, site_number int, url string")
    events = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (99, 12), (None, 13)], "ref_id bigint, id bigint")
    orders = spark.createDataFrame([(1, "o"), (2, "o"), (3, None)], "ref_id bigint, r42_order_id string")
    got = {(r.site_number, r.path): tuple(r)[2:] for r in customers.outcomes(views, events, orders, events.limit(0)).collect()}
    assert got == {(101, "/x"): (2, 2, 1, 0), (101, "/z"): (1, 1, 1, 0), (None, None): (1, 0, 0, 0)}
