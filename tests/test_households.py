"""Households and linked ids against a plain union of sets."""

from __future__ import annotations

import random
import re

import pytest

from opsframe.operators.components import smallest_linked
from opsframe.plans import households
from opsframe.sources.tables import read_table


def united(pairs):
    """The smallest member of each id's set, after uniting the sets of all pairs."""
    parent = {}

    def top(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {x: top(x) for x in list(parent)}


def test_linked_ids_equal_united_sets(spark):
    pick = random.Random(3)
    chain = list(range(1000, 1300))
    star = [(5000, n) for n in range(5001, 5400)]
    mixed = [(pick.randrange(900), pick.randrange(900)) for _ in range(500)]
    shuffled = pick.sample(chain, len(chain))
    links = [*zip(chain, chain[1:]), *zip(shuffled[:40], shuffled[1:41]), *star, *mixed, *mixed[:50]]
    found = smallest_linked(spark.createDataFrame([*links, (7777, 7777), (None, 3)], "x long, y long"))
    expected = united([(a, b) for a, b in links if a != b])
    rows = found.collect()
    assert len(rows) == len(expected) and {r.id: r.smallest for r in rows} == expected


def test_no_links_give_no_rows(spark):
    assert smallest_linked(spark.createDataFrame([], "a string, b string")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_households_equal_united_sets(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    feeds, sent = (read_table(spark, base, name).collect() for name in ("feed_customers", "feed_addresses"))
    known = {(r.customer_id, r.feed) for r in feeds if r.feed in ("sales", "streaming")}
    places = [r for r in feeds if r.feed in ("marketing", "retail")] + [r for r in sent if (r.customer_id, r.feed) in known]
    links = [(("id", r.customer_id), ("id", r.customer_id)) for r in feeds]
    for r in feeds:
        digits = re.sub("[^0-9]", "", (r.phone_number or "").strip(" ").removeprefix("+1"))[:10]
        if len(digits) == 10:
            links.append((("id", r.customer_id), ("phone", digits)))
    for r in places:
        line1, line2, code = ((v or "").strip(" ").lower() for v in (r.address_line1, r.address_line2, r.zip_code))
        if line1 and code:
            links.append((("id", r.customer_id), ("place", line1, line2, code)))
    expected = {key[1]: low[1] for key, low in united(links).items() if key[0] == "id"}
    sizes = {}
    for low in expected.values():
        sizes[low] = sizes.get(low, 0) + 1
    rows = households.customer_households(spark, base).collect()
    assert len(rows) == len(expected)
    assert {r.customer_id: (r.household_id, r.members) for r in rows} == {id: (low, sizes[low]) for id, low in expected.items()}
    assert any(r.members > 1 for r in rows)


def test_phone_and_address_join_one_household(spark):
    # Customers, numbers and addresses are made up for this test.
    columns = "customer_id string, feed string, phone_number string, address_line1 string, address_line2 string, zip_code string"
    feeds = spark.createDataFrame([
        ("10", "sales", " +1 201 555 0001", None, None, None),
        ("2", "retail", "(201) 555-0001 x9", "1 Elm St ", None, "07001"),
        ("30", "marketing", None, "1 ELM ST", "", "07001"),
        ("4", "marketing", "555-0001", "1 Elm St", None, None),
        ("5", "streaming", "12015550001", None, None, None),
        ("6", "streaming", None, "1 Elm St", None, "07001"),
    ], columns)
    sent = spark.createDataFrame([("5", "sales", None, "1 elm st", None, "07001"), ("9", "sales", None, "1 elm st", None, "07001")], columns)
    rows = {tuple(r) for r in households.households(feeds, sent).collect()}
    # "5" has its digits after a 1 without plus sign, and an address sent for another feed; "6" has none of its own.
    assert rows == {("10", "10", 3), ("2", "10", 3), ("30", "10", 3), ("4", "4", 1), ("5", "5", 1), ("6", "6", 1)}
