"""Chains with conflicts and cycles, checked against a plain walk (rows made
up for the tests)."""

from arrcraft.operators import lineage
from tests.conftest import d, make_sources


def walk(rows):
    ptrs = {}
    for node, ptr in rows:
        ptrs.setdefault(node, set()).add(ptr)
    out = {}
    for start in ptrs:
        cur, depth, seen, res = start, 0, {start}, None
        while True:
            if len(ptrs[cur]) > 1:
                break
            (p,) = ptrs[cur]
            if p is None or p not in ptrs:
                res = (cur, depth)
                break
            if p in seen:
                break
            seen.add(p)
            cur, depth = p, depth + 1
        out[start] = res or (None, None)
    return out


def test_renewal_chains_match_a_plain_walk(spark):
    rows = [("S1", None), ("S2", "S1"), ("S3", "S2"), ("S4", "S3"), ("S5", "S4"), ("S6", "S5"),
            ("X1", "X2"), ("X2", "X1"), ("Y1", "Y1"), ("C1", None), ("C1", "S1"), ("C2", "C1"),
            ("U1", "GONE"), ("U2", "U1"), ("Z1", "X1")]
    subs = [(s, "A", "K", "S1" if s.startswith("S") else s, p, "active", d("2025-01-01"), d("2025-02-01"), "EUR")
            for s, p in rows]
    s = make_sources(spark, subscriptions=subs)
    got = {r["subscription_id"]: (r["chain_root_id"], r["chain_depth"])
           for r in lineage.subscription_renewal_chains(s.subscriptions).collect()}
    assert got == walk(rows)
    assert got["S6"] == ("S1", 5) and got["X1"] == (None, None) and got["U2"] == ("U1", 1)
    assert got["C2"] == (None, None)


def test_backdated_bookings_count_month_ends(spark):
    s = make_sources(
        spark,
        subscription_lines=[("L1", "S1", "P1", None, "new", d("2025-01-31"), d("2025-12-31"), 1, None, None, None, None)],
        order_headers=[("O1", "A", "C", None, "S1", "new", "activated", d("2025-03-31")),
                       ("O2", "A", "C", None, "S1", "new", "activated", d("2025-01-31"))],
        order_lines=[("OL1", "O1", "P1", "L1", "add"), ("OL2", "O2", "P1", "L1", "add")],
    )
    [r] = lineage.backdated_line_bookings(s.order_lines, s.order_headers, s.subscription_lines).collect()
    assert (r["order_line_id"], r["days_late"], r["restated_month_ends"]) == ("OL1", 59, 2)
