"""A small book of four coastal customers over January to June 2025. It is made
up for the tests; balances and movements are worked out by hand below it."""

from tests.conftest import d, m

ACCOUNTS = [
    ("KELP", "Kelp Farm", "SMB", "APAC"),
    ("LIGHT", "Lighthouse Trust", "Enterprise", "LATAM"),
    ("FERRY", "Ferry Line", "Mid-Market", "APAC"),
    ("NETS", "Net Menders", "SMB", "LATAM"),
]

PRODUCTS = [
    ("SEC", "Harbour Watch", "Security", "recurring", True),
    ("STO", "Deep Store", "Storage", "recurring", True),
    ("TRN", "Crew Training", "Services", "services", False),
    ("FEE", "Mooring Fee", "Security", "one_time", False),
]


def _sub(sid, acc, status, start, end):
    return (sid, acc, "C" + sid, sid, None, status, d(start), d(end), "EUR")


SUBSCRIPTIONS = [
    _sub("T1", "KELP", "active", "2025-02-01", "2026-01-31"),
    _sub("T2", "LIGHT", "active", "2025-01-01", "2025-10-31"),
    _sub("T3", "LIGHT", "paused", "2025-03-01", "2026-02-28"),
    _sub("T4", "FERRY", "expired", "2025-01-10", "2025-03-30"),
    _sub("T5", "FERRY", "active", "2025-06-01", "2026-05-31"),
    _sub("T6", "NETS", "active", "2025-05-01", "2025-12-31"),
]


def _line(lid, sid, pid, start, end, net, months):
    return (lid, sid, pid, None, "new", d(start), d(end), months, m(1), m(net), m(0), m(net))


LINES = [
    _line("M1", "T1", "SEC", "2025-02-01", "2025-04-29", 70, 1),      # 840 a year, gone a day before the month-end
    _line("M2", "T1", "SEC", "2025-04-30", "2026-01-31", 55, 1),      # 660, from the month-end itself
    _line("M3", "T2", "STO", "2025-01-01", "2025-10-31", 9000, 12),   # 9,000
    _line("M4", "T2", "SEC", "2025-02-10", "2025-10-31", 450, 3),     # 1,800
    _line("M5", "T2", "TRN", "2025-02-10", "2025-02-28", 500, 1),     # not recurring
    _line("M6", "T3", "STO", "2025-03-01", "2026-02-28", 200, 1),     # 2,400, paused: counts until the policy date
    _line("M7", "T4", "SEC", "2025-01-10", "2025-03-30", 30, 1),      # 360
    _line("M8", "T5", "STO", "2025-06-01", "2026-05-31", 125, 3),     # 500
    _line("M9", "T6", "SEC", "2025-05-01", "2025-12-31", 1000, 12),   # 1,000
    _line("M10", "T6", "FEE", "2025-05-01", "2025-05-01", 80, 1),     # not recurring
]

MONTHS = ["2025-01-31", "2025-02-28", "2025-03-31", "2025-04-30", "2025-05-31", "2025-06-30"]
ROWS = [2, 4, 4, 3, 4, 5]
# KELP:      0,    840,   840,   660,   660,   660
# LIGHT:  9000,  10800, 13200, 10800, 10800, 10800
# FERRY:   360,    360,     0,     0,     0,   500
# NETS:      0,      0,     0,     0,  1000,  1000
TOTALS = [9360, 12000, 14040, 11460, 12460, 12960]
BEFORE_POLICY = [9360, 12000, 14040, 13860, 14860, 15360]

MOVEMENTS = {
    ("2025-02-28", "KELP"): (0, 840, "new"), ("2025-04-30", "KELP"): (840, 660, "contraction"),
    ("2025-01-31", "LIGHT"): (0, 9000, "new"), ("2025-02-28", "LIGHT"): (9000, 10800, "expansion"),
    ("2025-03-31", "LIGHT"): (10800, 13200, "expansion"), ("2025-04-30", "LIGHT"): (13200, 10800, "contraction"),
    ("2025-01-31", "FERRY"): (0, 360, "new"), ("2025-03-31", "FERRY"): (360, 0, "churn"),
    ("2025-06-30", "FERRY"): (0, 500, "reactivation"),
    ("2025-05-31", "NETS"): (0, 1000, "new"),
}
