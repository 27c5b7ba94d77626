"""Metric names, tag mappings and default dates shared by loads and analyses."""

from datetime import date

REVENUE = "Revenue"
NET_INCOME = "NetIncomeLoss"
CORE_METRICS = (REVENUE, NET_INCOME)

# Default us-gaap tag-to-metric mapping for a new store, in priority order.
DEFAULT_TAGS = (
    ("Revenues", REVENUE),
    ("RevenueFromContractWithCustomerExcludingAssessedTax", REVENUE),
    ("RegulatedAndUnregulatedOperatingRevenue", REVENUE),
    ("SalesRevenueGoodsNet", REVENUE),
    ("SalesRevenueNet", REVENUE),
    ("NetIncomeLoss", NET_INCOME),
)
# IFRS tags for total revenue and net income, in priority order.
IFRS_TAGS = (
    ("Revenue", REVENUE),
    ("RevenueFromContractsWithCustomers", REVENUE),
    ("ProfitLossAttributableToOwnersOfParent", NET_INCOME),
    ("ProfitLoss", NET_INCOME),
)

# Load ranges are start-inclusive and end-exclusive.
HISTORY_START = date(1990, 1, 1)
BACKFILL_END = date(2020, 1, 1)

# Default as-of date for the named queries.
SNAPSHOT_DATE = date(2024, 7, 1)

# Number of trading-day rows on each side of an event.
EVENT_WINDOW = 5
