"""Schemas of the tables that batch jobs maintain in addition to the store's four core tables."""

from daytally.functions.exact import DERIVED, MONEY
from daytally.sources.tables import LOCATION_FEED, MEMBERS, Side, Table, declare_table

DATE_STATUS = declare_table(
    "date_status",
    date="date",
    expected="bigint",
    flash_rows="bigint",
    actual_rows="bigint",
    invalid_rows="bigint",
    status="string",
    message="string",
)
ANOMALY_REPORT = declare_table(
    "anomaly_report",
    date="date",
    line_no="bigint",
    message="string",
    location_id="bigint",
    location_name="string",
    revenue_variance_pct=DERIVED,
    anomaly_type="string",
)
ANOMALY_SKETCHES = declare_table(
    "anomaly_sketches", date="date", anomalies="bigint", locations="binary"
)
VARIANCE_TABLE = declare_table(
    "variance_table",
    date="date",
    location_id="bigint",
    projected_revenue=MONEY,
    actual_revenue=MONEY,
    revenue_variance_pct=DERIVED,
    added_in="date",
)
RESTATEMENTS = declare_table(
    "restatements",
    id="bigint",
    date="date",
    location_id="bigint",
    feed_id="bigint",
    received_at="timestamp",
    previous_revenue=MONEY,
    previous_attendance="int",
    actual_revenue=MONEY,
    actual_attendance="int",
)
SHEET_ROWS = declare_table(
    "sheet_rows",
    line_id="bigint",
    location_id="bigint",
    date="date",
    projected_revenue=MONEY,
    projected_attendance="int",
    actual_revenue=MONEY,
    actual_attendance="int",
)
# Members have no natural key, so the source message ID is stored for deduplication.
SIGN_UPS = declare_table("sign_ups", feed_id="bigint", **MEMBERS.columns)
# Maps each location's register ID to the ID assigned by a full refresh.
NEW_LOCATION_IDS = declare_table(
    "new_location_ids", location_id="bigint", new_location_id="bigint"
)
REPORT_CHANGES = declare_table(
    "report_changes",
    load_no="int",
    date="date",
    location_id="bigint",
    change="string",
    old_pct=DERIVED,
    new_pct=DERIVED,
)
REGISTER_ENTRIES = declare_table("register_entries", **LOCATION_FEED.columns)
LOCATION_HISTORY = declare_table(
    "location_history",
    location_id="bigint",
    version="int",
    name="string",
    city="string",
    valid_from="timestamp",
    valid_to="timestamp",
)

TABLES = (
    DATE_STATUS,
    ANOMALY_REPORT,
    ANOMALY_SKETCHES,
    VARIANCE_TABLE,
    RESTATEMENTS,
    SIGN_UPS,
    SHEET_ROWS,
    NEW_LOCATION_IDS,
    REPORT_CHANGES,
    REGISTER_ENTRIES,
    LOCATION_HISTORY,
)


def rejects_of(source: Table) -> Table:
    """Return the quarantine table for an input, which holds its invalid rows unchanged with a ``reason`` column."""
    columns = {column: source.spark_type(column) for column in source.columns}
    return declare_table(f"rejected_{source.name}", **columns, reason="string")


def conflicts_of(side: Side) -> Table:
    """Return the table for a feed's valid messages whose key already exists in a database with different values."""
    return declare_table(
        f"conflicting_{side.feed.name}",
        **side.feed.columns,
        held_revenue=MONEY,
        held_attendance="int",
    )
