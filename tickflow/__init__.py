"""tickflow: trade and quote feeds to corrected daily tables and an enriched quote report.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down everything; jobs in
``tickflow.plans`` add the reads, writes and audit rows around them.
"""

from tickflow.schema import (
    EVENT_SCHEMA,
    ID_COLUMNS,
    KEY_COLUMNS,
    QUOTE_COLUMNS,
    REPORT_COLUMNS,
    STORED_COLUMNS,
    TRADE_COLUMNS,
)

__all__ = [
    "EVENT_SCHEMA",
    "ID_COLUMNS",
    "KEY_COLUMNS",
    "QUOTE_COLUMNS",
    "REPORT_COLUMNS",
    "STORED_COLUMNS",
    "TRADE_COLUMNS",
]
