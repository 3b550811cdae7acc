"""Reference SQL for the named queries, in DuckDB's dialect.

Each ``<query>.sql`` states what one query returns, over the raw feeds
registered as views under their feed names.  The shared CTEs of the
warehouse (``warehouse_base.sql``), of the customer history
(``customer_history_base.sql``) and of the baskets (``baskets_base.sql``) are
prefixed when a statement uses them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
BASES = ("warehouse_base", "customer_history_base", "baskets_base")

# Queries whose statement also needs the customer history CTEs.
USES_HISTORY = {
    "customer_history_replay", "current_customers", "customer_change_summary", "customer_history",
    "segment_transitions", "email_domain_customers", "detect_customer_changes",
    "scd2_apply_customer_updates", "scd2_integrity_audit", "fact_sales_as_of",
    "segment_revenue_at_sale", "incremental_load", "stream_customer_updates_scd2",
    "customer_history_rebuild", "close_deleted_customers", "erase_deleted_customers",
}

# Queries whose results carry the wall-clock time of the run (when rows were
# landed); their statements leave those columns open and serve only tests
# that set the columns aside.
RUN_TIME_COLUMNS = {"_bronze_ingested_at", "_batch_run_ts"}
HAS_RUN_TIME_COLUMNS = {"ingest_bronze_transactions", "stream_bronze_transactions",
                        "stream_ingest_restart"}


@cache
def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in BASES)


def exact_names() -> list[str]:
    """Queries whose whole result the reference SQL states."""
    return [n for n in names() if n not in HAS_RUN_TIME_COLUMNS]
