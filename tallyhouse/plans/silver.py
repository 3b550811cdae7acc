"""Silver: typed, validated, one row per natural key.

Each builder takes the raw feed DataFrame and the run time (``yyyy-MM-dd
HH:mm:ss`` text, UTC) and returns the cleaned table.  Nothing here collects
data to the driver; every builder is one scan, one shuffle by key for the
deduplication, and a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import calendar, money, parse, text
from tallyhouse.operators.dedupe import keep_first_of_resent, keep_first_per_key, latest_then_raw_order, require_keys
from tallyhouse.sources.feeds import FEED_COLUMNS, LINEAGE_COLUMNS

TYPED_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "store_id", "transaction_date",
    "transaction_ts", "quantity", "unit_price", "discount_pct", "total_amount",
    "payment_method", "status", "source_system", "source_file", "received_at",
]

SILVER_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "store_id", "transaction_date",
    "transaction_ts", "txn_year", "txn_month", "txn_quarter", "txn_day_of_week",
    "is_weekend", "quantity", "unit_price", "discount_pct", "discount_amount",
    "gross_revenue", "total_amount", "payment_method", "status", "is_returned",
    "source_system", "_silver_updated_at",
]

SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "full_name", "first_name", "last_name", "email", "email_domain",
    "city", "segment", "signup_date", "is_active", "customer_tenure_days", "_silver_updated_at",
]

SILVER_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "unit_price", "cost_price",
    "gross_margin_pct", "price_tier", "supplier", "in_stock", "_silver_updated_at",
]

SILVER_STORE_COLUMNS = [
    "store_id", "store_name", "store_type", "city", "region", "open_date",
    "store_age_days", "is_online", "_silver_updated_at",
]

# Validation rules of a sales line, in the order they are reported.
REJECT_REASONS = [
    "missing_transaction_id", "missing_customer_id", "missing_product_id",
    "bad_quantity", "bad_total_amount",
]

_RAW_TYPED = ["transaction_date", "transaction_time", "quantity", "unit_price",
              "discount_pct", "total_amount"]


def _typed_quantity() -> Column:
    return parse.parse_truncated_int(F.col("quantity"))


def _typed_total() -> Column:
    return parse.parse_decimal(F.col("total_amount"), 12, 2)


def _typed_with_raw(feed: DataFrame) -> DataFrame:
    """Typed sales lines that keep the raw text of typed columns as ``raw_*``."""
    date = parse.parse_date(F.col("transaction_date"))
    return feed.select(
        "transaction_id", "customer_id", "product_id", "store_id",
        date.alias("transaction_date"),
        parse.combine_date_time(date, F.col("transaction_time")).alias("transaction_ts"),
        _typed_quantity().alias("quantity"),
        parse.parse_decimal(F.col("unit_price"), 10, 2).alias("unit_price"),
        parse.parse_decimal(F.col("discount_pct"), 7, 4).alias("discount_pct"),
        _typed_total().alias("total_amount"),
        "payment_method", "status", "source_system", "source_file", "received_at",
        *[F.col(c).alias(f"raw_{c}") for c in _RAW_TYPED],
    )


def typed_transactions(feed: DataFrame) -> DataFrame:
    """Every feed row under the declared types; text that does not fit becomes NULL."""
    return _typed_with_raw(feed).select(*TYPED_TRANSACTION_COLUMNS)


def reject_reason(quantity: Column | None = None, total: Column | None = None) -> Column:
    """The first validation rule a typed sales line breaks, or NULL when it passes.

    A NULL store, date, time or status does not fail a line.  ``quantity`` and ``total`` are the
    typed values, by default the columns of a typed line.
    """
    quantity = F.col("quantity") if quantity is None else quantity
    total = F.col("total_amount") if total is None else total
    return (F.when(F.col("transaction_id").isNull(), F.lit(REJECT_REASONS[0]))
            .when(F.col("customer_id").isNull(), F.lit(REJECT_REASONS[1]))
            .when(F.col("product_id").isNull(), F.lit(REJECT_REASONS[2]))
            .when(quantity.isNull() | (quantity <= 0), F.lit(REJECT_REASONS[3]))
            .when(total.isNull() | (total <= 0), F.lit(REJECT_REASONS[4])))


def transaction_quarantine(feed: DataFrame) -> DataFrame:
    """Rows that fail validation, each with the first rule it breaks."""
    typed = typed_transactions(feed).withColumn("reason", reject_reason())
    return typed.filter(F.col("reason").isNotNull()).select(
        "transaction_id", "source_file", "received_at", "reason")


def valid_typed_transactions(feed: DataFrame) -> DataFrame:
    """Typed rows passing validation, raw text kept for the tie rule."""
    return _typed_with_raw(feed).filter(reject_reason().isNull())


def transaction_version_order(typed: bool = True) -> list[Column]:
    """Latest received first; ties by the raw text of the other feed columns.

    ``typed`` lines keep that text as ``raw_*``, feed rows under the columns' own names.
    """
    others = [c for c in FEED_COLUMNS["transaction_feed"] if c != "transaction_id"]
    raw = [f"raw_{c}" if typed and c in _RAW_TYPED else c for c in others] + ["source_file"]
    return latest_then_raw_order(raw)


def latest_valid_transactions(feed: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """The latest valid feed row of each key, typed, with the raw text kept.

    Rows are sorted and shuffled as received and typed only afterwards, so no value travels twice.
    """
    valid = feed.select(*FEED_COLUMNS["transaction_feed"], *LINEAGE_COLUMNS) \
        .filter(reject_reason(_typed_quantity(), _typed_total()).isNull())
    return _typed_with_raw(keep_first_of_resent(valid, list(keys), transaction_version_order(typed=False)))


def enrich_transactions(valid: DataFrame, run_ts: str) -> DataFrame:
    """Calendar parts, line amounts and the return flag of deduplicated lines."""
    d = F.col("transaction_date")
    return valid.select(
        "transaction_id", "customer_id", "product_id", "store_id", "transaction_date",
        "transaction_ts",
        F.year(d).alias("txn_year"), F.month(d).alias("txn_month"),
        F.quarter(d).alias("txn_quarter"), F.dayofweek(d).alias("txn_day_of_week"),
        calendar.is_weekend(d).alias("is_weekend"),
        "quantity", "unit_price", "discount_pct",
        money.discount_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
        .alias("discount_amount"),
        money.gross_revenue(F.col("quantity"), F.col("unit_price")).alias("gross_revenue"),
        "total_amount", "payment_method", "status",
        text.equals_flag(F.col("status"), "Returned").alias("is_returned"),
        "source_system",
        parse.utc_timestamp(run_ts).alias("_silver_updated_at"),
    )


def silver_transactions(feed: DataFrame, run_ts: str) -> DataFrame:
    """One typed row per transaction: its latest valid version, enriched.

    A later valid re-send replaces an earlier version; an invalid re-send
    is quarantined and never replaces anything.  ``total_amount`` is kept as
    given.  No text is cleaned.

    The deduplication is the one shuffle, by transaction id.  Its window
    is planned with a partial per-id limit on the map side, so however many
    copies of a line arrive (a file loaded many times over), each map task
    forwards at most one row per id.  Lines without an id are invalid and
    filtered out before it.
    """
    return enrich_transactions(latest_valid_transactions(feed), run_ts)


CUSTOMER_TIE_ORDER = ["first_name", "last_name", "email", "city", "segment", "signup_date", "is_active"]


def clean_customers(feed: DataFrame, run_ts: str, extra: list[str] | None = None,
                    deduplicated: bool = False) -> DataFrame:
    """One cleaned row per customer id from an extract or an update batch.

    ``extra`` names columns carried through unchanged (such as the date of
    an update batch) that lead the deduplication key; ``deduplicated`` says
    the rows are already one per key.
    """
    extra = extra or []
    latest = feed if deduplicated else keep_first_per_key(
        require_keys(feed, ["customer_id"]), extra + ["customer_id"],
        latest_then_raw_order(CUSTOMER_TIE_ORDER))
    first = text.title_case(F.col("first_name"))
    last = text.title_case(F.col("last_name"))
    email = text.lower_trimmed(F.col("email"))
    signup = parse.parse_date(F.col("signup_date"))
    return latest.select(
        *extra,
        "customer_id",
        text.full_name(first, last).alias("full_name"),
        first.alias("first_name"), last.alias("last_name"),
        email.alias("email"), text.email_domain(email).alias("email_domain"),
        text.title_case(F.col("city")).alias("city"),
        F.trim(F.col("segment")).alias("segment"),
        signup.alias("signup_date"),
        parse.parse_flag(F.col("is_active")).alias("is_active"),
        F.datediff(parse.date_of(run_ts), signup).alias("customer_tenure_days"),
        parse.utc_timestamp(run_ts).alias("_silver_updated_at"),
    )


def silver_customers(feed: DataFrame, run_ts: str) -> DataFrame:
    """Cleaned customer extract, one row per customer id."""
    return clean_customers(feed, run_ts)


def silver_products(feed: DataFrame, run_ts: str) -> DataFrame:
    """Cleaned catalogue with margin and price tier, one row per product id."""
    others = [c for c in FEED_COLUMNS["product_feed"] if c != "product_id"] + ["source_file"]
    latest = keep_first_per_key(require_keys(feed, ["product_id"]), ["product_id"],
                                latest_then_raw_order(others))
    price = parse.parse_decimal(F.col("unit_price"), 10, 2)
    cost = parse.parse_decimal(F.col("cost_price"), 10, 2)
    return latest.select(
        "product_id",
        text.title_case(F.col("product_name")).alias("product_name"),
        text.title_case(F.col("category")).alias("category"),
        "sub_category",
        price.alias("unit_price"), cost.alias("cost_price"),
        money.gross_margin_pct(price, cost).alias("gross_margin_pct"),
        money.price_tier(price).alias("price_tier"),
        "supplier",
        parse.parse_flag(F.col("in_stock")).alias("in_stock"),
        parse.utc_timestamp(run_ts).alias("_silver_updated_at"),
    )


def silver_stores(feed: DataFrame, run_ts: str) -> DataFrame:
    """Cleaned store master with age and online flag, one row per store id."""
    others = [c for c in FEED_COLUMNS["store_feed"] if c != "store_id"] + ["source_file"]
    latest = keep_first_per_key(require_keys(feed, ["store_id"]), ["store_id"],
                                latest_then_raw_order(others))
    store_type = F.trim(F.col("store_type"))
    opened = parse.parse_date(F.col("open_date"))
    return latest.select(
        "store_id",
        text.title_case(F.col("store_name")).alias("store_name"),
        store_type.alias("store_type"),
        text.title_case(F.col("city")).alias("city"),
        text.title_case(F.col("region")).alias("region"),
        opened.alias("open_date"),
        F.datediff(parse.date_of(run_ts), opened).alias("store_age_days"),
        text.equals_flag(store_type, "Online").alias("is_online"),
        parse.utc_timestamp(run_ts).alias("_silver_updated_at"),
    )
