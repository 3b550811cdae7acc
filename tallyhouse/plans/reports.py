"""Sales reports over the star schema.

Every report takes the gold tables as DataFrames, so it runs the same over
tables just built in memory or read back from storage.  "Net" rows are fact
rows with ``is_returned`` false: returns (and lines with an unknown flag) are
left out, not subtracted.  Revenue is always the stated ``total_amount``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.calendar import months_index
from tallyhouse.plans.gold import current_versions

MONEY_SUM = DecimalType(22, 2)


def net(fact: DataFrame) -> DataFrame:
    """Fact rows that count as sales: ``is_returned`` false (NULL is left out)."""
    return fact.filter(F.col("is_returned") == F.lit(False))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is NULL or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_pct(part: Column, whole: Column) -> Column:
    """part x 100 / whole, rounded half-up to 2 places, as decimal(5,2)."""
    return F.round(F.try_divide(part.cast(DecimalType(20, 0)) * 100, whole.cast(DecimalType(20, 0))),
                   2).cast(DecimalType(5, 2))


def revenue_sum() -> Column:
    return F.sum("total_amount").cast(MONEY_SUM)


def _with_calendar(fact: DataFrame, calendar: DataFrame, *columns: str) -> DataFrame:
    """Inner join to the calendar on ``date_key``.

    No hint: a calendar built from a date range or read from storage carries
    exact size statistics, so the planner broadcasts it when it is small and
    shuffles otherwise.
    """
    return fact.join(calendar.select("date_key", *columns), "date_key")


def _with_dim(fact: DataFrame, dim: DataFrame, key: str, *columns: str) -> DataFrame:
    return fact.join(dim.select(key, *columns), key)


def monthly_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net revenue, lines, distinct customers and average order value per month."""
    rows = _with_calendar(net(fact), calendar, "year_month")
    return (rows.groupBy("year_month")
            .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("transactions"),
                 F.countDistinct("customer_key").alias("unique_customers"))
            .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("transactions")))
            .orderBy("year_month"))


def category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, units and mean discount (in percent) by category and price tier."""
    rows = _with_dim(net(fact), products, "product_key", "category", "price_tier")
    return (rows.groupBy("category", "price_tier")
            .agg(revenue_sum().alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units_sold"),
                 (ratio(F.sum("discount_pct"), F.count("discount_pct")) * 100)
                 .alias("avg_discount_pct"))
            .orderBy(F.col("revenue").desc()))


def customer_totals(fact: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Net orders and value per customer, over the open customer versions."""
    rows = _with_dim(net(fact), current_versions(customers), "customer_key",
                     "customer_id", *attributes)
    return (rows.groupBy("customer_id", *attributes)
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 revenue_sum().alias("lifetime_value"),
                 F.min("transaction_date").alias("first_purchase_date"),
                 F.max("transaction_date").alias("last_purchase_date"))
            .withColumn("avg_order_value", ratio(F.col("lifetime_value"), F.col("total_orders"))))


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest net lifetime value, ties by id."""
    totals = customer_totals(fact, customers, "full_name", "segment", "city")
    return (totals.select("customer_id", "full_name", "segment", "city", "total_orders",
                          "lifetime_value", "avg_order_value")
            .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
            .limit(n))


def customer_lifetime_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Net value, orders and first and last purchase for every buying customer."""
    totals = customer_totals(fact, customers, "segment")
    return totals.select("customer_id", "segment", "total_orders", "lifetime_value",
                         "avg_order_value", "first_purchase_date", "last_purchase_date")


def return_rate(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Share of all lines returned, per category; unknown flags count in the total only."""
    rows = _with_dim(fact, products, "product_key", "category")
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_if(F.col("is_returned")).alias("returned"))
            .withColumn("return_rate_pct", rounded_pct(F.col("returned"), F.col("total_transactions")))
            .orderBy(F.col("return_rate_pct").desc()))


def channel_revenue(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Net revenue and distinct transactions by store type and region."""
    rows = _with_dim(net(fact), stores, "store_key", "store_type", "region")
    return (rows.groupBy("store_type", "region")
            .agg(F.countDistinct("transaction_id").alias("transactions"),
                 revenue_sum().alias("revenue"))
            .orderBy(F.col("store_type").asc(), F.col("revenue").desc()))


def customer_history(customers: DataFrame, customer_id: str) -> DataFrame:
    """Every version of one customer, oldest first; the id is matched exactly."""
    return (customers.filter(F.col("customer_id") == F.lit(customer_id))
            .select("customer_id", "full_name", "city", "segment", "effective_start_date",
                    "effective_end_date", "is_current")
            .orderBy("effective_start_date"))


def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline net figures; rows with unknown keys count too."""
    return net(fact).agg(
        revenue_sum().alias("total_revenue"),
        ratio(F.sum("total_amount"), F.count("total_amount")).alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.countDistinct("customer_key").alias("unique_customers"),
        F.countDistinct("transaction_id").alias("total_transactions"),
        F.sum("discount_amount").cast(MONEY_SUM).alias("total_discounts"),
    )


def quarterly_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per calendar year and quarter, from the fact alone."""
    return (net(fact).groupBy("txn_year", "txn_quarter")
            .agg(revenue_sum().alias("revenue"))
            .orderBy(F.col("txn_year").asc_nulls_first(), F.col("txn_quarter").asc_nulls_first()))


def sales_star_view(fact: DataFrame, calendar: DataFrame, customers: DataFrame,
                    products: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact rows joined to all four dimensions; rows with an unmatched key drop out."""
    rows = _with_calendar(fact, calendar, "year_month")
    rows = _with_dim(rows, customers, "customer_key", "customer_id", "segment", "city")
    rows = _with_dim(rows, products, "product_key", "product_id", "category", "price_tier")
    rows = _with_dim(rows, stores, "store_key", "store_id", "store_type", "region")
    return rows.select("transaction_id", "transaction_date", "year_month", "customer_id",
                       "segment", "city", "product_id", "category", "price_tier", "store_id",
                       "store_type", "region", "quantity", "total_amount", "is_returned")


def daily_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net revenue, lines and units per calendar day with sales."""
    rows = _with_calendar(net(fact), calendar, "full_date", "is_weekend")
    return (rows.groupBy("full_date", "is_weekend")
            .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("transactions"),
                 F.sum("quantity").cast("bigint").alias("units"))
            .orderBy("full_date"))


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year change of monthly net revenue.

    The base month is found by month arithmetic, so a month without sales
    gives a NULL base rather than the previous month that had sales.
    """
    idx = months_index(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))))
    m = monthly.select("year_month", "revenue", idx.alias("_m"))
    prev = m.select(F.col("_m").alias("_pm"), F.col("revenue").alias("prev_month_revenue"))
    last_year = m.select(F.col("_m").alias("_py"), F.col("revenue").alias("prev_year_revenue"))
    out = (m.join(prev, F.col("_m") - 1 == F.col("_pm"), "left")
            .join(last_year, F.col("_m") - 12 == F.col("_py"), "left"))

    def growth(base: str) -> Column:
        b = F.col(base).cast("double")
        return F.when(b != 0, (F.col("revenue").cast("double") - b) * 100 / b)

    return (out.select("year_month", "revenue", "prev_month_revenue",
                       growth("prev_month_revenue").alias("mom_growth_pct"),
                       "prev_year_revenue", growth("prev_year_revenue").alias("yoy_growth_pct"))
            .orderBy("year_month"))


def running_revenue_by_store(fact: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly net revenue per store with the running total since its first sale."""
    rows = _with_calendar(_with_dim(net(fact), stores, "store_key", "store_id"),
                          calendar, "year_month")
    monthly = rows.groupBy("store_id", "year_month").agg(revenue_sum().alias("revenue"))
    upto = (Window.partitionBy("store_id").orderBy("year_month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(upto).cast(MONEY_SUM))


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest net revenue in each category, ties by id."""
    rows = _with_dim(net(fact), products, "product_key", "product_id", "product_name", "category")
    per_product = (rows.groupBy("category", "product_id", "product_name")
                   .agg(revenue_sum().alias("revenue"),
                        F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rank_in_category", F.row_number().over(w))
            .filter(F.col("rank_in_category") <= k)
            .select("category", "rank_in_category", "product_id", "product_name", "revenue", "units"))


def revenue_rollup(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue by region, category and year with subtotals and a grand total."""
    rows = _with_dim(_with_dim(net(fact), stores, "store_key", "region"),
                     products, "product_key", "category")
    level = F.grouping("region") + F.grouping("category") + F.grouping("txn_year")
    return (rows.rollup("region", "category", "txn_year")
            .agg(level.cast("int").alias("level"), revenue_sum().alias("revenue"),
                 F.count(F.lit(1)).alias("transactions")))


# Sales channels reported in their own column, in column order.
CHANNELS = [("POS", "pos_revenue"), ("WebApp", "webapp_revenue"), ("MobileApp", "mobileapp_revenue")]


def channel_month_pivot(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net revenue per month with one column per sales channel and the rest."""
    rows = _with_calendar(net(fact), calendar, "year_month")
    zero = F.lit(0).cast(MONEY_SUM)

    def channel_sum(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("total_amount"))).cast(MONEY_SUM), zero)

    known = [name for name, _ in CHANNELS]
    other = F.col("source_system").isNull() | ~F.col("source_system").isin(*known)
    return (rows.groupBy("year_month")
            .agg(*[channel_sum(F.col("source_system") == name).alias(col) for name, col in CHANNELS],
                 channel_sum(other).alias("other_revenue"),
                 F.coalesce(revenue_sum(), zero).alias("total")))


def payment_method_mix(fact: DataFrame) -> DataFrame:
    """Yearly net revenue and share of the year by payment method."""
    rows = net(fact).filter(F.col("txn_year").isNotNull())
    per = (rows.groupBy("txn_year", "payment_method")
           .agg(F.count(F.lit(1)).alias("transactions"), revenue_sum().alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("txn_year"))
    return per.withColumn("share_pct", ratio(F.col("revenue") * 100, year_total))


def weekend_weekday_revenue(silver_txn: DataFrame) -> DataFrame:
    """Net revenue, order value and revenue per trading day, weekends against weekdays."""
    return (net(silver_txn).groupBy("txn_year", "is_weekend")
            .agg(F.count(F.lit(1)).alias("transactions"), revenue_sum().alias("revenue"),
                 F.countDistinct("transaction_date").alias("days"))
            .select("txn_year", "is_weekend", "transactions", "revenue",
                    ratio(F.col("revenue"), F.col("transactions")).alias("avg_order_value"),
                    "days", ratio(F.col("revenue"), F.col("days")).alias("revenue_per_day")))


def discount_impact_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Gross revenue, discounts given and their share, per category."""
    rows = _with_dim(net(fact), products, "product_key", "category")
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("discount_pct") > 0).alias("discounted_lines"),
                 F.sum("gross_revenue").cast(MONEY_SUM).alias("gross"),
                 F.sum("discount_amount").cast(MONEY_SUM).alias("discounts"))
            .withColumn("discount_share_pct", ratio(F.col("discounts") * 100, F.col("gross"))))


def signup_cohort_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue and buying customers by signup month and months since signup."""
    current = current_versions(customers).filter(F.col("signup_date").isNotNull())
    cohort = F.date_format("signup_date", "yyyy-MM")
    rows = (net(fact).filter(F.col("transaction_date").isNotNull())
            .join(current.select("customer_key", "customer_id", "signup_date"), "customer_key"))
    per = (rows.groupBy(cohort.alias("cohort_month"),
                        (months_index(F.col("transaction_date")) - months_index(F.col("signup_date")))
                        .cast("int").alias("months_since_signup"))
           .agg(F.countDistinct("customer_id").alias("customers"), revenue_sum().alias("revenue")))
    sizes = (current.groupBy(cohort.alias("cohort_month"))
             .agg(F.countDistinct("customer_id").alias("cohort_size")))
    return per.join(sizes, "cohort_month", "left")


def repeat_purchase_rate(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of buying customers who bought on two or more days, by current segment."""
    rows = _with_dim(net(fact), current_versions(customers), "customer_key", "customer_id", "segment")
    per_customer = (rows.groupBy("segment", "customer_id")
                    .agg(F.countDistinct("transaction_date").alias("_days")))
    return (per_customer.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("_days") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate_pct", ratio(F.col("repeat_buyers") * 100, F.col("buyers"))))


def email_domain_customers(current: DataFrame) -> DataFrame:
    """Customers, active and inactive, per e-mail domain."""
    return (current.groupBy("email_domain")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("is_active")).alias("active_customers"),
                 F.count_if(F.col("is_active") == F.lit(False)).alias("inactive_customers")))


def product_margin_report(silver_products: DataFrame) -> DataFrame:
    """Margin profile of the catalogue by category and price tier."""
    return (silver_products.groupBy("category", "price_tier")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count_if(F.col("gross_margin_pct") < 0).alias("negative_margin_products"),
                 ratio(F.sum("gross_margin_pct"), F.count("gross_margin_pct")).alias("avg_margin_pct"),
                 F.min("gross_margin_pct").alias("min_margin_pct"),
                 F.count_if(F.col("in_stock") == F.lit(False)).alias("out_of_stock")))


def store_return_rate(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Return rate and returned amount per store, over all lines."""
    rows = _with_dim(fact, stores, "store_key", "store_id")
    zero = F.lit(0).cast(MONEY_SUM)
    return (rows.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("is_returned")).alias("returned"),
                 F.coalesce(F.sum(F.when(F.col("is_returned"), F.col("total_amount"))).cast(MONEY_SUM),
                            zero).alias("returned_amount"))
            .select("store_id", "lines", "returned",
                    rounded_pct(F.col("returned"), F.col("lines")).alias("return_rate_pct"),
                    "returned_amount"))


def store_revenue_rank(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores ranked by net revenue within their region, with their regional share."""
    rows = _with_dim(net(fact), stores, "store_key", "store_id", "region")
    per = rows.groupBy("store_id", "region").agg(revenue_sum().alias("revenue"))
    region = Window.partitionBy("region")
    ranked = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    return per.select("store_id", "region", "revenue",
                      F.rank().over(ranked).cast("int").alias("region_rank"),
                      ratio(F.col("revenue") * 100, F.sum("revenue").over(region))
                      .alias("region_share_pct"))


def inactive_customer_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales to customers whose open version is flagged inactive."""
    inactive = current_versions(customers).filter(F.col("is_active") == F.lit(False))
    rows = _with_dim(net(fact), inactive, "customer_key", "customer_id")
    return (rows.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("transactions"), revenue_sum().alias("revenue"),
                 F.max("transaction_date").alias("last_purchase_date")))


def segment_revenue_at_sale(fact_as_of: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue by the customer segment valid on the day of each sale, per year."""
    rows = _with_dim(net(fact_as_of).filter(F.col("customer_key").isNotNull()), customers,
                     "customer_key", "customer_id", "segment")
    return (rows.groupBy("segment", "txn_year")
            .agg(revenue_sum().alias("revenue"), F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("transactions")))


def segment_transitions(customers: DataFrame) -> DataFrame:
    """Customers moving between segments from one version to the next, by year of the move."""
    w = Window.partitionBy("customer_id").orderBy("effective_start_date")
    moves = (customers.select("customer_id", "segment", "effective_start_date",
                              F.lag("segment").over(w).alias("from_segment"),
                              F.lag(F.lit(1)).over(w).alias("_has_prev"))
             .filter(F.col("_has_prev").isNotNull() & ~F.col("segment").eqNullSafe(F.col("from_segment"))))
    return (moves.groupBy("from_segment", F.col("segment").alias("to_segment"),
                          F.year("effective_start_date").alias("change_year"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.countDistinct("customer_id").alias("customers")))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest key, in key order."""
    return df.orderBy(F.col(key).asc()).limit(n)


def rfm_inputs(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per buying customer as of a date."""
    rows = (net(fact).filter(F.col("transaction_date").isNotNull()
                             & (F.col("transaction_date") <= F.lit(as_of)))
            .join(current_versions(customers).select("customer_key", "customer_id"), "customer_key"))
    return (rows.groupBy("customer_id")
            .agg(F.datediff(F.lit(as_of), F.max("transaction_date")).alias("recency_days"),
                 F.countDistinct("transaction_id").alias("frequency"),
                 revenue_sum().alias("monetary")))


def gross_profit_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue minus the cost of the goods sold, per month and category.

    Sales without a known cost are shown apart and stay out of the profit.  Lines are summed per
    product before the join, so a popular product brings one row per month to it.
    """
    sold = net(fact).groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month"), "product_key") \
        .agg(revenue_sum().alias("amount"), F.sum("quantity").alias("units"))
    costed = sold.join(products.select("product_key", "category", "cost_price"), "product_key", "left")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    sums = costed.groupBy("year_month", "category").agg(
        money(F.col("amount")).alias("revenue"), money(F.when(F.col("cost_price").isNull(), F.col("amount"))).alias("uncosted_revenue"),
        money(F.col("units") * F.col("cost_price")).alias("cost_of_goods"))
    known = F.col("revenue") - F.col("uncosted_revenue")
    return sums.withColumn("gross_profit", (known - F.col("cost_of_goods")).cast(MONEY_SUM)) \
        .withColumn("gross_profit_pct", F.round(F.try_divide(F.col("gross_profit") * 100, known), 2).cast(DecimalType(18, 2)))
