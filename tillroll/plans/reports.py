"""Sales and returns reports over the standardized facts.

Every report starts from lazy silver frames, so the Parquet scans read only
the columns the rules and the report need. Facts are aggregated before any
join, so the joins see one row per key instead of one per sales line, and
partial (map-side) aggregation absorbs hot keys such as a best-selling item.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import key_number
from tillroll.functions.sketches import distinct_estimate
from tillroll.operators.joins import bounded_broadcast, sales_with_returns, side_by_side
from tillroll.plans import contracts as C
from tillroll.plans.channels import CATALOG, CHANNELS, STORE, WEB, Channel, all_return_lines, all_sales_lines, sales_lines
from tillroll.plans.silver import silver_frame, source_rows
from tillroll.sources.tables import row_counts
from tillroll.workspace import run_dir

MONEY_TOTAL = "decimal(38,2)"


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_TOTAL)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ side by side

def _sales_with_returns(spark: SparkSession, root: str, ch: Channel, number_name: str) -> DataFrame:
    return sales_with_returns(
        silver_frame(spark, root, ch.sales),
        silver_frame(spark, root, ch.returns),
        sales_keys=[ch.number, ch.item],
        returns_keys=[ch.r_number, ch.r_item],
        sales_measures=[ch.quantity, ch.net_paid],
        returns_measures=[ch.r_quantity, ch.r_amount],
        key_names=[number_name, "item_sk"],
        measure_names=["sold_quantity", "sold_amount", "returned_quantity", "returned_amount"],
        measure_types=["bigint", MONEY_TOTAL, "bigint", MONEY_TOTAL],
    )


def store_sales_with_returns(spark: SparkSession, root: str) -> DataFrame:
    """Sold and returned quantity and amount per (ticket number, item)."""
    return _sales_with_returns(spark, root, STORE, "ticket_number")


def web_sales_with_returns(spark: SparkSession, root: str) -> DataFrame:
    """Sold and returned quantity and amount per (web order number, item)."""
    return _sales_with_returns(spark, root, WEB, "order_number")


def catalog_sales_with_returns(spark: SparkSession, root: str) -> DataFrame:
    """Sold and returned quantity and amount per (catalog order number, item)."""
    return _sales_with_returns(spark, root, CATALOG, "order_number")


def web_with_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Web and catalog quantity and net paid side by side per (bill-to customer, item)."""
    return side_by_side(
        silver_frame(spark, root, C.WEB_SALES),
        silver_frame(spark, root, C.CATALOG_SALES),
        left_keys=[WEB.customer, WEB.item],
        right_keys=[CATALOG.customer, CATALOG.item],
        left_measures=[WEB.quantity, WEB.net_paid],
        right_measures=[CATALOG.quantity, CATALOG.net_paid],
        key_names=["customer_sk", "item_sk"],
        measure_names=["web_quantity", "web_net_paid", "catalog_quantity", "catalog_net_paid"],
        measure_types=["bigint", MONEY_TOTAL, "bigint", MONEY_TOTAL],
    )


# ------------------------------------------------------------ channel totals

def channel_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity, net paid and net profit per channel and sold date, with the calendar date."""
    daily = all_sales_lines(spark, root).groupBy("channel", "sold_date_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _money_sum("net_paid").alias("net_paid"),
        _money_sum("net_profit").alias("net_profit"),
    )
    dates = silver_frame(spark, root, C.DATE_DIM).select(
        F.col("d_date_sk").alias("__date_sk"), F.col("d_date").alias("sold_date")
    )
    dates = bounded_broadcast(dates, known_rows=source_rows(spark, root, C.DATE_DIM))
    joined = daily.join(dates, daily["sold_date_sk"] == F.col("__date_sk"), "left")
    return joined.select("channel", "sold_date_sk", "sold_date", "lines", "quantity", "net_paid", "net_profit")


def sales_by_store_state(spark: SparkSession, root: str) -> DataFrame:
    """Store sales per normalized store state (trimmed, upper case, blank as UNKNOWN)."""
    per_store = silver_frame(spark, root, C.STORE_SALES).groupBy("ss_store_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_quantity").alias("quantity"),
        F.sum("ss_net_paid").alias("net_paid"),
    )
    stores = silver_frame(spark, root, C.STORE).select("s_store_sk", "s_state")
    stores = bounded_broadcast(stores, known_rows=source_rows(spark, root, C.STORE))
    joined = per_store.join(stores, per_store["ss_store_sk"] == stores["s_store_sk"], "inner")
    state = F.upper(F.trim(F.col("s_state")))
    state = F.when(state.isNull() | (state == ""), F.lit("UNKNOWN")).otherwise(state)
    return joined.groupBy(state.alias("state")).agg(
        F.countDistinct("ss_store_sk").alias("stores"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _money_sum("net_paid").alias("net_paid"),
    )


def item_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per item: quantity sold over all channels, quantity returned, and their ratio."""
    sold = all_sales_lines(spark, root).select(
        "item_sk", F.col("quantity").alias("sold"), F.lit(None).cast("int").alias("returned")
    )
    returned = all_return_lines(spark, root).select(
        "item_sk", F.lit(None).cast("int").alias("sold"), F.col("return_quantity").alias("returned")
    )
    totals = sold.unionByName(returned).groupBy("item_sk").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("returned_quantity"),
    )
    rate = F.when(F.col("sold_quantity") != 0, F.col("returned_quantity") / F.col("sold_quantity"))
    return totals.withColumn("return_rate", rate.cast("double"))


def customer_channel_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: net paid in each channel and in total, and how many channels they use."""
    lines = all_sales_lines(spark, root)
    per = lines.groupBy("customer_sk").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("channel") == ch.name, F.col("net_paid"))), F.lit(0))
            .cast(MONEY_TOTAL).alias(f"{ch.name}_net_paid")
            for ch in CHANNELS
        ],
        *[F.max(F.when(F.col("channel") == ch.name, 1).otherwise(0)).alias(f"__has_{ch.name}") for ch in CHANNELS],
    )
    total = sum((F.col(f"{ch.name}_net_paid") for ch in CHANNELS[1:]), F.col(f"{CHANNELS[0].name}_net_paid"))
    channels = sum((F.col(f"__has_{ch.name}") for ch in CHANNELS[1:]), F.col(f"__has_{CHANNELS[0].name}"))
    return per.select(
        "customer_sk", "store_net_paid", "web_net_paid", "catalog_net_paid",
        total.cast(MONEY_TOTAL).alias("total_net_paid"), channels.cast("int").alias("channels"),
    )


def top_items_by_store(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest net paid in each store (ties: smaller item key first)."""
    per = silver_frame(spark, root, C.STORE_SALES).groupBy("ss_store_sk", "ss_item_sk").agg(
        _money_sum("ss_net_paid").alias("net_paid")
    )
    w = Window.partitionBy("ss_store_sk").orderBy(F.col("net_paid").desc(), key_number("ss_item_sk").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("ss_store_sk").alias("store_sk"), F.col("rank").cast("int").alias("rank"),
        F.col("ss_item_sk").alias("item_sk"), "net_paid",
    )


def returns_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Returned rows, quantity, amount and net loss per channel and reason."""
    return all_return_lines(spark, root).groupBy("channel", "reason_sk").agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("return_quantity").cast("bigint").alias("return_quantity"),
        _money_sum("return_amount").alias("return_amount"),
        _money_sum("net_loss").alias("net_loss"),
    )


def sales_by_income_band(spark: SparkSession, root: str) -> DataFrame:
    """Store sales per household income band, through the household demographics."""
    per_household = silver_frame(spark, root, C.STORE_SALES).groupBy("ss_hdemo_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ss_net_paid").alias("net_paid")
    )
    households = silver_frame(spark, root, C.HOUSEHOLD_DEMOGRAPHICS)
    bands = silver_frame(spark, root, C.INCOME_BAND)
    counts = row_counts(spark, root, [C.HOUSEHOLD_DEMOGRAPHICS.source, C.INCOME_BAND.source])
    households = bounded_broadcast(households, known_rows=counts[C.HOUSEHOLD_DEMOGRAPHICS.source])
    bands = bounded_broadcast(bands, known_rows=counts[C.INCOME_BAND.source])
    with_band = per_household.join(households, per_household["ss_hdemo_sk"] == households["hd_demo_sk"], "left")
    with_bounds = with_band.join(bands, with_band["hd_income_band_sk"] == bands["ib_income_band_sk"], "left")
    return with_bounds.groupBy(F.col("hd_income_band_sk").alias("income_band_sk")).agg(
        F.max("ib_lower_bound").alias("lower_bound"),
        F.max("ib_upper_bound").alias("upper_bound"),
        F.sum("lines").cast("bigint").alias("lines"),
        _money_sum("net_paid").alias("net_paid"),
    )


def ship_delay_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Days from sale to shipment per channel and ship mode, counting shipments dated before the sale."""
    lines = _union_all([sales_lines(spark, root, ch) for ch in (WEB, CATALOG)])
    delay = key_number("ship_date_sk") - key_number("sold_date_sk")
    return lines.withColumn("__delay", delay).groupBy("channel", "ship_mode_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("__delay").cast("double").alias("avg_delay_days"),
        F.max("__delay").cast("bigint").alias("max_delay_days"),
        F.count(F.when(F.col("__delay") < 0, 1)).alias("early_lines"),
    )


def basket_stats_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store: baskets (store, ticket), lines per basket and net paid per basket."""
    lines = silver_frame(spark, root, C.STORE_SALES.requiring("ss_ticket_number"))
    baskets = lines.groupBy("ss_store_sk", "ss_ticket_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ss_net_paid").alias("net_paid")
    )
    per_store = baskets.groupBy("ss_store_sk").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("net_paid").alias("net_paid"),
    )
    return per_store.select(
        F.col("ss_store_sk").alias("store_sk"), "baskets", "lines",
        (F.col("lines") / F.col("baskets")).cast("double").alias("avg_lines"),
        (F.col("net_paid").cast("double") / F.col("baskets")).alias("avg_basket_net_paid"),
    )


def _return_lag(spark: SparkSession, root: str, ch: Channel) -> DataFrame:
    first_sale = (
        silver_frame(spark, root, ch.sales.requiring(ch.number))
        .groupBy(F.col(ch.number).alias("__n"), F.col(ch.item).alias("__i"))
        .agg(F.min(key_number(ch.sold_date)).alias("__first_sold"))
    )
    returns = silver_frame(spark, root, ch.returns).select(
        F.col(ch.r_number).alias("__rn"), F.col(ch.r_item).alias("__ri"), key_number(ch.r_date).alias("__returned")
    )
    joined = returns.join(
        first_sale, (returns["__rn"] == first_sale["__n"]) & (returns["__ri"] == first_sale["__i"]), "left"
    )
    lag = F.col("__returned") - F.col("__first_sold")
    matched = F.col("__n").isNotNull()
    return joined.agg(
        F.count(F.when(matched, 1)).alias("matched_returns"),
        F.count(F.when(~matched, 1)).alias("unmatched_returns"),
        F.avg(F.when(matched, lag)).cast("double").alias("avg_lag_days"),
        F.max(F.when(matched, lag)).cast("bigint").alias("max_lag_days"),
        F.count(F.when(matched & (lag < 0), 1)).alias("negative_lags"),
    ).select(F.lit(ch.name).alias("channel"), "*")


def return_lag_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Days between sale and return per channel, with unmatched and early returns counted."""
    return _union_all([_return_lag(spark, root, ch) for ch in CHANNELS])


# ------------------------------------------------------------ sketches

def approx_distinct_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Exact lines and a HyperLogLog estimate of distinct customers per store and month."""
    sales = silver_frame(spark, root, C.STORE_SALES).select("ss_store_sk", "ss_sold_date_sk", "ss_customer_sk")
    dates = silver_frame(spark, root, C.DATE_DIM).where(F.col("d_date").isNotNull())
    dates = bounded_broadcast(dates, known_rows=source_rows(spark, root, C.DATE_DIM))
    joined = sales.join(dates, sales["ss_sold_date_sk"] == dates["d_date_sk"], "inner")
    return joined.groupBy(
        F.col("ss_store_sk").alias("store_sk"), F.trunc("d_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        distinct_estimate("ss_customer_sk").alias("customers_estimate"),
    )


def net_paid_quantiles_by_channel(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net paid per channel.

    ``percentile_approx`` merges per-partition sketches, so no task sees all of
    a channel's values; ``accuracy`` bounds the rank error at lines/accuracy.
    """
    frames = []
    for ch in CHANNELS:
        s = silver_frame(spark, root, ch.sales)
        q = s.agg(
            F.count(F.lit(1)).alias("lines"),
            F.percentile_approx(ch.net_paid, [0.5, 0.9, 0.99], accuracy).alias("__q"),
        )
        frames.append(q.select(
            F.lit(ch.name).alias("channel"), "lines",
            *[F.col("__q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        ))
    return _union_all(frames)


def heavy_hitter_items(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of store sales lines, with their counts and share.

    Counts come from one grouped count with map-side combining, so they are
    exact; the total is one global count.
    """
    sales = silver_frame(spark, root, C.STORE_SALES)
    n = sales.count()
    threshold = max(1, math.ceil(Decimal(str(share)) * n))
    counts = sales.groupBy(F.col("ss_item_sk").alias("item_sk")).agg(F.count(F.lit(1)).alias("lines_estimate"))
    hitters = counts.where(F.col("lines_estimate") >= F.lit(threshold))
    return hitters.select("item_sk", "lines_estimate", (F.col("lines_estimate") / F.lit(max(n, 1))).cast("double").alias("share_estimate"))


def frequent_item_pairs(spark: SparkSession, root: str, min_share: float = 0.002, min_baskets: int = 2) -> DataFrame:
    """Pairs of items bought together in at least max(min_baskets, ceil(min_share * baskets)) baskets.

    The distinct (store, ticket, item) lines are written once to the shared
    folder, so the parse and the deduplicating shuffle run once for the three
    passes below. A-priori pruning: a pair can only be frequent when both its
    items are, so pairs are formed only between frequent items of one basket.
    Every frequent item fills at least ``threshold`` basket lines, so there are
    at most lines / threshold of them: a proven bound for their broadcast.
    """
    lines = silver_frame(spark, root, C.STORE_SALES.requiring("ss_ticket_number"))
    path = f"{run_dir(spark, 'frequent_item_pairs')}/basket_items"
    lines.select(
        F.col("ss_store_sk").alias("store_sk"), F.col("ss_ticket_number").alias("ticket"),
        F.col("ss_item_sk").alias("item"),
    ).distinct().write.parquet(path)
    basket_items = spark.read.parquet(path)
    stats = basket_items.agg(
        F.countDistinct("store_sk", "ticket").alias("baskets"), F.count(F.lit(1)).alias("lines")
    ).first()
    n_baskets, n_lines = stats["baskets"], stats["lines"]
    threshold = max(min_baskets, math.ceil(Decimal(str(min_share)) * n_baskets))
    item_baskets = basket_items.groupBy("item").agg(F.count(F.lit(1)).alias("item_baskets"))
    frequent = bounded_broadcast(item_baskets.where(F.col("item_baskets") >= threshold), known_rows=n_lines // threshold)
    candidates = basket_items.join(frequent.select("item"), "item", "left_semi").withColumn("item_no", key_number("item"))
    a = candidates.select("store_sk", "ticket", F.col("item").alias("item_a"), F.col("item_no").alias("no_a"))
    b = candidates.select("store_sk", "ticket", F.col("item").alias("item_b"), F.col("item_no").alias("no_b"))
    pairs = a.join(b, ["store_sk", "ticket"]).where(F.col("no_a") < F.col("no_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= threshold)
    with_support = counted.join(frequent.select(F.col("item").alias("item_a"), "item_baskets"), "item_a", "inner")
    return with_support.select(
        "item_a", "item_b", "baskets",
        (F.col("baskets") / F.lit(max(n_baskets, 1))).cast("double").alias("support"),
        (F.col("baskets") / F.col("item_baskets")).cast("double").alias("confidence"),
    )


# ------------------------------------------------------------ customers

def latest_customers(customers: DataFrame) -> DataFrame:
    """One row per ``c_customer_sk``: the one with the largest first-sale date key (as a number).

    Ties go to the row whose other columns come first ascending, NULLs first.
    """
    rest = [c for c in customers.columns if c not in ("c_customer_sk",)]
    order = [key_number("c_first_sales_date_sk").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy("c_customer_sk").orderBy(*order)
    return customers.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def customer_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current row of each customer: the standardized row with the latest first-sale date key."""
    return latest_customers(silver_frame(spark, root, C.CUSTOMER))
