"""Profit statement over all channels, from outlets up to the grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleansing import fill_zero
from tillroll.operators.standardize import typed
from tillroll.plans.channels import CATALOG, STORE, WEB
from tillroll.plans.contract import TableContract
from tillroll.sources.tables import read_table

AMOUNTS = ("sales_amount", "returned_amount", "profit")

# Where a channel's sales and returns name the outlet: a store, a web page or a call center.
_OUTLETS = (
    (STORE, "ss_store_sk", "sr_store_sk"),
    (WEB, "ws_web_page_sk", "wr_web_page_sk"),
    (CATALOG, "cs_call_center_sk", "cr_call_center_sk"),
)


def _parsed(spark: SparkSession, root: str, contract: TableContract, *columns: str) -> DataFrame:
    """The named columns parsed and zero-filled as the contract says, with no row dropped."""
    wanted = contract.with_changes(
        columns=tuple(c for c in contract.columns if c.name in columns),
        fill_zero=tuple(c for c in contract.fill_zero if c in columns),
    )
    return fill_zero(typed(read_table(spark, root, contract.source), wanted), wanted.fill_zero)


def statement(lines: DataFrame) -> DataFrame:
    """Amounts of ``lines`` (``channel``, ``outlet_sk`` and the amounts) by outlet, by channel and in total.

    Lines without an outlet are an outlet of their own, told from the subtotals by ``level``.
    The lines are summed once, by outlet; the levels above add up the few rows that leaves.
    """
    outlets = lines.groupBy("channel", "outlet_sk").agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    level = F.element_at(F.array(F.lit("outlet"), F.lit("channel"), F.lit("total")), F.bit_count(F.grouping_id()) + 1)
    return outlets.rollup("channel", "outlet_sk").agg(
        level.alias("level"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in AMOUNTS]
    ).select("level", "channel", "outlet_sk", *AMOUNTS)


def channel_profit_statement(spark: SparkSession, root: str) -> DataFrame:
    """Sales, returns and profit per store, web page and call center, with subtotals and a grand total.

    Profit is the net profit of the sales minus the net loss of the returns. Sales at a loss count too.
    """
    lines = None
    for channel, sold_at, returned_at in _OUTLETS:
        sales = _parsed(spark, root, channel.sales, sold_at, channel.net_paid, channel.net_profit)
        returns = _parsed(spark, root, channel.returns, returned_at, channel.r_amount, channel.r_net_loss)
        none = F.lit(0).cast("decimal(18,2)")
        for side, outlet, sold, returned, profit in (
            (sales, sold_at, F.col(channel.net_paid), none, F.col(channel.net_profit)),
            (returns, returned_at, none, F.col(channel.r_amount), -F.col(channel.r_net_loss)),
        ):
            part = side.select(F.lit(channel.name).alias("channel"), F.col(outlet).alias("outlet_sk"),
                               *[c.alias(name) for c, name in zip((sold, returned, profit), AMOUNTS)])
            lines = part if lines is None else lines.unionByName(part)
    return statement(lines)
