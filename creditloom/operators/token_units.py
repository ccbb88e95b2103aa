"""Convert amounts to each asset's actual token units. Scoring assumes 18 decimals for every asset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, lit

from creditloom.frames import to_aliased_columns
from creditloom.functions.amounts import DEFAULT_DECIMALS
from creditloom.functions.numbers import finite_or_zero
from creditloom.operators.totals import ACTIONS, FLOWS
from creditloom.storage.scratch import broadcast_if_small

MAX_DECIMALS = 36

_POSITION_ACTIONS = {**FLOWS, "redeemed": ACTIONS["redeems"]}


def with_token_units(transactions: DataFrame, reserve_assets: DataFrame) -> DataFrame:
    """Add `decimals_used` and the amount in `tokens`. Missing or out-of-range decimals default to 18."""
    decimals_lookup = reserve_assets.filter(
        col("unit_decimals").between(0, MAX_DECIMALS)
    ).select(
        col("asset_symbol").alias("reserve"),
        col("unit_decimals").alias("decimals_used"),
    )
    scale_factors = lit(
        [
            float(f"1e{DEFAULT_DECIMALS - decimals}")
            for decimals in range(MAX_DECIMALS + 1)
        ]
    )
    return (
        transactions.join(broadcast_if_small(decimals_lookup), "reserve", "left")
        .fillna({"decimals_used": DEFAULT_DECIMALS})
        .withColumn("tokens", col("amount") * get(scale_factors, "decimals_used"))
    )


def reserve_positions(transactions: DataFrame, reserve_assets: DataFrame) -> DataFrame:
    """Return the token flows and the share of the wallet's transactions for each wallet and asset."""
    flows = {
        name: finite_or_zero(f"sum(if(action = '{action}', tokens, 0))")
        for name, action in _POSITION_ACTIONS.items()
    }
    positions = (
        with_token_units(transactions.filter("reserve IS NOT NULL"), reserve_assets)
        .groupBy("wallet", "reserve", "decimals_used")
        .agg(count("*").alias("transactions"), *to_aliased_columns(flows))
    )
    wallet_counts = transactions.groupBy("wallet").agg(count("*").alias("wallet_rows"))
    share = (col("transactions") / col("wallet_rows")).alias("wallet_share")
    return positions.join(wallet_counts, "wallet").select(
        "wallet", "reserve", "transactions", share, "decimals_used", *_POSITION_ACTIONS
    )
