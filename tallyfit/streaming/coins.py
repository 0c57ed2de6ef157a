"""Streaming job for coin tosses with at-least-once delivery."""

from posixpath import join

from pyspark.sql import DataFrame

from tallyfit.operators import coins
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.scratch import materialize
from tallyfit.streaming.deliveries import deduplicate_by_id
from tallyfit.streaming.job import StreamJob, upsert_stream, result_table

_COIN_SCHEMA = "series_id bigint, coin_id bigint, n bigint, n_heads bigint, rate double"
_SERIES_SCHEMA = "series_id bigint, n_coins bigint, n_tosses bigint, v_first double, v_min double, v_mean double"


def selection_rates(tosses: DataFrame, folder: str) -> StreamJob:
    """Maintain the first-coin, minimum and mean heads rates for each series.

    The minimum rate can increase, so the job also stores per-coin rates and uses them to
    recompute each series that receives a new toss.
    """
    spark = tosses.sparkSession
    coin_key = ["series_id", "coin_id"]
    coin_table = KeyedTable(
        spark, join(folder, "coins"), _COIN_SCHEMA, coin_key, ["series_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        changed_coins = materialize(batch_df)
        if batch_id >= coin_table.next_version():
            coin_table.upsert(changed_coins, batch_id)
        return coins.series_rates(
            coin_table.read(matching=changed_coins.select("series_id"))
        )

    series_table = result_table(tosses, folder, _SERIES_SCHEMA, key=["series_id"])
    rates = coins.count_heads(
        deduplicate_by_id(coins.select_valid_outcomes(tosses), "toss_id")
    )
    return upsert_stream(rates, folder, series_table, process_batch)
