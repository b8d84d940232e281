"""Accounts that share cards, and how many steps they are from given ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simwatch.session import run_dir, shared_dir


def accounts_near(pairs: DataFrame, starts: DataFrame) -> DataFrame:
    """``account_id, hops, shared_cards`` of every account that shared cards tie to a start account.

    ``pairs`` are distinct ``(account_id, iccid)``, ``starts`` distinct ``account_id``.  ``hops`` is
    the fewest links to a start account that occurs in ``pairs``, and ``shared_cards`` counts the
    cards in common with accounts one hop nearer.

    The search goes from accounts to their cards and from those to further accounts, so a card
    under thousands of accounts adds their number of rows and not their pairs.  The cards of the
    newest accounts are new or were met one step before, and so are the accounts of new cards; each
    step looks back no further.  Steps are written to the shared folder; there are as many as the
    longest chain has links.
    """
    spark = pairs.sparkSession
    shared_dir(spark)
    table = run_dir(spark, "account-hops")

    def written(accounts: DataFrame, hops: int) -> DataFrame:
        accounts.write.parquet(f"{table}/hops={hops}")
        return spark.read.schema(accounts.schema).parquet(f"{table}/hops={hops}")

    pairs = pairs.checkpoint()
    hops, cards = 0, pairs.limit(0).select("iccid")
    newest = written(pairs.join(starts, "account_id", "left_semi").select("account_id", F.lit(0).cast("long").alias("shared_cards")).distinct(), 0)
    while not newest.isEmpty():
        hops += 1
        cards = pairs.join(newest, "account_id", "left_semi").select("iccid").distinct().join(cards, "iccid", "left_anti").checkpoint()
        further = pairs.join(cards, "iccid", "left_semi").join(newest, "account_id", "left_anti")
        newest = written(further.groupBy("account_id").agg(F.count(F.lit(1)).alias("shared_cards")), hops)
    return spark.read.parquet(table).select("account_id", F.col("hops").cast("int").alias("hops"), "shared_cards")
