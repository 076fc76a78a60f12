"""Joins to a table of one row per key, when a few keys hold a large share of the rows.

A popular artist or track would send all its rows to one task. Here the rows of each frequent key are dealt over several
parts, and the key's row of the other table is copied to each of them. Every part holds about one
thousandth of all rows at most, so the number of frequent keys and that of copies are bounded whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

PARTS = 1000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """``_frequent, _parts``: keys (null included) that hold more than 1 / ``PARTS`` of the rows, and the number of parts to deal
    each over. Counted in one pass by a mergeable sketch; at most ``PARTS`` rows."""
    counts = rows.agg(F.expr(f"approx_top_k({key}, {PARTS}, {10 * PARTS})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (counts.select("total", F.inline("top"))
            .select(F.col("item").alias("_frequent"), F.ceil(F.col("count") * PARTS / F.col("total")).alias("_parts"))
            .where("_parts > 1"))


def join_by_key(rows: DataFrame, table: DataFrame, key: str, how: str, spread_by: Sequence[str], nulls_match: bool = False) -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``key``; ``how`` is inner, left or left_semi.

    ``spread_by`` names columns of ``rows`` that tell apart the rows of one key. Null keys match only with ``nulls_match``."""
    frequent = F.broadcast(frequent_keys(rows, key))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (rows.join(frequent, F.col(key).eqNullSafe(F.col("_frequent")), "left")
             .withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts)).drop("_frequent", "_parts"))
    copies = (table.withColumnRenamed(key, "_key").join(frequent, F.col("_key").eqNullSafe(F.col("_frequent")), "left")
              .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_frequent", "_parts"))
    same = F.col(key).eqNullSafe(F.col("_key")) if nulls_match else F.col(key) == F.col("_key")
    return dealt.join(copies, same & (F.col("_part") == F.col("_copy")), how).drop("_part", "_key", "_copy")
