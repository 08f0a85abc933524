"""A cheap test of which rows can match a set of keys, made before a join so that the others aren't shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map.  It is sent to all executors and takes 4 MB however many keys there are.
BITS = 1 << 25


def _with_match(table: DataFrame, keys: DataFrame, column: str, join: str) -> tuple[DataFrame, Column]:
    """``table`` joined with the map of ``keys``, and whether a row's bit is set."""
    slot = F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    bits = keys.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    # As 64-bit numbers, of which a test reads one; reading a binary value would copy the whole of it for each row.
    words = F.transform(F.sequence(F.lit(1), F.lit(4096), F.lit(8)),
                        lambda first: F.conv(F.hex(F.substring("_bits", first, F.lit(8))), 16, -10).cast("long"))
    marked = table.withColumn("_slot", slot).withColumn("_bucket", F.bitmap_bucket_number("_slot"))
    place = F.bitmap_bit_position("_slot").cast("int")
    # The map's bytes each begin with their lowest bit, but the first byte is the highest of a number.
    bit = (place % 64).bitwiseXOR(F.lit(56))
    return (marked.join(F.broadcast(bits.select("_bucket", words.alias("_words"))), "_bucket", join),
            F.getbit(F.get("_words", F.shiftright(place, 6)), bit) == 1)


def that_may_match(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``table`` whose ``column`` may occur in ``keys``; every row that does occur is among them.

    Each key sets one bit of a map of fixed size, so a few other rows pass
    too, and with far more keys than bits most do.  A join must follow.
    """
    marked, matches = _with_match(table, keys, column, "inner")
    return marked.where(matches).select(*(f"`{c}`" for c in table.columns))


def that_cannot_match(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The other rows of ``table``: none of them occurs in ``keys``."""
    marked, matches = _with_match(table, keys, column, "left")
    return marked.where(~F.coalesce(matches, F.lit(False))).select(*(f"`{c}`" for c in table.columns))
