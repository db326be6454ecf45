"""Bit tables: which hashed keys a table may hold, in a fixed amount of memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2**24


def bit_table(rows: DataFrame, hashed: Column) -> np.ndarray:
    """A Boolean for each value of `hashed` modulo BITS: True where a row has it.

    Spark gathers the bits; what reaches the driver is 2 MB at most.
    """
    place = F.pmod(hashed, F.lit(BITS)) + 1
    found = (rows.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros(BITS, bool)
    for row in found:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        table[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    return table


def rows_likely_in(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of `docs` whose `key` is in `keys`, and now and then another one.

    For use before a join, so that it need not shuffle all of `docs`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bit_table(keys, F.xxhash64(key))))

    def likely(batches):
        table = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(table[batch["place"].to_numpy()])).drop_columns(["place"])

    return (docs.withColumn("place", F.pmod(F.xxhash64(key), F.lit(BITS)))
            .mapInArrow(likely, docs.schema))
