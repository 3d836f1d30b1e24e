"""Shuffle a corpus into shards in two passes, neither of which sorts it as a whole.

The first pass scatters the records over memory-sized buckets by seeded hashes.
The second loads one bucket at a time, puts it in a random order with a
Fisher-Yates shuffle and writes it.  Every order of a shard's records can come
out, and no task holds more than one bucket.

The shard of a record is the one with the highest hash of (id, shard).  It depends
on the id and the number of shards alone, and a further shard only takes records
into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelspark.llm.corpus import read_corpus, stored

BUCKET_BYTES = 16 << 20


def shard_of(id_column: Column, shards: int) -> Column:
    """The shard, from 0, whose hash together with the id is highest."""
    return F.greatest(*(
        F.struct(F.xxhash64(id_column, F.lit(i)).alias("h"), F.lit(i).alias("shard"))
        for i in range(shards)
    ))["shard"] if shards > 1 else F.lit(0)


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17, id_col: str = "doc_id",
                        text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Shuffle whole records into `shards` shards and store them.

    Returns `record` (the row as it came, whatever its columns are called), `shard`
    and `slot`, the record's place in its shard, gapless from 0.  The table is stored
    in the order of the buckets.  Equal seeds and rows give equal orders, also when
    tasks are run again.  Rows with a null id all belong to one shard, and their
    buckets follow from the hash of the text.  An empty table gives no rows.
    """
    size = docs.agg(F.sum(record_size(F.col(text_col)))).first()[0] or 0
    buckets = max(1, -(-size // (shards * bucket_bytes)))
    dealt = docs.select(
        F.struct("*").alias("record"),
        shard_of(F.col(id_col), shards).cast("long").alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)), F.lit(buckets)).alias("bucket"),
    )
    schema = StructType([*dealt.schema.fields, StructField("place", LongType())])

    def fisher_yates(key: tuple, bucket: pa.Table) -> pa.Table:
        record = bucket["record"].combine_chunks()
        arrived = pa.table({"id": pc.struct_field(record, id_col), "text": pc.struct_field(record, text_col)})
        known = pc.sort_indices(arrived, [("id", "ascending"), ("text", "ascending")]).to_numpy()
        random = np.random.default_rng([seed, *(k.as_py() for k in key)])
        shuffled = bucket.take(pa.array(random.permutation(known)))
        return shuffled.append_column("place", pa.array(np.arange(len(known))))

    placed = stored(dealt.groupBy("shard", "bucket").applyInArrow(fisher_yates, schema), "sharding")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket").count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    # One short row a bucket, sent to the records: joined by key, every text would be shuffled again.
    return placed.join(F.broadcast(starts), ["shard", "bucket"]).select(
        "record", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("place")).alias("slot")
    )


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Where each document lies after shuffling all of them into shards."""
    text = F.col("record.text")
    return shuffle_into_shards(read_corpus(spark, root), shards).select(
        F.col("record.doc_id").alias("doc_id"),
        record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard", "slot",
        shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"),
    )
