"""Maps of any size: a collection read by many tasks, and written as valid files of bounded size.

A large collection must have each feature on a line of its own, as most map software and
`geojson_sink` write it.  Spark then cuts the file at lines, wherever the features end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPENING, CLOSING = '{"type": "FeatureCollection", "features": [\n', "\n]}"
#: What a line may hold besides a feature: the opening of the collection, with any members, or its end.
FRAME = r'^\s*$|^\s*\{?\s*$|"features"\s*:\s*\[\s*$|^\s*"(type|name|crs|bbox)"\s*:.*,\s*$|^\s*\]\s*\}?\s*$|^\s*\}\s*$'


def _running_total(rows: DataFrame, keys: list[str], block: str, order: str, value: Column) -> DataFrame:
    """Add `before`: the sum of `value` over the earlier rows of the same keys.

    Each block is summed by itself and moved by the sum of the blocks before it, so no
    task orders more than one block, or one row per block.
    """
    inside = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, block).agg(F.sum(value).alias("_sum"))
    sums = sums.select(
        *(F.col(k).alias(f"_{k}") for k in [*keys, block]),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, block]]
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(sums, same)
        .withColumn("before", F.col("_earlier") + F.col("_inside"))
        .drop("_inside", "_earlier", *(f"_{k}" for k in [*keys, block]))
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Features of collections with one feature a line: `layer`, `place` and `feature` (JSON text).

    `path` holds a folder `_shard=...` for each layer, with one file.  Several tasks share a
    large file.  `place` counts the lines of a layer's features, from 0.  A line that is
    neither a feature nor part of the collection's frame gives a null feature.
    """
    lines = spark.read.schema("value string, _shard string").text(path).select(
        F.col("_shard").alias("layer"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.regexp_replace("value", r"^\s*,|,\s*$", "").alias("text"),
    ).where(~F.col("text").rlike(FRAME))
    placed = _running_total(lines, ["layer"], "block", "line", F.lit(1))
    is_object = F.try_variant_get(F.try_parse_json("text"), "$", "map<string,variant>").isNotNull()
    return placed.select("layer", F.col("before").alias("place"), F.when(is_object, F.col("text")).alias("feature"))


def write_map_files(features: DataFrame, path: str, most_bytes: int = 250_000, block: int = 10_000) -> None:
    """Write features as valid GeoJSON files of at most `most_bytes` each to a new folder.

    `features` has `layer`, `place` (whole numbers in the order wanted) and `json`.  A file
    `_shard=<layer>/file=<n>/part-...` holds consecutive features; n counts from 0.  A feature
    of more than half a file's room ends its run and gets a file of its own, so only a
    single feature can exceed the limit.  An empty table writes no file.
    """
    room = (most_bytes - len(OPENING) - len(CLOSING) - 1) // 2
    if room < 1:
        raise ValueError(f"files of {most_bytes} bytes have no room for features")
    size = F.octet_length("json").cast("long") + 2  # with the comma and the end of the line
    sized = features.select("layer", "place", size.alias("size"), F.floor(F.col("place") / block).alias("block"))
    cut = _running_total(sized, ["layer"], "block", "place", F.col("size")).select(
        F.col("layer").alias("_layer"), F.col("place").alias("_place"),
        F.floor(F.col("before") / room).alias("run"), (F.col("size") > room).alias("alone"),
    )
    runs = cut.select("_layer", "run", "alone").distinct()
    order = Window.partitionBy("_layer").orderBy("run", "alone")
    numbered = runs.select(
        F.col("_layer").alias("layer"), F.col("run").alias("_run"), F.col("alone").alias("_alone"),
        (F.row_number().over(order) - 1).alias("file"),
    )
    dealt = features.join(cut, F.col("layer").eqNullSafe(F.col("_layer")) & (F.col("place") == F.col("_place")))
    texts = F.array_sort(F.collect_list(F.struct("place", "json")))["json"]
    files = dealt.groupBy("_layer", "run", "alone").agg(
        F.concat(F.lit(OPENING), F.array_join(texts, ",\n"), F.lit(CLOSING)).alias("value"))
    same = F.col("_layer").eqNullSafe(F.col("layer")) & (F.col("run") == F.col("_run")) & (F.col("alone") == F.col("_alone"))
    (files.join(numbered, same).select(F.col("layer").alias("_shard"), "file", "value")
     .write.partitionBy("_shard", "file").text(path))


def read_map_files(spark: SparkSession, path: str) -> DataFrame:
    """Features of the files that `write_map_files` wrote: `layer`, `file`, `bytes`, `place` in the file, `feature`."""
    features = F.try_variant_get(F.try_parse_json("value"), "$.features", "array<variant>")
    files = spark.read.schema("value string, _shard string, file int").text(path, wholetext=True)
    return files.select(
        F.col("_shard").alias("layer"), "file", F.col("_metadata.file_size").alias("bytes"),
        F.posexplode_outer(features).alias("place", "_feature"),
    ).withColumn("feature", F.to_json("_feature")).drop("_feature")
