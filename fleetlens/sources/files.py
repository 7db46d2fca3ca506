"""Readers and writers for text and binary training-data formats.

Each function is a thin, declared-schema use of a Spark data source; none of
them collects data to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Written and read in full, as the default format cuts times to milliseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, drop_index: bool = False,
             null_value: str = "NA") -> DataFrame:
    """Headered CSV; ``NA`` is missing; an unnamed leading index column can be dropped.

    Without a schema the types are inferred (an opt-in: it costs a pass over the data).
    """
    reader = spark.read.option("header", True).option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if drop_index and df.columns and df.columns[0] in ("", "_c0", "Unnamed: 0"):
        df = df.drop(df.columns[0])
    return df


def read_delimited(spark: SparkSession, path: str, names: list, types: list | None = None,
                   sep: str = " ") -> DataFrame:
    """Headerless text with positional names; empty fields from trailing separators are dropped."""
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0)
    parts = F.filter(F.split(F.trim(F.col("value")), sep + "+" if sep == " " else sep), lambda s: s != "")
    cols = []
    for i, name in enumerate(names):
        c = F.element_at(parts, i + 1)
        cols.append(c.try_cast(types[i]).alias(name) if types else c.alias(name))
    return lines.select(*cols)


def read_series(spark: SparkSession, path: str, time_col: str | None = None, value_col: str | None = None,
                fmt: str | None = None) -> DataFrame:
    """A two-column series (time, value) from headered CSV; the value falls back to the first non-time column."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    t = time_col or df.columns[0]
    v = value_col or next(c for c in df.columns if c != t)
    ts = F.to_timestamp_ntz(F.col(t).cast("string"), F.lit(fmt)) if fmt else F.col(t).cast("string").try_cast("timestamp_ntz")
    return df.select(ts.alias("time"), F.col(v).cast("double").alias("value"))


def read_with_fallback(spark: SparkSession, primary: str, fallback: str, fmt: str = "parquet",
                       schema: T.StructType | None = None):
    """Read ``primary`` (a table name or a path); on error or no rows read ``fallback``.

    Returns ``(frame, source_used)`` so callers can report which one was used.
    """
    def load(src):
        if "/" not in src and ":" not in src:
            return spark.table(src)
        r = spark.read.format(fmt)
        if schema is not None:
            r = r.schema(schema)
        return r.load(src)

    try:
        df = load(primary)
        if not df.isEmpty():
            return df, primary
    except Exception:
        pass
    return load(fallback), fallback


def read_counted_csv(spark: SparkSession, path: str, feature_names: list, label: str = "label",
                     feature_type: T.DataType = T.FloatType()) -> DataFrame:
    """CSV whose first line holds counts and class names (not column names); the label is last."""
    schema = T.StructType([T.StructField(n, feature_type) for n in feature_names]
                          + [T.StructField(label, T.IntegerType())])
    return spark.read.option("header", True).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV, one file per task; times keep their microseconds."""
    df.write.mode("error").option("header", True).option("timestampNTZFormat", TIME_FORMAT).csv(path)


def write_training_csv(df: DataFrame, path: str, label: str = "label", features: str = "features",
                       split: str | None = "split") -> None:
    """Label first, no header or index; one folder per split when ``split`` is given."""
    n = df.select(F.max(F.size(features))).first()[0] or 0
    cols = [F.col(label).cast("string")] + [F.col(features)[i].cast("string") for i in range(n)]
    line = F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in cols]).alias("value")
    if split:
        df.select(split, line).write.mode("error").partitionBy(split).text(path)
    else:
        df.select(line).write.mode("error").text(path)


def read_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Sparse labelled rows (``label`` double, ``features`` vector)."""
    return spark.read.format("libsvm").option("numFeatures", n_features).load(path)


def libsvm_line(label: str, features: str):
    """``label i:v ...`` for non-zero, non-null features with 1-based indices ascending."""
    pairs = F.transform(F.col(features), lambda v, i: F.when(
        v.isNotNull() & (v != 0), F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string"))))
    return F.concat_ws(" ", F.col(label).cast("string"), F.array_join(F.filter(pairs, lambda s: s.isNotNull()), " "))


def shard_count(df: DataFrame, rows_per_shard: int = 1_000_000, least: int = 4) -> int:
    """Shards for a table so that each holds about ``rows_per_shard`` rows; give it stored rows, as it counts them."""
    return max(least, math.ceil(df.count() / rows_per_shard))


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features", shards: int | None = None) -> None:
    """Sharded LibSVM text, one line per row; the number of shards grows with the rows unless given."""
    df.select(libsvm_line(label, features).alias("value")).repartition(shards or shard_count(df)).write.mode("error").text(path)


def write_dense_matrix(df: DataFrame, path: str, features: list, label: str, keys: list | None = None,
                       shards: int | None = None) -> None:
    """Dense float32 feature arrays with their label as sharded Parquet; the number of shards grows with the rows unless given."""
    out = df.select(*(keys or []), F.array(*[F.col(c).cast("float") for c in features]).alias("features"),
                    F.col(label).alias("label"))
    out.repartition(shards or shard_count(df)).write.mode("error").parquet(path)


def json_instance_batches(df: DataFrame, order: list, features: str, size: int = 500,
                          signature: str = "serving_default") -> DataFrame:
    """Rows in ``order`` packed into ``{signature_name, instances}`` JSON payloads of ``size`` rows."""
    from fleetlens.operators.prepare import global_rank

    ranked = global_rank(df.select(*order, features), order, "position")
    b = ranked.withColumn("batch", F.floor(F.col("position") / F.lit(size)).cast("long"))
    g = b.groupBy("batch").agg(F.count(F.lit(1)).alias("n"),
                               F.sort_array(F.collect_list(F.struct("position", features))).alias("__rows"))
    payload = F.to_json(F.struct(F.lit(signature).alias("signature_name"),
                                 F.transform("__rows", lambda r: r[features]).alias("instances")))
    return g.select("batch", "n", payload.alias("payload"))


def read_image_tensors(spark: SparkSession, path: str, height: int, width: int, depth: int = 1,
                       scale: float = 1.0 / 255.0, header_bytes: int = 0) -> DataFrame:
    """Raw uint8 image files as flat float arrays scaled by ``scale`` (one file per image).

    ``header_bytes`` skips a fixed header (for example the 128-byte header of a
    saved NumPy array).
    """
    size = height * width * depth
    files = spark.read.format("binaryFile").load(path)
    pixels = F.slice(F.transform(F.split(F.hex(F.col("content")), ""), lambda c: c), 1, 2 * (size + header_bytes))
    hexes = F.transform(F.sequence(F.lit(header_bytes), F.lit(header_bytes + size - 1)),
                        lambda i: F.conv(F.concat(F.element_at(pixels, 2 * i + 1), F.element_at(pixels, 2 * i + 2)),
                                         16, 10).cast("int"))
    return files.select("path", F.transform(hexes, lambda v: v * F.lit(scale)).alias("pixels"),
                        F.lit(height).alias("height"), F.lit(width).alias("width"), F.lit(depth).alias("depth"))
