"""Explicit schemas for the fleet tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so the Parquet scan gets a
declared schema (no inference) and Catalyst can prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
L = T.LongType()
D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENSORS = ["volt", "rotate", "pressure", "vibration"]
ENGINE_SETTINGS = ["setting1", "setting2", "setting3"]
ENGINE_SENSORS = [f"s{i}" for i in range(1, 22)]

SCHEMAS: dict[str, T.StructType] = {
    "telemetry": _schema(
        ("reading_time", TS), ("machine_id", L), ("volt", D), ("rotate", D),
        ("pressure", D), ("vibration", D), ("received_at", TS),
    ),
    "error_log": _schema(("error_time", TS), ("machine_id", L), ("error_id", S)),
    "maint_log": _schema(("maint_time", TS), ("machine_id", L), ("comp", S)),
    "failure_log": _schema(("failure_time", TS), ("machine_id", L), ("failure", S)),
    "machines": _schema(("machine_id", L), ("model", S), ("age", L)),
    "engine_cycles": _schema(
        ("unit_id", L), ("cycle", L),
        *[(c, D) for c in ENGINE_SETTINGS + ENGINE_SENSORS],
        ("run_set", S),
    ),
    "engine_truth": _schema(("unit_id", L), ("more", L)),
    "drill_runs": _schema(
        ("run_id", L), ("rig_id", L), ("started_at", TS), ("ended_at", TS),
        ("avg_pressure", D), ("avg_motor", D), ("avg_spindle", D), ("duration", D),
        ("has_anomaly", I),
    ),
    "subscribers": _schema(
        ("account_id", L), ("state", S), ("account_length", I), ("area_code", I),
        ("phone", S), ("intl_plan", S), ("vmail_plan", S), ("vmail_message", I),
        ("day_mins", D), ("day_calls", I), ("day_charge", D),
        ("eve_mins", D), ("eve_calls", I), ("eve_charge", D),
        ("night_mins", D), ("night_calls", I), ("night_charge", D),
        ("intl_mins", D), ("intl_calls", I), ("intl_charge", D),
        ("custserv_calls", I), ("churn", S),
    ),
    "home_usage": _schema(
        ("session_id", L), ("customer_id", L), ("device_id", L), ("device_type", S),
        ("interaction", S), ("started_at", TS), ("seconds", D),
    ),
    "device_messages": _schema(
        ("msg_id", L), ("device_id", L), ("topic", S), ("received_at", TS), ("payload", S),
    ),
    "air_quality": _schema(
        ("station_id", L), ("row_no", L), ("year", I), ("month", I), ("day", I), ("hour", I),
        ("pm25", D), ("dewp", D), ("temp", D), ("pres", D), ("cbwd", S), ("iws", D),
        ("snow_hours", D), ("rain_hours", D),
    ),
    "embeddings": _schema(
        ("vec_id", L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", I),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one fleet table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NaN by SQL NULL in the given double columns (NaN poisons avg and max)."""
    return df.withColumns(
        {c: F.when(F.isnan(F.col(c)), F.lit(None).cast(D)).otherwise(F.col(c)) for c in cols}
    )
