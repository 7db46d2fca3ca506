"""Length-prefixed, checksummed example records (the TFRecord framing of
``tf.train.Example`` messages), without TensorFlow.

Framing of one record: 8-byte little-endian payload length, its masked
CRC-32C, the payload, the payload's masked CRC-32C.  A mask rotates the CRC
right by 15 bits and adds ``0xa282ead8``.  The payload is an ``Example``
protocol buffer: a map from feature name to an int64 list, float list or
bytes list.

Spark integration is a Python data source named ``examples``: writing runs
one task per partition and each task writes its own file; reading makes one
input partition per file and decodes rows to the declared schema, verifying
both checksums of every record.  Files do not split, so write many.
"""

from __future__ import annotations

import datetime as _dt
import os
import struct
import uuid
from functools import lru_cache
from itertools import batched

import numpy as np
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

# --- CRC-32C (Castagnoli), table driven ---------------------------------------

_POLY = 0x82F63B78


def _make_table():
    table = []
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ _POLY if c & 1 else c >> 1
        table.append(c)
    return table


_TABLE = _make_table()
_STEPS = np.array(_TABLE, np.uint32)
#: Records whose checksums are worked out together.
TOGETHER = 1024


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    tbl = _TABLE
    for b in data:
        crc = tbl[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def crc32c_all(payloads: list) -> list:
    """CRC-32C of many byte strings at once, one byte of each per step.

    They are aligned at their ends: zeros before the first byte leave a register of zero as it is, and
    starting from all ones is the same as inverting the first four bytes.
    """
    sizes = np.array([len(p) for p in payloads])
    if sizes.min() < 4:
        return [crc32c(p) for p in payloads]
    width = int(sizes.max())
    data = np.frombuffer(bytearray().join(p.rjust(width, b"\0") for p in payloads), np.uint8).reshape(-1, width)
    data[np.arange(len(sizes))[:, None], (width - sizes)[:, None] + np.arange(4)] ^= 0xFF
    crc = np.zeros(len(sizes), np.uint32)
    for column in np.ascontiguousarray(data.T):
        crc = _STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return (crc ^ 0xFFFFFFFF).tolist()


@lru_cache(maxsize=4096)
def masked_crc(data: bytes) -> int:
    return masked(crc32c(data))


def masked(c: int) -> int:
    return ((((c >> 15) | (c << 17)) & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes, crc: int | None = None) -> bytes:
    head = struct.pack("<Q", len(payload))
    return head + struct.pack("<I", masked_crc(head)) + payload + struct.pack("<I", masked(crc32c(payload) if crc is None else crc))


class CorruptRecordError(IOError):
    pass


def iter_frames(buf: bytes, name: str = "<memory>"):
    """Yield payloads, verifying both checksums; raise naming the file on a mismatch."""
    for some in batched(_split(buf, name), TOGETHER):
        for (pos, payload, expected), crc in zip(some, crc32c_all([payload for _, payload, _ in some])):
            if expected != masked(crc):
                raise CorruptRecordError(f"bad data checksum in {name} at byte {pos}")
            yield payload


def _split(buf: bytes, name: str):
    """Position, payload and stored checksum of each record."""
    pos, n = 0, len(buf)
    while pos < n:
        if pos + 12 > n:
            raise CorruptRecordError(f"truncated record header in {name} at byte {pos}")
        head = buf[pos:pos + 8]
        (length,) = struct.unpack("<Q", head)
        (hcrc,) = struct.unpack("<I", buf[pos + 8:pos + 12])
        if hcrc != masked_crc(head):
            raise CorruptRecordError(f"bad length checksum in {name} at byte {pos}")
        start, end = pos + 12, pos + 12 + length
        if end + 4 > n:
            raise CorruptRecordError(f"truncated record in {name} at byte {pos}")
        yield pos, buf[start:end], struct.unpack("<I", buf[end:end + 4])[0]
        pos = end + 4


# --- protocol buffer encoding of Example ------------------------------------------

def _varint(v: int) -> bytes:
    v &= 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _read_varint(buf: bytes, pos: int):
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _ld(field: int, payload: bytes) -> bytes:
    return _varint((field << 3) | 2) + _varint(len(payload)) + payload


def encode_feature(kind: str, values) -> bytes:
    if kind == "int64":
        packed = b"".join(_varint(int(v)) for v in values)
        inner = _ld(1, packed)
        return _ld(3, inner)
    if kind == "float":
        packed = struct.pack(f"<{len(values)}f", *[float(v) for v in values])
        return _ld(2, _ld(1, packed))
    if kind == "bytes":
        inner = b"".join(_ld(1, v) for v in values)
        return _ld(1, inner)
    raise ValueError(kind)


def encode_example(features: dict) -> bytes:
    """``features`` maps a name to ``(kind, values)`` with kind int64, float or bytes."""
    entries = b""
    for name, (kind, values) in features.items():
        entry = _ld(1, name.encode("utf-8")) + _ld(2, encode_feature(kind, values))
        entries += _ld(1, entry)
    return _ld(1, entries)


def _fields(buf: bytes):
    pos, n = 0, len(buf)
    while pos < n:
        key, pos = _read_varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 2:
            ln, pos = _read_varint(buf, pos)
            yield field, wire, buf[pos:pos + ln]
            pos += ln
        elif wire == 0:
            v, pos = _read_varint(buf, pos)
            yield field, wire, v
        elif wire == 5:
            yield field, wire, buf[pos:pos + 4]
            pos += 4
        elif wire == 1:
            yield field, wire, buf[pos:pos + 8]
            pos += 8
        else:
            raise CorruptRecordError(f"unsupported wire type {wire}")


def decode_feature(buf: bytes):
    for field, _w, inner in _fields(buf):
        if field == 1:
            return "bytes", [v for f, _, v in _fields(inner) if f == 1]
        if field == 2:
            vals = []
            for f, w, v in _fields(inner):
                if f == 1 and w == 2:
                    vals += list(struct.unpack(f"<{len(v) // 4}f", v))
                elif f == 1 and w == 5:
                    vals.append(struct.unpack("<f", v)[0])
            return "float", vals
        if field == 3:
            vals = []
            for f, w, v in _fields(inner):
                if f == 1 and w == 2:
                    p = 0
                    while p < len(v):
                        x, p = _read_varint(v, p)
                        vals.append(x - (1 << 64) if x >= 1 << 63 else x)
                elif f == 1 and w == 0:
                    vals.append(v - (1 << 64) if v >= 1 << 63 else v)
            return "int64", vals
    return None, []


def decode_example(buf: bytes) -> dict:
    out = {}
    for field, _w, feats in _fields(buf):
        if field != 1:
            continue
        for f, _, entry in _fields(feats):
            if f != 1:
                continue
            name, value = None, None
            for ef, _, ev in _fields(entry):
                if ef == 1:
                    name = ev.decode("utf-8")
                elif ef == 2:
                    value = decode_feature(ev)
            if name is not None:
                out[name] = value
    return out


# --- row <-> example by Spark type ---------------------------------------------------

_EPOCH = _dt.datetime(1970, 1, 1)


def _to_micros(v: _dt.datetime) -> int:
    d = v - _EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def row_to_features(row: dict, schema: T.StructType) -> dict:
    feats = {}
    for f in schema.fields:
        v = row.get(f.name)
        if v is None:
            continue
        t = f.dataType
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            feats[f.name] = ("int64", [v])
        elif isinstance(t, T.BooleanType):
            feats[f.name] = ("int64", [1 if v else 0])
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            feats[f.name] = ("int64", [_to_micros(v)])
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            feats[f.name] = ("float", [v])
        elif isinstance(t, T.StringType):
            feats[f.name] = ("bytes", [v.encode("utf-8")])
        elif isinstance(t, T.BinaryType):
            feats[f.name] = ("bytes", [bytes(v)])
        elif isinstance(t, T.ArrayType) and isinstance(t.elementType, (T.DoubleType, T.FloatType)):
            feats[f.name] = ("float", [float("nan") if x is None else x for x in v])
        elif isinstance(t, T.ArrayType) and isinstance(t.elementType, (T.LongType, T.IntegerType)):
            feats[f.name] = ("int64", list(v))
        else:
            raise TypeError(f"unsupported type for example records: {t}")
    return feats


def features_to_row(feats: dict, schema: T.StructType) -> tuple:
    out = []
    for f in schema.fields:
        kind_vals = feats.get(f.name)
        if not kind_vals or kind_vals[0] is None:
            out.append(None)
            continue
        _kind, vals = kind_vals
        t = f.dataType
        if isinstance(t, T.ArrayType):
            out.append(list(vals))
        elif not vals:
            out.append(None)
        elif isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            out.append(int(vals[0]))
        elif isinstance(t, T.BooleanType):
            out.append(bool(vals[0]))
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            out.append(_EPOCH + _dt.timedelta(microseconds=int(vals[0])))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            out.append(float(vals[0]))
        elif isinstance(t, T.StringType):
            out.append(vals[0].decode("utf-8"))
        elif isinstance(t, T.BinaryType):
            out.append(bytes(vals[0]))
        else:
            out.append(None)
    return tuple(out)


# --- Spark data source ------------------------------------------------------------

def _local(path: str) -> str:
    from fleetlens.session import local_path
    return local_path(path)


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class ExampleReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path, schema

    def partitions(self):
        root = _local(self.path)
        files = sorted(os.path.join(root, f) for f in os.listdir(root)
                       if f.endswith(".tfrecord"))
        return [_FilePartition(f) for f in files]

    def read(self, partition):
        with open(partition.path, "rb") as fh:
            buf = fh.read()
        for payload in iter_frames(buf, partition.path):
            yield features_to_row(decode_example(payload), self.schema)


class _Written(WriterCommitMessage):
    def __init__(self, temp: str, final: str, rows: int):
        self.temp, self.final, self.rows = temp, final, rows


class ExampleWriter(DataSourceWriter):
    """Each task writes an attempt-unique hidden file; the job commit renames the files of
    successful tasks to their final ``.tfrecord`` names and abort removes them, so a
    retried or speculative task never leaves a partial file that readers would see."""

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path, schema

    def write(self, iterator):
        from pyspark import TaskContext

        root = _local(self.path)
        os.makedirs(root, exist_ok=True)
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        name = f"part-{pid:05d}-{uuid.uuid4().hex}"
        temp = os.path.join(root, f".{name}.inprogress")
        n = 0
        with open(temp, "wb") as fh:
            for rows in batched(iterator, TOGETHER):
                payloads = [encode_example(row_to_features(row.asDict(), self.schema)) for row in rows]
                fh.writelines(map(frame, payloads, crc32c_all(payloads)))
                n += len(rows)
        return _Written(temp, os.path.join(root, f"{name}.tfrecord"), n)

    def commit(self, messages):
        for m in messages:
            if m is not None:
                os.replace(m.temp, m.final)

    def abort(self, messages):
        for m in messages:
            if m is not None and os.path.exists(m.temp):
                os.remove(m.temp)


class ExampleDataSource(DataSource):
    """``spark.read.format("examples").schema(s).load(path)`` and ``df.write.format("examples").save(path)``."""

    @classmethod
    def name(cls):
        return "examples"

    def schema(self):
        raise ValueError("example records need a declared schema: use .schema(...)")

    def reader(self, schema):
        return ExampleReader(self.options["path"], schema)

    def writer(self, schema, overwrite):
        return ExampleWriter(self.options["path"], schema)


def register(spark) -> None:
    """Register the ``examples`` format and ship the package to executors."""
    from fleetlens.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ExampleDataSource)


def write_examples(df, path: str) -> None:
    """Write one example per row, one feature per column; one file per partition."""
    register(df.sparkSession)
    df.write.format("examples").mode("append").save(path)


def read_examples(spark, path: str, schema: T.StructType):
    """Read example files back to typed columns, verifying every checksum."""
    register(spark)
    return spark.read.format("examples").schema(schema).load(path)


def write_tensor_examples(df, path: str, tensor: str, label: str | None = None, keys: list | None = None) -> None:
    """Tensor records: a nested double array packed as float64 bytes with its shape and label.

    ``tensor`` holds an array of equal-length double arrays (timesteps x
    features) or a flat array; nulls are written as NaN.
    """
    from pyspark.sql import functions as F

    from fleetlens.functions.packing import pack_float64

    col = F.col(tensor)
    nested = isinstance(df.schema[tensor].dataType.elementType, T.ArrayType)
    rows = col if nested else F.array(col)
    cols = [*(keys or []),
            F.size(rows).cast("long").alias("timestep"),
            F.size(F.element_at(rows, 1)).cast("long").alias("fshape"),
            pack_float64(rows).alias("feature_raw")]
    if label:
        cols.append(F.col(label).cast("long").alias("label"))
    write_examples(df.select(*cols), path)
