"""Checksums of many example records at once."""

import pytest

from fleetlens.sources import records


def test_checksums_of_many_equal_those_of_each():
    payloads = [bytes((i * k) % 251 for i in range(4 + k % 60)) for k in range(300)]
    assert records.crc32c_all(payloads) == [records.crc32c(p) for p in payloads]
    assert records.crc32c_all([b"123456789"]) == [0xE3069283]
    assert records.crc32c_all([b"", b"abcdef"]) == [records.crc32c(b""), records.crc32c(b"abcdef")]


def test_one_bad_record_among_many_is_found():
    buf = bytearray(b"".join(records.frame(b"payload%d" % i) for i in range(2000)))
    buf[-6] ^= 1  # damaged on purpose
    with pytest.raises(records.CorruptRecordError, match="bad data checksum in some.tfrecord"):
        list(records.iter_frames(bytes(buf), "some.tfrecord"))
