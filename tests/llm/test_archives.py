"""Archives read back after damage; all damage here is made up for the test."""

import random
import zlib

from ledgerflow.llm import warc


def archived(n):
    values = random.Random(1)
    return [warc.record({"WARC-Type": "response", "WARC-Record-ID": i}, values.randbytes(3000).hex().encode())
            for i in range(n)]


def ids(data):
    return [int(x.fields["WARC-Record-ID"]) for x in warc.read_archive(bytes(data)) if isinstance(x, warc.Record)]


def test_records_after_a_damaged_head_are_read():
    parts = archived(40)
    data = bytearray(b"".join(parts))
    data[:100_000] = bytes(100_000)
    lost = 100_000 // len(parts[20]) + 1
    assert ids(data) == list(range(lost, 40))
    assert next(warc.read_archive(bytes(data))) == (0, sum(map(len, parts[:lost])))


def test_records_before_the_fault_of_a_single_stream_are_read():
    data = bytearray(warc.gzip_member(b"".join(archived(40))))
    assert ids(data) == list(range(40))
    assert ids(data[:len(data) // 2])[:19] == list(range(19))
    data[len(data) // 2:len(data) // 2 + 2000] = bytes(2000)
    found = ids(data)
    assert found[:19] == list(range(19)) and len(found) == len(set(found))


def test_uncompressed_records_of_a_broken_member_are_read_once():
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    data = bytearray(packer.compress(b"".join(archived(9))) + packer.flush())
    data[len(data) // 2] ^= 0xFF
    assert ids(data) == [0, 1, 2, 3, 5, 6, 7, 8]
