"""Archives written and read back, whole and damaged on purpose. All pages are made up."""

import base64
import gzip
import hashlib
import os
import random

from fraudscope.llm import web_archives as warc


def record(payload, number=0):
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


def read(data, size):
    rows = list(warc.records(iter([data[k:k + size] for k in range(0, len(data), size)])))
    assert sum(r[1] for r in rows) == len(data) and [r[0] for r in rows] == sorted(r[0] for r in rows)
    return [r[-1] for r in rows if r[2] is None], [r[:3] for r in rows if r[2] is not None]


def test_sound_archives_in_slices_of_any_size():
    payloads = [b"", b"\r\n\r\nWARC/1.0\r\n", "é".encode() * 50, b"\x1f\x8b\x08", bytes(range(256))]
    plain = [record(p, n) for n, p in enumerate(payloads)]
    for data in (b"".join(plain), b"".join(map(gzip.compress, plain)), plain[0] + gzip.compress(plain[1]) + b"".join(plain[2:])):
        for size in (1, 7, 100, 10_000):
            found, gaps = read(data, size)
            assert not gaps and found == (payloads if len(found) == 5 else None)
    assert read(b"", 5) == ([], [])


def test_records_after_damage_are_recovered():
    payloads = [f"page {n} ".encode() * 20 for n in range(6)]
    plain, packed = [record(p) for p in payloads], [gzip.compress(record(p)) for p in payloads]
    flipped = lambda r, at: r[:at] + bytes([r[at] ^ 0xFF]) + r[at + 1:]
    for parts in (plain, packed):
        for hurt in (flipped(parts[2], len(parts[2]) // 2), flipped(parts[2], 0), parts[2][:-30], b"junk" * 9, parts[2][9:]):
            for size in (13, 10_000):
                found, gaps = read(b"".join([*parts[:2], hurt, *parts[3:]]), size)
                assert found == payloads[:2] + payloads[3:]
                assert [(g[0], g[1]) for g in gaps] == [(len(parts[0]) + len(parts[1]), len(hurt))]
        found, gaps = read(b"".join(parts)[:-5], 50)
        assert found == payloads[:5] and len(gaps) == 1
    draw = random.Random(1)
    noise = draw.randbytes(5000)
    assert read(noise, 100)[1][0][:2] == (0, 5000)


def test_pages_come_back(spark, scratch):
    pages = [(1, "http://a.example/x y\r\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 5000), (9, "u", "same")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in warc.archived(spark, df, f"{scratch}/archives").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 9, 2: 9, 3: 4, 4: None, 5: None, 9: None}
    for number, _, html in pages:
        data = (html or "").encode()
        assert got[number].payload_bytes == len(data)
        assert got[number].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    empty = warc.archived(spark, df.limit(0), f"{scratch}/none")
    assert empty.count() == 0


def test_damaged_files_are_reported(spark, scratch):
    os.mkdir(f"{scratch}/found")
    for name, data in (("a.warc", record(b"one") + b"torn" + record(b"two")), ("b.warc.gz", gzip.compress(record(b"three"))), ("c.warc", b"")):
        with open(f"{scratch}/found/{name}", "wb") as file:
            file.write(data)
    rows = warc.read_archives(spark, f"{scratch}/found").collect()
    assert sorted(bytes(r.payload) for r in rows if r.payload is not None) == [b"one", b"three", b"two"]
    assert [(os.path.basename(r.archive), r.length, r.fault) for r in rows if r.fault] == [("a.warc", 4, "no version line")]
