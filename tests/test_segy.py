"""SEG-Y decoding against a brute-force reader, on files generated here (no real seismic data)."""

import os
import struct

import numpy as np
import pytest

from tidepool.sources import segy

FORMATS = {1: 4, 2: 4, 3: 2, 5: 4, 8: 1}


def ibm_bytes(value: float) -> bytes:
    """Encode a float as an IBM single (sign, base-16 exponent, 24-bit mantissa)."""
    if value == 0:
        return b"\x00\x00\x00\x00"
    sign = 0x80 if value < 0 else 0
    v = abs(value)
    e = 64
    while v >= 1:
        v /= 16
        e += 1
    while v < 1 / 16:
        v *= 16
        e -= 1
    m = int(round(v * (1 << 24)))
    if m == 1 << 24:
        m >>= 4
        e += 1
    return struct.pack(">I", (sign << 24) | (e << 24) | m)


def sample_bytes(fmt, values):
    if fmt == 1:
        return b"".join(ibm_bytes(v) for v in values)
    code = {2: ">i", 3: ">h", 5: ">f", 8: ">b"}[fmt]
    return b"".join(struct.pack(code, int(v) if fmt != 5 else v) for v in values)


def make_file(fmt, traces, spt, per_gather=12, text="C 1 MADE UP FOR A TEST", truncate=0):
    text_header = text.ljust(3200).encode("cp037")
    binary = bytearray(400)
    struct.pack_into(">iii", binary, 0, 7, 3, 1)
    struct.pack_into(">hhhhhhh", binary, 12, per_gather, 0, 2000, 2000, spt, spt, fmt)
    body = b""
    for t in range(traces):
        th = bytearray(240)
        for name, off in segy.TRACE_INT32_FIELDS:
            struct.pack_into(">i", th, off, t * 10 + off - 50)
        struct.pack_into(">h", th, 116, 2000 - t)
        vals = [((t + 1) * (i - spt / 2)) * (0.5 if fmt in (1, 5) else 1) for i in range(spt)]
        if fmt == 8:
            vals = [max(-128, min(127, v)) for v in vals]
        body += bytes(th) + sample_bytes(fmt, vals)
    data = text_header + bytes(binary) + body
    return data[: len(data) - truncate] if truncate else data


def brute_force(data):
    fmt = struct.unpack_from(">h", data, 3224)[0]
    spt = struct.unpack_from(">h", data, 3220)[0]
    width = FORMATS[fmt]
    size = 240 + spt * width
    out = []
    for t in range((len(data) - 3600) // size):
        base = 3600 + t * size
        head = {name: struct.unpack_from(">i", data, base + off)[0] for name, off in segy.TRACE_INT32_FIELDS}
        head["sI"] = struct.unpack_from(">h", data, base + 116)[0]
        raw = data[base + 240: base + size]
        if fmt == 1:
            vals = []
            for i in range(spt):
                w = struct.unpack_from(">I", raw, 4 * i)[0]
                s = -1.0 if w >> 31 else 1.0
                vals.append(s * (w & 0xFFFFFF) * 16.0 ** (((w >> 24) & 0x7F) - 70))
        else:
            code = {2: ">i", 3: ">h", 5: ">f", 8: ">b"}[fmt]
            vals = [float(v) for v in struct.unpack(f">{spt}{code[1]}", raw)]
        out.append((t, head, vals))
    return out


@pytest.fixture(scope="module")
def files(spark):
    specs = {"a.sgy": make_file(1, 5, 7), "b.sgy": make_file(2, 3, 4), "c.sgy": make_file(3, 4, 5),
             "d.sgy": make_file(5, 6, 3, per_gather=0), "e.sgy": make_file(8, 3, 9),
             "trunc.sgy": make_file(5, 3, 4, truncate=5), "fmt4.sgy": make_file(5, 2, 4)[:3224] + struct.pack(">h", 4)
             + make_file(5, 2, 4)[3226:], "empty.sgy": b""}
    rows = [(f"file:/made/up/{k}", len(v), bytearray(v)) for k, v in specs.items()]
    df = spark.createDataFrame(rows, "path string, length long, content binary")
    return specs, df


def test_ibm_example_value():
    assert segy.ibm_to_double(np.array([0xC276A000], dtype=np.uint32))[0] == -118.625


def test_catalog_counts_and_rejects(spark, files):
    specs, df = files
    cat = {r.path.split("/")[-1]: r for r in segy.segy_catalog(df).collect()}
    assert cat["a.sgy"].format_code == 1 and cat["a.sgy"].samples_per_trace == 7 and cat["a.sgy"].job_id == 7
    assert cat["a.sgy"].text_header.startswith("C 1 MADE UP") and len(cat["a.sgy"].text_header) == 3200
    assert cat["empty.sgy"].format_code is None and cat["empty.sgy"].text_header is None
    counts = {r.path.split("/")[-1]: r for r in segy.segy_counts(segy.segy_catalog(df)).collect()}
    assert counts["a.sgy"].traces == 5 and counts["a.sgy"].gathers == 0
    assert counts["d.sgy"].gathers is None and counts["trunc.sgy"].traces == 2
    rejects = {r.path.split("/")[-1] for r in segy.segy_rejects(segy.segy_catalog(df)).collect()}
    assert rejects == {"trunc.sgy", "fmt4.sgy", "empty.sgy"}


def test_traces_match_brute_force(spark, files):
    specs, df = files
    got = {(r.path.split("/")[-1], r.trace_index): r for r in segy.segy_traces(df).collect()}
    n = 0
    for name, data in specs.items():
        if name in ("trunc.sgy", "fmt4.sgy", "empty.sgy"):
            continue
        for t, head, vals in brute_force(data):
            r = got[(name, t)]
            assert {k: r[k] for k in head} == head
            assert r.traceData == vals
            n += 1
    assert len(got) == n


@pytest.mark.parametrize("split_bytes", [300, 1_000, 1_000_000])
def test_data_source_round_trip(spark, files, tmp_path, split_bytes):
    specs, df = files
    folder = tmp_path / f"files{split_bytes}"
    folder.mkdir()
    for name, data in specs.items():
        (folder / name).write_bytes(data)
    spark.dataSource.register(segy.SegyDataSource)
    read = spark.read.format("segy").option("splitBytes", split_bytes).load(str(folder))
    a = sorted((os.path.basename(r.path), r.trace_index, tuple(r.traceData)) for r in read.collect())
    b = sorted((r.path.split("/")[-1], r.trace_index, tuple(r.traceData)) for r in segy.segy_traces(df).collect())
    assert a == b


def test_parquet_conversion(spark, files, tmp_path):
    specs, df = files
    out = str(tmp_path / "parquet")
    segy.segy_to_parquet(df, out)
    back = spark.read.parquet(out)
    assert back.columns == list(segy.HEADER_FIELD_ORDER) + ["traceData"]
    assert back.count() == 5 + 3 + 4 + 6 + 3
    assert any(f.endswith(".snappy.parquet") for f in os.listdir(out))


def test_ranges_of_stored_files_give_all_trace_headers(spark, sf001):
    from tidepool.plans import seismic
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(seismic.segy_range_read(spark, sf001)) == rows(seismic.segy_trace_headers(spark, sf001)) != []
