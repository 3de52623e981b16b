"""SEG-Y seismic files: catalogue, trace counts, trace headers and decoded samples.

Layout (big-endian, offsets from 0): a 3,200-byte EBCDIC text header, a
400-byte binary header (int32 job id, line and reel numbers at 3200, 3204,
3208; int16 traces per gather, auxiliary traces, sample interval, original
interval, samples per trace, original samples and format code from 3212 to
3224), then traces of a 240-byte header plus ``samples_per_trace`` samples.

Two entry points share the NumPy decoders:

* the ``segy_*`` functions take a binary-file table (``path, length,
  content``, as ``spark.read.format("binaryFile")`` gives) and decode each
  file in ``mapInArrow``, passing Arrow batches of traces;
* :class:`SegyDataSource` reads SEG-Y files from shared storage with one Spark
  partition per byte range, so one large file is read by many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from tidepool.sources.landing import land

TEXT_HEADER_BYTES = 3200
FILE_HEADER_BYTES = 3600
TRACE_HEADER_BYTES = 240
# Bytes per sample of each format code: 1 IBM float, 2 int32, 3 int16, 4 fixed point (not decoded), 5 IEEE float, 8 int8.
SAMPLE_WIDTH = {1: 4, 2: 4, 3: 2, 4: 4, 5: 4, 8: 1}
DECODABLE = (1, 2, 3, 5, 8)
# Trace header fields: name and byte offset of the big-endian int32 values, then the int16 sample interval.
TRACE_INT32_FIELDS = (("traceID", 4), ("fieldRecordNumberID", 8), ("distSRG", 36), ("srcX", 72), ("srcY", 76),
                      ("ilineID", 188), ("xlineID", 192))
TRACE_INT16_FIELDS = (("sI", 116),)
HEADER_FIELD_ORDER = ("traceID", "fieldRecordNumberID", "distSRG", "srcX", "srcY", "sI", "ilineID", "xlineID")
# Binary file header fields: name, byte offset and width.
BINARY_HEADER_FIELDS = (
    ("job_id", 3200, 4), ("line_number", 3204, 4), ("reel_number", 3208, 4),
    ("data_traces_per_gather", 3212, 2), ("aux_traces_per_gather", 3214, 2), ("sample_interval", 3216, 2),
    ("original_sample_interval", 3218, 2), ("samples_per_trace", 3220, 2), ("original_samples_per_trace", 3222, 2),
    ("format_code", 3224, 2),
)

CATALOG_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("length", LongType()), StructField("text_header", StringType())]
    + [StructField(n, IntegerType()) for n, _, _ in BINARY_HEADER_FIELDS])
HEADER_SCHEMA = StructType([StructField("path", StringType()), StructField("trace_index", LongType())]
                           + [StructField(n, IntegerType()) for n in HEADER_FIELD_ORDER])
SAMPLES_SCHEMA = StructType([StructField("path", StringType()), StructField("trace_index", LongType()),
                             StructField("samples", ArrayType(DoubleType()))])
TRACE_SCHEMA = StructType([StructField("path", StringType()), StructField("trace_index", LongType())]
                          + [StructField(n, IntegerType()) for n in HEADER_FIELD_ORDER]
                          + [StructField("traceData", ArrayType(DoubleType()))])

TRACES_PER_BATCH = 4096


# --- decoders ---------------------------------------------------------------------------------

def decode_ebcdic(raw: bytes) -> str:
    """EBCDIC (code page 037) text."""
    return raw.decode("cp037")


def read_binary_header(head: bytes) -> dict | None:
    """Binary header fields of a file's first 3,600 bytes; None when the file is shorter."""
    if head is None or len(head) < FILE_HEADER_BYTES:
        return None
    out = {}
    for name, off, width in BINARY_HEADER_FIELDS:
        out[name] = int.from_bytes(head[off:off + width], "big", signed=True)
    return out


def trace_size(samples_per_trace: int, format_code: int) -> int | None:
    width = SAMPLE_WIDTH.get(format_code)
    if width is None:
        return None
    return TRACE_HEADER_BYTES + samples_per_trace * width


def rejection(length: int, header: dict | None) -> str | None:
    """Why a file cannot be converted, or None when it is valid."""
    if header is None or length < FILE_HEADER_BYTES:
        return "shorter than the 3600-byte file header"
    fmt = header["format_code"]
    if fmt not in DECODABLE:
        return f"unsupported sample format code {fmt}"
    if header["samples_per_trace"] <= 0:
        return "no samples per trace"
    size = trace_size(header["samples_per_trace"], fmt)
    if (length - FILE_HEADER_BYTES) % size != 0:
        return "truncated trace at the end of the file"
    return None


def ibm_to_double(words: np.ndarray) -> np.ndarray:
    """IBM System/360 single floats (as uint32) to float64, exactly: sign * mantissa * 16**(exponent - 70)."""
    w = words.astype(np.uint32)
    sign = np.where((w >> 31) == 1, -1.0, 1.0)
    exponent = ((w >> 24) & 0x7F).astype(np.int64)
    mantissa = (w & 0x00FFFFFF).astype(np.float64)
    return sign * np.ldexp(mantissa, 4 * (exponent - 70))


def decode_samples(raw: np.ndarray, format_code: int, count: int) -> np.ndarray:
    """Samples of ``raw`` (a C-contiguous uint8 array of n traces' sample bytes) as float64, shape (n, count)."""
    n = raw.shape[0]
    flat = np.ascontiguousarray(raw).reshape(-1)
    if format_code == 1:
        vals = ibm_to_double(flat.view(">u4"))
    elif format_code == 2:
        vals = flat.view(">i4").astype(np.float64)
    elif format_code == 3:
        vals = flat.view(">i2").astype(np.float64)
    elif format_code == 5:
        vals = flat.view(">f4").astype(np.float64)
    elif format_code == 8:
        vals = flat.view(np.int8).astype(np.float64)
    else:
        raise ValueError(f"unsupported sample format code {format_code}")
    return vals.reshape(n, count)


def _field(block: np.ndarray, offset: int, width: int) -> np.ndarray:
    cols = np.ascontiguousarray(block[:, offset:offset + width])
    return cols.view(">i4" if width == 4 else ">i2").reshape(-1).astype(np.int32)


# --- jobs over a binary-file table ------------------------------------------------------------

def segy_catalog(files: DataFrame) -> DataFrame:
    """One row per file: EBCDIC text header and binary header fields (nulls for files under 3,600 bytes).

    Only the first 3,600 bytes of each file leave the JVM.
    """
    heads = files.select("path", "length", F.substring(F.col("content"), 1, FILE_HEADER_BYTES).alias("head"))

    def fn(batches):
        for b in batches:
            paths = b.column("path").to_pylist()
            lengths = b.column("length").to_pylist()
            heads_ = b.column("head").to_pylist()
            rows = {f.name: [] for f in CATALOG_SCHEMA.fields}
            for p, ln, h in zip(paths, lengths, heads_):
                hdr = read_binary_header(h) if ln is not None and ln >= FILE_HEADER_BYTES else None
                rows["path"].append(p)
                rows["length"].append(ln)
                rows["text_header"].append(decode_ebcdic(h[:TEXT_HEADER_BYTES]) if hdr else None)
                for name, _, _ in BINARY_HEADER_FIELDS:
                    rows[name].append(hdr[name] if hdr else None)
            yield pa.RecordBatch.from_pydict(rows, schema=_arrow_schema(CATALOG_SCHEMA))

    return heads.mapInArrow(fn, CATALOG_SCHEMA)


def sample_width(format_code: Column) -> Column:
    return (F.when(format_code.isin(1, 2, 4, 5), 4).when(format_code == 3, 2).when(format_code == 8, 1)).cast("int")


def segy_counts(catalog: DataFrame) -> DataFrame:
    """Traces and gathers per file from its length and binary header, as column arithmetic."""
    width = sample_width(F.col("format_code"))
    divisor = F.lit(TRACE_HEADER_BYTES) + F.col("samples_per_trace") * width
    traces = F.when((F.col("length") >= FILE_HEADER_BYTES) & width.isNotNull() & (divisor > 0),
                    F.floor((F.col("length") - FILE_HEADER_BYTES) / divisor)).cast("long")
    per_gather = F.col("data_traces_per_gather") + F.col("aux_traces_per_gather")
    gathers = F.when(traces.isNotNull() & (per_gather != 0), F.floor(traces / per_gather)).cast("long")
    return catalog.select("path", width.alias("sample_width"), traces.alias("traces"), gathers.alias("gathers"))


def segy_rejects(catalog: DataFrame) -> DataFrame:
    """Files that cannot be converted, with a reason."""
    width = sample_width(F.col("format_code"))
    size = F.lit(TRACE_HEADER_BYTES) + F.col("samples_per_trace") * width
    reason = (F.when(F.col("format_code").isNull() | (F.col("length") < FILE_HEADER_BYTES), "shorter than the 3600-byte file header")
              .when(~F.col("format_code").isin(*DECODABLE), F.concat(F.lit("unsupported sample format code "), F.col("format_code").cast("string")))
              .when(F.col("samples_per_trace") <= 0, "no samples per trace")
              .when(((F.col("length") - FILE_HEADER_BYTES) % size) != 0, "truncated trace at the end of the file"))
    return catalog.select("path", "length", reason.alias("reason")).where(F.col("reason").isNotNull())


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _traces(files: DataFrame, schema: StructType, with_headers: bool, with_samples: bool,
            samples_name: str) -> DataFrame:
    arrow_schema = _arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def fn(batches):
        for b in batches:
            for p, ln, content in zip(b.column("path").to_pylist(), b.column("length").to_pylist(),
                                      b.column("content").to_pylist()):
                hdr = read_binary_header(content[:FILE_HEADER_BYTES] if content is not None else None)
                if content is None or rejection(len(content), hdr) is not None or ln != len(content):
                    continue
                n = (len(content) - FILE_HEADER_BYTES) // trace_size(hdr["samples_per_trace"], hdr["format_code"])
                body = memoryview(content)[FILE_HEADER_BYTES:]
                for cols in _range_batches(p, body, hdr, 0, n, with_headers, with_samples, samples_name):
                    yield pa.RecordBatch.from_arrays([cols[c] for c in names], schema=arrow_schema)

    return files.select("path", "length", "content").mapInArrow(fn, schema)


def segy_trace_headers(files: DataFrame) -> DataFrame:
    """One row per trace of every valid file: path, trace index and the eight header fields."""
    return _traces(files, HEADER_SCHEMA, True, False, "samples")


def segy_decode_samples(files: DataFrame) -> DataFrame:
    """One row per trace of every valid file: path, trace index and the samples as doubles."""
    return _traces(files, SAMPLES_SCHEMA, False, True, "samples")


def segy_traces(files: DataFrame) -> DataFrame:
    """Header fields and decoded samples of every trace, with path and trace index."""
    return _traces(files, TRACE_SCHEMA, True, True, "traceData")


def segy_to_parquet(files: DataFrame, target: str, row_group_bytes: int = 512 * 1024 * 1024) -> None:
    """Write every trace of every valid file as Snappy Parquet with the nine output columns (map-only)."""
    out = segy_traces(files).select(*HEADER_FIELD_ORDER, "traceData")
    (out.write.mode("errorifexists").option("compression", "snappy")
        .option("parquet.block.size", row_group_bytes).parquet(target))


# --- data source over files in storage ----------------------------------------------------------

def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else os.path.abspath(path))


class _Split(InputPartition):
    """Bytes of one file, cut without regard to traces."""

    def __init__(self, path: str, length: int, start: int, end: int):
        self.path = path
        self.length = length
        self.start = start
        self.end = end


class SegyReader(DataSourceReader):
    """Plans byte ranges from a listing; each task reads its file's header and the traces that begin in its range."""

    def __init__(self, folder: str, split_bytes: int, schema: StructType):
        self.folder = folder
        self.split_bytes = split_bytes
        self.schema = schema

    def partitions(self):
        system, path = _file_system(self.folder)
        found = system.get_file_info(path)
        if found.type == fs.FileType.Directory:
            found = system.get_file_info(fs.FileSelector(path))
        elif found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.folder)
        else:
            found = [found]
        files = sorted((f.path, f.size) for f in found if f.type == fs.FileType.File and not f.base_name.startswith((".", "_")))
        return [_Split(p, size, start, start + self.split_bytes) for p, size in files
                for start in range(FILE_HEADER_BYTES, size, self.split_bytes)] or [_Split("", 0, 0, 0)]

    def read(self, split: _Split):
        if not split.length:
            return
        system, _ = _file_system(self.folder)
        arrow_schema = _arrow_schema(self.schema)
        with system.open_input_file(split.path) as file:
            header = read_binary_header(file.read_at(FILE_HEADER_BYTES, 0))
            if rejection(split.length, header) is not None:
                return
            size = trace_size(header["samples_per_trace"], header["format_code"])
            first, end = (-(-(min(x, split.length) - FILE_HEADER_BYTES) // size) for x in (split.start, split.end))
            for at in range(first, end, TRACES_PER_BATCH):
                n = min(TRACES_PER_BATCH, end - at)
                raw = file.read_at(n * size, FILE_HEADER_BYTES + at * size)
                for cols in _range_batches(split.path, raw, header, at, n, with_samples="traceData" in self.schema.names):
                    yield pa.RecordBatch.from_arrays([cols[c] for c in self.schema.names], schema=arrow_schema)


def _range_batches(path: str, raw, header: dict, first: int, count: int, with_headers: bool = True,
                   with_samples: bool = True, samples_name: str = "traceData"):
    """Column dicts of Arrow arrays for the traces in ``raw``, a byte range that starts at trace ``first``."""
    fmt = header["format_code"]
    spt = header["samples_per_trace"]
    size = trace_size(spt, fmt)
    buf = np.frombuffer(raw, dtype=np.uint8)
    for start in range(0, count, TRACES_PER_BATCH):
        n = min(TRACES_PER_BATCH, count - start)
        block = buf[start * size:(start + n) * size].reshape(n, size)
        cols = {"path": pa.array([path] * n, pa.string()),
                "trace_index": pa.array(np.arange(first + start, first + start + n, dtype=np.int64))}
        if with_headers:
            for name, off in TRACE_INT32_FIELDS:
                cols[name] = pa.array(_field(block, off, 4))
            for name, off in TRACE_INT16_FIELDS:
                cols[name] = pa.array(_field(block, off, 2))
        if with_samples:
            vals = decode_samples(block[:, TRACE_HEADER_BYTES:], fmt, spt)
            offsets = pa.array(np.arange(0, (n + 1) * spt, spt, dtype=np.int32))
            cols[samples_name] = pa.ListArray.from_arrays(offsets, pa.array(vals.reshape(-1)))
        yield cols


class SegyDataSource(DataSource):
    """``spark.read.format("segy").option("splitBytes", n).load(folder)``: one row per trace.

    The folder may be in any storage that executors reach.  Each task reads
    one byte range of a file, ``splitBytes`` long, and gives the traces that
    begin in it; each file uses its own binary header.  Invalid files are
    skipped (see :func:`segy_rejects` for the reasons).  With the option
    ``samples`` set to ``false`` the samples are not decoded.
    """

    @classmethod
    def name(cls):
        return "segy"

    def schema(self):
        return HEADER_SCHEMA if str(self.options.get("samples", "true")).lower() == "false" else TRACE_SCHEMA

    def reader(self, schema):
        return SegyReader(self.options["path"], int(self.options.get("splitBytes", 128 << 20)), self.schema())


def store_files(files: DataFrame, folder: str) -> DataFrame:
    """Write the files of a binary-file table to ``folder`` from the tasks; returns (path, stored) once all are there.

    Names come from the files' paths, so a repeated task writes the same file
    again.  A file appears under its name only when it is complete.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        system.create_dir(base)
        for batch in batches:
            stored = []
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                stored.append(f"{base}/{sha256(path.encode()).hexdigest()[:16]}-{path.rsplit('/', 1)[-1]}")
                part = f"{base}/.{uuid4().hex}"
                with system.open_output_stream(part) as out:
                    out.write(content)
                system.move(part, stored[-1])
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(stored, pa.string())], names=["path", "stored"])
    return land(files.where("path is not null and content is not null").select("path", "content").mapInArrow(
        write, "path string, stored string"), "stored_files")
