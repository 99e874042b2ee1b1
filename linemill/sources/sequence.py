"""Hadoop SequenceFile scans and sinks.

SequenceFiles have no DataFrame data source, so these two functions are the
only place where rows cross into Python RDDs: the scan reads each file's
header for its key and value classes on the driver (metadata only), then the
records are decoded by Hadoop's record reader in every task. Integer and text
classes are supported; anything else is rejected before any data is read.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

WRITABLE_TYPES = {
    "org.apache.hadoop.io.IntWritable": IntegerType(),
    "org.apache.hadoop.io.LongWritable": LongType(),
    "org.apache.hadoop.io.Text": StringType(),
}
WRITABLE_CLASS_FOR_TYPE = {
    "int": "org.apache.hadoop.io.IntWritable",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "string": "org.apache.hadoop.io.Text",
}
BINARY_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"

# Functions of this module run inside Python workers; pickling them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _hadoop(spark: SparkSession):
    sc = spark.sparkContext
    return sc._jvm, sc._jsc.hadoopConfiguration()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under a file or folder, skipping names starting with '_' or '.'."""
    jvm, conf = _hadoop(spark)
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    found: list[str] = []
    pending = [root]
    while pending:
        current = pending.pop()
        for status in fs.listStatus(current):
            name = status.getPath().getName()
            if name.startswith("_") or name.startswith("."):
                continue
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                found.append(status.getPath().toString())
    return sorted(found)


def hidden_files(spark: SparkSession, folders: list[str]) -> list[str]:
    """Files directly inside the given folders, or among them, whose names start with '_' or '.', which Spark's scans skip."""
    jvm, conf = _hadoop(spark)
    found: list[str] = []
    for folder in folders:
        root = jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(conf)
        if root.getName()[:1] in ("_", ".") and fs.exists(root) and fs.getFileStatus(root).isFile():
            found.append(folder)
            continue
        pattern = jvm.org.apache.hadoop.fs.Path(root, "[_.]*")
        found += [status.getPath().toString() for status in fs.globStatus(pattern) or [] if status.isFile()]
    return sorted(found)


def sequence_file_types(spark: SparkSession, file_path: str) -> tuple[str, str]:
    """Key and value class names from one SequenceFile header."""
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(file_path)
    reader = jvm.org.apache.hadoop.io.SequenceFile.Reader(p.getFileSystem(conf), p, conf)
    try:
        return str(reader.getKeyClassName()), str(reader.getValueClassName())
    finally:
        reader.close()


def sequence_schema(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> StructType | None:
    """Schema shared by every file's header, or None for a folder without data files."""
    classes = {sequence_file_types(spark, f) for f in data_files(spark, path)}
    if not classes:
        return None
    if len(classes) > 1:
        raise ValueError(f"files under {path} disagree on key/value classes: {sorted(classes)}")
    key_class, value_class = classes.pop()
    for cls in (key_class, value_class):
        if cls not in WRITABLE_TYPES:
            raise ValueError(f"unsupported SequenceFile class {cls}; expected one of {sorted(WRITABLE_TYPES)}")
    return StructType([StructField(key, WRITABLE_TYPES[key_class], False), StructField(value, WRITABLE_TYPES[value_class], False)])


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value",
                       empty_schema: StructType | None = None) -> DataFrame:
    """``(key, value)`` rows of the SequenceFiles under ``path``.

    Column types come from the file headers (IntWritable to INT, LongWritable
    to BIGINT, Text to STRING). A folder holding no data files gives an empty
    DataFrame with ``empty_schema``.
    """
    schema = sequence_schema(spark, path, key, value)
    if schema is None:
        if empty_schema is None:
            raise ValueError(f"no SequenceFile under {path} to take key and value types from")
        return spark.createDataFrame([], empty_schema)
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd, schema, verifySchema=False)


def _vlong(value: int) -> bytes:
    """Hadoop's variable-length integer encoding (``WritableUtils.writeVLong``)."""
    if -112 <= value <= 127:
        return bytes([value & 0xFF])
    size = -112
    if value < 0:
        value ^= -1
        size = -120
    tmp = value
    while tmp != 0:
        tmp >>= 8
        size -= 1
    count = -(size + 120) if size < -120 else -(size + 112)
    return bytes([size & 0xFF]) + value.to_bytes(count, "big")


def _encoder(type_name: str):
    """Serializer of one value into the bytes of its Writable."""
    if type_name == "int":
        return lambda v: v.to_bytes(4, "big", signed=True)
    if type_name == "bigint":
        return lambda v: v.to_bytes(8, "big", signed=True)
    if type_name == "string":
        def text(v: str) -> bytes:
            data = v.encode("utf-8")
            return _vlong(len(data)) + data
        return text
    raise ValueError(f"SequenceFile output takes int, bigint or string columns, not {type_name}")


def _encode_rows(key_type: str, value_type: str):
    encode_key, encode_value = _encoder(key_type), _encoder(value_type)

    def encode(rows):
        for k, v in rows:
            if k is None or v is None:
                raise ValueError("SequenceFile records cannot hold NULL keys or values")
            yield bytearray(encode_key(k)), bytearray(encode_value(v))

    return encode


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value", mode: str = "error") -> None:
    """Write ``(key, value)`` as an uncompressed SequenceFile folder.

    INT, BIGINT and STRING columns become IntWritable, LongWritable and Text.
    Each task serializes its rows to the Writables' bytes and Hadoop's binary
    SequenceFile writer appends them, with the classes recorded in the header.
    An empty DataFrame still writes a readable file holding only the header.
    Modes are 'error' (fail when the path exists) and 'ignore'.
    """
    spark = df.sparkSession
    if mode not in ("error", "errorifexists", "ignore"):
        raise ValueError("SequenceFile output supports mode 'error' or 'ignore'")
    if path_exists(spark, path):
        if mode == "ignore":
            return
        raise FileExistsError(f"output path {path} already exists")
    types = dict(df.select(key, value).dtypes)
    key_class, value_class = WRITABLE_CLASS_FOR_TYPE.get(types[key]), WRITABLE_CLASS_FOR_TYPE.get(types[value])
    if key_class is None or value_class is None:
        raise ValueError(f"SequenceFile output takes int, bigint or string columns, not {types}")
    rdd = df.select(key, value).rdd.map(tuple).mapPartitions(_encode_rows(types[key], types[value]))
    if rdd.getNumPartitions() == 0:
        rdd = spark.sparkContext.parallelize([], 1)
    rdd.saveAsNewAPIHadoopFile(
        path,
        BINARY_OUTPUT_FORMAT,
        keyClass="org.apache.hadoop.io.BytesWritable",
        valueClass="org.apache.hadoop.io.BytesWritable",
        conf={
            "mapreduce.output.fileoutputformat.compress": "false",
            "mapreduce.output.seqbinaryoutputformat.key.class": key_class,
            "mapreduce.output.seqbinaryoutputformat.value.class": value_class,
        },
    )
