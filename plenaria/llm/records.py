"""Token ids in length-delimited binary records, with an offset index.

A record is

    length of the payload     8 bytes, unsigned
    masked CRC-32 of these    4 bytes
    payload
    masked CRC-32 of it       4 bytes

with all numbers little-endian.  The mask (a rotation by 15 bits plus a
constant) keeps a checksum over data that holds checksums useful.  The payload
is one byte that tells whether an id follows, the id (8 bytes, signed), one
byte for the width of a token id (2 or 4), and the token ids.

Each task writes one file under a name of its own and returns its index rows.
The index, a table beside the files, is what commits a file: if a task runs twice,
the index names the file of the attempt that counted, and readers never see the other.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from plenaria.llm.suffix_bpe import SuffixBpe
from plenaria.llm.words import WordTable, text_groups, words_are_separate

_HEAD = struct.Struct("<QI")
_TAIL = struct.Struct("<I")
_IDENTITY = struct.Struct("<?qB")

INDEX_SCHEMA = "part long, row long, file string, position long, size long, n_tokens long, before long"


def masked_crc(data: bytes) -> int:
    value = crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def pack_record(key: int | None, ids: np.ndarray) -> bytes:
    """One framed record.  Ids below 65536 throughout take two bytes each."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    payload = _IDENTITY.pack(key is not None, key or 0, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join([length, _TAIL.pack(masked_crc(length)), payload, _TAIL.pack(masked_crc(payload))])


def unpack_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Key and token ids (little-endian, 4 bytes) of a framed record; raises if a
    checksum is wrong."""
    size, check = _HEAD.unpack_from(record)
    payload = record[_HEAD.size : _HEAD.size + size]
    if check != masked_crc(record[:8]) or len(record) != _HEAD.size + size + _TAIL.size:
        raise ValueError("a record's length is damaged")
    if _TAIL.unpack_from(record, _HEAD.size + size)[0] != masked_crc(payload):
        raise ValueError("a record's payload is damaged")
    has_key, key, width = _IDENTITY.unpack_from(payload)
    return key if has_key else None, np.frombuffer(payload, f"<u{width}", offset=_IDENTITY.size).astype("<u4")


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    uri = uri.replace("s3a://", "s3://", 1)  # Hadoop's name for the same store
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> Callable[[list[str]], Iterable[bytes]]:
    """Encodes texts with the tokenizers library, without special tokens of
    its own, to ids of 4 bytes.  Where words are separate, each distinct word
    goes through the library once."""
    if words_are_separate(tokenizer_json):
        return WordTable(SuffixBpe(tokenizer_json).encode, b"".join).encode
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: (_packed(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))


def write_records(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode each row's text, append ``end_id``, and write the rows in
    ascending order of ``id_col`` as record files under ``folder``, which all
    executors must reach.

    Returns the index, one row per record: ``part`` (the file's place in the
    order), ``row`` (the record's place in the file), ``file``, ``position``
    and ``size`` in bytes, ``n_tokens``, and ``before``, the number of tokens
    before it in the file.  It is evaluated lazily and must
    be stored before it is used, since running it writes files.

    A null or empty text is a record that holds only ``end_id``.  Null ids come
    first.  Rows of one id come in the order of their texts."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(shared.value), _packed([end_id])
        part = TaskContext.get().partitionId()
        store, root = _filesystem(folder)
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.rec"
        out, position, row, before = None, 0, 0, 0
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path)
            for start, texts in text_groups(batch.column(1)):
                keys = batch.column(0).slice(start, len(texts)).to_pylist()
                records, counts = [], []
                for key, packed in zip(keys, encode(texts)):
                    ids = np.frombuffer(packed + end, np.uint32)
                    counts.append(len(ids))
                    records.append(pack_record(key, ids))
                sizes = np.fromiter(map(len, records), np.int64, len(records))
                tokens = np.array(counts)
                out.write(b"".join(records))
                n = len(records)
                columns = {
                    "part": np.full(n, part),
                    "row": np.arange(row, row + n),
                    "file": pa.array([path] * n, pa.string()),
                    "position": position + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "n_tokens": tokens,
                    "before": before + np.cumsum(tokens) - tokens,
                }
                yield pa.RecordBatch.from_pydict(columns)
                position += int(sizes.sum())
                row += n
                before += int(tokens.sum())
        if out is not None:
            out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # As many files as the input has splits, so that they do not grow with it.
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    ordered = rows.repartitionByRange(parts, F.col("id").asc_nulls_first()).sortWithinPartitions(
        F.col("id").asc_nulls_first(), "text"
    )
    return ordered.mapInArrow(run, INDEX_SCHEMA)


def store_index(index: DataFrame, folder: str) -> DataFrame:
    """Write the records and, beside them, their index; ``stored_index`` finds it
    again in any later session."""
    index.write.parquet(f"{folder}/index")
    return stored_index(index.sparkSession, folder)


def stored_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def token_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``, the number of tokens in all records before."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row per file.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = files.select("part", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("earlier"))
    return index.join(earlier, "part").withColumn("start", F.col("before") + F.col("earlier")).drop("earlier")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with the ``id`` and the token ``ids`` of each record, read from
    the files and checked: 4 bytes per token, little-endian.  The rows may come
    in any order; a shuffled or filtered index reads just that."""
    names = index.columns
    at = [names.index(c) for c in ("file", "position", "size")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _filesystem(folder)
        path, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                keys, values = [], []
                for file, position, size in zip(*(some.column(i).to_pylist() for i in at)):
                    if file != path:
                        path, source = file, store.open_input_file(file)
                    key, ids = unpack_record(source.read_at(size, position))
                    keys.append(key)
                    values.append(ids.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(keys, pa.int64()), pa.array(values, pa.binary())], [*names, "id", "ids"]
                )

    schema = T.StructType(index.schema.fields + [T.StructField("id", T.LongType()), T.StructField("ids", T.BinaryType())])
    return index.mapInArrow(run, schema)
