"""Token sequences as length-delimited binary records, with an index for shuffled reads.

A file holds one record after another:

* 8 bytes: length of the payload; 4 bytes: masked checksum of those 8 bytes,
* the payload: document id (8 bytes), 1 if the id is null else 0 (1 byte), bytes
  of each token id, 2 or 4 (1 byte), then the token ids,
* 4 bytes: masked checksum of the payload.

Numbers are little-endian; the checksum is CRC-32, rotated and shifted so that a
checksum stored in a payload does not disturb it.  The index file beside it
holds the 8-byte offset of every record and the file's length, so a reader can
fetch records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.bpe import WordIds, letter_forms, read_vocabulary, split_at_spaces
from tillroll.llm.texts import read_table, store, worker_model
from tillroll.session import state_dir

END_ID = 1
#: Bytes of records that one row of the manifest covers, one record at least.
BLOCK_BYTES = 16 << 20

_HEAD = struct.Struct("<QI")
_PAYLOAD = struct.Struct("<qBB")
_CHECK = struct.Struct("<I")
_MANIFEST = "part int, block int, path string, first long, last long, records long, tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def pack_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One framed record; ids take two bytes each where all of them fit."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = _PAYLOAD.pack(doc_id or 0, doc_id is None, width) + ids.astype(f"<u{width}").tobytes()
    head = struct.pack("<Q", len(payload))
    return head + _CHECK.pack(masked_checksum(head)) + payload + _CHECK.pack(masked_checksum(payload))


def read_record(file) -> tuple[int | None, np.ndarray]:
    """The next record of an open file; a wrong checksum or a cut file raises ``ValueError``."""
    head = file.read(_HEAD.size)
    if len(head) < _HEAD.size or _HEAD.unpack(head)[1] != masked_checksum(head[:8]):
        raise ValueError("damaged record length")
    size = _HEAD.unpack(head)[0]
    payload, check = file.read(size), file.read(_CHECK.size)
    if len(payload) < size or len(check) < _CHECK.size or _CHECK.unpack(check)[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    doc_id, is_null, width = _PAYLOAD.unpack_from(payload)
    return None if is_null else doc_id, np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD.size)


class LibraryEncoder:
    """The tokenizers library behind a memory of strings that contain no white space.

    Only for tokenizers that cut at white space, as the text is split there first.
    Words of lower-case Latin letters need no normalising or cutting and go
    straight to the library's merge model.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        merge, letters = tokenizer.model.tokenize, letter_forms(tokenizer)
        self._words = WordIds(lambda word: [token.id for token in merge(word.translate(letters))],
                              lambda word: tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._words.__getitem__, split_at_spaces(text or ""))), np.uint32)


def _open(path: str):
    """File system and path within it, for local and remote addresses alike."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write the tokens of all documents in ascending order of ``doc_id`` and return the manifest.

    Documents are dealt out by ranges of the id; each task writes one record
    file and its index.  Every attempt of a task has file names of its own and
    only those of attempts that succeed get into the manifest, so lost
    executors and repeated attempts do no harm.  Repeated ids are ordered by
    text, null ids come first, and a null text is just the end id.  ``folder``
    must be one that all executors and the driver share.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        system, base = _open(folder)
        name = f"{base}/part-{part:06d}-{uuid.uuid4().hex}"
        encoder, blocks, offsets = worker_model(LibraryEncoder, vocabulary), [], [0]
        system.create_dir(base, recursive=True)
        with system.open_output_stream(f"{name}.records") as file:
            for batch in batches:
                for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                    ids = np.append(encoder.encode(text), np.uint32(end_id))
                    record = pack_record(doc_id, ids)
                    if not blocks or offsets[-1] - blocks[-1]["first"] >= BLOCK_BYTES:
                        blocks.append({"part": part, "block": len(blocks), "path": f"{folder}/{name.rpartition('/')[2]}",
                                       "first": offsets[-1], "records": 0, "tokens": 0})
                    file.write(record)
                    offsets.append(offsets[-1] + len(record))
                    blocks[-1] |= {"last": offsets[-1], "records": blocks[-1]["records"] + 1,
                                   "tokens": blocks[-1]["tokens"] + len(ids)}
        with system.open_output_stream(f"{name}.index") as file:
            file.write(np.array(offsets, "<u8").tobytes())
        if blocks:
            names = [field.split(" ")[0] for field in _MANIFEST.split(", ")]
            table = pa.Table.from_pylist([{n: block[n] for n in names} for block in blocks])
            yield from table.cast(pa.schema([(n, pa.int32() if n in ("part", "block") else table.schema.field(n).type)
                                             for n in names])).to_batches()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store(dealt.mapInArrow(task, _MANIFEST), "record-manifest")


def read_records(manifest: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as unsigned 32-bit little-endian numbers.
    Blocks are read in parallel; only the manifest's few rows are ordered.
    """
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                system, name = _open(block["path"])
                rows, start = [], block["start"]
                with system.open_input_file(f"{name}.records") as file:
                    file.seek(block["first"])
                    while file.tell() < block["last"]:
                        doc_id, ids = read_record(file)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return (blocks.repartition(F.col("part"), F.col("block")).select("path", "first", "last", "start")
            .mapInArrow(task, ", ".join(f"{n} long" for n in names)))


def fetch_record(path: str, number: int) -> tuple[int | None, np.ndarray]:
    """One record of a file by its number, found through the index."""
    system, name = _open(path)
    with system.open_input_file(f"{name}.index") as index:
        index.seek(8 * number)
        offset = struct.unpack("<Q", index.read(8))[0]
    with system.open_input_file(f"{name}.records") as file:
        file.seek(offset)
        return read_record(file)


def write_and_read_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's tokens as records in shared storage, then describe them as read from there."""
    manifest = write_records(read_table(spark, folder, "documents"), state_dir(spark, "token-records"),
                             read_vocabulary(vocabulary))
    return read_records(manifest)
