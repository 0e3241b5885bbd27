"""Token-id files: each document compressed by itself, against a dictionary that all share.

A folder holds one dictionary, data files and a Parquet table ``manifest`` that names the data
files in order.  A data file is laid out as

    LTOK1, 32 bytes of the dictionary's SHA-256, the documents' zstandard frames,
    the index, the index's position and its number of documents (two 64-bit numbers)

and its index holds, for all documents, the ids (64 bits), the frames' positions (64 bits, one
more at the end) and the numbers of tokens (64 bits).  All numbers are little-endian; token ids
take 16 bits if the vocabulary allows it, else 32.  A reader of one document so needs the
dictionary, the index and the few bytes of its frame.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.ranges import id_starts, in_ranges
from lumen.llm.tokens import encoder, tokenizer_path
from lumen.session import work_dir

MAGIC = b"LTOK1"
MANIFEST = "id_range int, part int, file string, dictionary string, wide boolean, documents long, tokens long"


def _open(path: str, write: bool = False):
    fs, name = pa.fs.FileSystem.from_uri("s3" + path.removeprefix("s3a") if path.startswith("s3a:") else path)
    if write:
        fs.create_dir(name.rpartition("/")[0], recursive=True)
        return fs.open_output_stream(name)
    return fs.open_input_file(name)


def _train(docs: DataFrame, tokenizer: str, wide: bool, sample: int, size: int) -> bytes:
    """A dictionary from the id arrays of about ``sample`` documents, chosen by a hash of their text.

    Too few or too small documents to train on give an empty dictionary.
    """
    import zstandard

    share = max(1, docs.count() // sample)
    texts = [r[0] for r in docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).distinct().limit(2 * sample).toLocalIterator()]
    parts = []
    for _, ids, counts in encoder(tokenizer).encode(pa.array(texts, pa.string())):
        parts += [x.astype("<u4" if wide else "<u2")[:8192].tobytes() for x in np.split(ids, np.cumsum(counts)[:-1])]
    try:
        return zstandard.train_dictionary(size, [p for p in parts if len(p) >= 8], k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


class _File:
    """A data file being written under a name of its own, so that a repeated task disturbs nothing."""

    def __init__(self, folder: str, id_range: int, part: int, digest: bytes):
        self.key = (id_range, part)
        self.name = f"{folder}/data/{id_range:06d}-{part:04d}-{uuid.uuid4().hex}.ltok"
        self.out = _open(self.name, write=True)
        self.out.write(MAGIC + digest)
        self.at = len(MAGIC) + len(digest)
        self.ids: list[int] = []
        self.frames, self.tokens = [self.at], []

    def add(self, doc_id: int | None, frame: bytes, tokens: int) -> None:
        self.out.write(frame)
        self.at += len(frame)
        self.ids.append(np.iinfo(np.int64).min if doc_id is None else doc_id)
        self.frames.append(self.at)
        self.tokens.append(tokens)

    def close(self) -> tuple[str, int, int]:
        for values in (self.ids, self.frames, self.tokens, [self.at, len(self.ids)]):
            self.out.write(np.array(values, "<i8").tobytes())
        self.out.close()
        return self.name, len(self.ids), sum(self.tokens)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text",
    sample: int = 2000, dictionary_bytes: int = 65536, level: int = 3, file_bytes: int = 256 << 20,
) -> None:
    """Write all documents' token ids, in ascending order of id, to a new ``folder``.

    ``end_id`` closes each document; a null or empty text has that id alone.  Rows that repeat an
    id are all kept, ordered by text; a null id comes first.  An empty table gives an empty
    manifest.  The dictionary is trained on about ``sample`` documents; it affects size only.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    import tokenizers

    wide = tokenizers.Tokenizer.from_file(tokenizer).get_vocab_size() > 1 << 16
    dictionary = _train(rows, tokenizer, wide, sample, dictionary_bytes)
    digest = hashlib.sha256(dictionary).digest()
    with _open(f"{folder}/dictionary-{digest.hex()}", write=True) as out:
        out.write(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        encode, file = encoder(tokenizer).encode, None

        def done(f: _File) -> pa.RecordBatch:
            name, documents, tokens = f.close()
            row = {"id_range": f.key[0], "part": f.key[1], "file": name, "dictionary": digest.hex(), "wide": wide, "documents": documents, "tokens": tokens}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("id_range", pa.int32()), ("part", pa.int32()), ("file", pa.string()), ("dictionary", pa.string()), ("wide", pa.bool_()), ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            ranges, doc_ids = batch.column(2).to_pylist(), batch.column(0).to_pylist()
            for low, ids, counts in encode(batch.column(1)):
                at = 0
                for i, n in enumerate(counts.tolist(), low):
                    if file and (file.key[0] != ranges[i] or file.at >= file_bytes):
                        yield done(file)
                        file = _File(folder, ranges[i], file.key[1] + 1 if file.key[0] == ranges[i] else 0, digest)
                    file = file or _File(folder, ranges[i], 0, digest)
                    values = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4" if wide else "<u2")
                    file.add(doc_ids[i], compress(values.tobytes()), n + 1)
                    at += n
        if file:
            yield done(file)

    in_ranges(rows, "doc_id", id_starts(rows, "doc_id"), "text").mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (tokens of all before), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit numbers; ``ids``
    is left out unless ``with_ids``.  A file whose dictionary is another one is refused.
    """
    before = Window.orderBy("id_range", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        dictionaries: dict[str, bytes] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["dictionary"] not in dictionaries:
                with _open(f"{folder}/dictionary-{row['dictionary']}") as f:
                    dictionaries[row["dictionary"]] = f.read()
            dictionary = dictionaries[row["dictionary"]]
            decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).decompress
            with _open(row["file"]) as f:
                if f.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
                    raise ValueError(f"{row['file']} was written with another dictionary")
                f.seek(f.size() - 16)
                index, n = np.frombuffer(f.read(16), "<i8").tolist()
                f.seek(index)
                numbers = np.frombuffer(f.read(8 * (3 * n + 1)), "<i8")
                doc_ids, frames, tokens = numbers[:n], numbers[n : 2 * n + 1], numbers[2 * n + 1 :]
                starts = row["start"] + np.cumsum(tokens) - tokens
                for low in range(0, n, 1000):
                    high = min(n, low + 1000)
                    f.seek(int(frames[low]))
                    data = io.BytesIO(f.read(int(frames[high] - frames[low])))
                    ids = [np.frombuffer(decompress(data.read(int(size))), "<u4" if row["wide"] else "<u2").astype("<u4") for size in np.diff(frames[low : high + 1])]
                    known = doc_ids[low:high]
                    columns = {
                        "doc_id": pa.array(known, pa.int64(), mask=known == np.iinfo(np.int64).min), "start": pa.array(starts[low:high], pa.int64()),
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()), "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    }
                    if with_ids:
                        columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given as a number, or the few rows would go to one task
    return files.repartition(tasks, "file").mapInArrow(run, schema)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files in the shared folder, read them back and describe each."""
    folder = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_path())
    return read_token_files(spark, folder, with_ids=False)
