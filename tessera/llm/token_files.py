"""Token ids in compact files: one zstandard frame per document, with a shared dictionary.

A folder holds three Parquet tables.  ``dictionary`` has the trained dictionary and its hash.
``blocks`` has runs of documents in doc_id order: their frames one after another, and the index of
ids, frame offsets and token counts, so that a short document is read by decompressing its own
frame only.  ``parts`` has the number of tokens before each part of the blocks.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = b"\0\0\0\0"
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
CACHE = 1_000_000
# So many new pieces are encoded in one go.
JOINED = 1000
# Texts of about so many bytes are split together.
CHUNK_BYTES = 8 << 20
SPACE_AFTER_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
BLOCKS = (
    "part int, start long, first_id long, last_id long, dictionary string, "
    "doc_ids array<long>, offsets array<int>, counts array<long>, frames binary"
)


class Encoder:
    """Encodes texts through the ids of their pieces, which repeat much more often than texts do.

    A piece begins at a space after a character that is not white space.  Byte-level tokenizers
    never join such a space to what stands before it, so the pieces' ids are those of the text.
    The tokenizer keeps to one thread, as every task has one core.
    """

    _latest: tuple[str, Encoder] | None = None

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        # The bytes that each token stands for: one for each character, but for tokens added to the vocabulary.
        vocabulary = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        vocabulary |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.lengths = np.zeros(max(vocabulary) + 1, np.int64)
        self.lengths[list(vocabulary)] = list(vocabulary.values())

    @classmethod
    def shared(cls, tokenizer: str) -> Encoder:
        """The encoder that earlier tasks of this process have filled, if it has the same tokenizer."""
        if cls._latest is None or cls._latest[0] != tokenizer:
            cls._latest = tokenizer, cls(tokenizer)
        return cls._latest[1]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text`` and the end id."""
        return b"".join(self._find(re.split(r"(?<=\S)(?= )", text))) + END

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What :meth:`encode` gives for each text; NULL is empty.

        Texts are split and their pieces numbered by Arrow, so that Python looks at each distinct
        piece of many texts once.  Texts with a space after white space are encoded one by one.
        """
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
            yield from self._encode_chunk(texts.slice(start, end - start))
            start = end

    def _encode_chunk(self, texts: pa.Array) -> Iterator[bytes]:
        single = pc.match_substring_regex(texts, SPACE_AFTER_SPACE)
        split = pc.split_pattern(pc.if_else(single, "", texts), " ")
        coded = split.flatten().dictionary_encode()
        ends = np.cumsum([0, *pc.list_value_length(split).to_numpy()])
        places = coded.indices.to_numpy().copy()
        heads = coded.dictionary.take(pa.array(places[ends[:-1]])).to_pylist()  # no space before them
        places[ends[:-1]] = len(coded.dictionary) + np.arange(len(heads))
        ids = pa.array(self._find([" " + piece for piece in coded.dictionary.to_numpy(zero_copy_only=False)] + heads), pa.large_binary())
        taken = ids.take(pa.array(places))
        _, offsets, data = taken.buffers()
        offsets = np.frombuffer(offsets, np.int64)[ends].tolist()
        for text, alone, a, b in zip(texts, single.to_pylist(), offsets, offsets[1:]):
            yield self.encode(text.as_py()) if alone else data[a:b].to_pybytes() + END

    def _find(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece."""
        known = self.known
        new = [piece for piece in set(pieces) if piece not in known]
        if len(known) + len(new) > CACHE:
            known.clear()
            new = list(set(pieces))
        self._learn(new)
        return [known[piece] for piece in pieces]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet.

        Those with a space at their start only are encoded many at a time, one after another as in
        a text; the ids of each are found by the bytes that its tokens stand for.
        """
        joined, alone = [], []
        for piece in pieces:
            (joined if piece[:1] == " " and not piece[-1].isspace() else alone).append(piece)
        runs = [joined[i : i + JOINED] for i in range(0, len(joined), JOINED)]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(["".join(run) for run in runs], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            reached, wanted = np.cumsum(self.lengths[ids]), np.cumsum([len(piece.encode()) for piece in run])
            if reached[-1] != wanted[-1] or (reached[last := np.searchsorted(reached, wanted)] != wanted).any():
                alone += run
                continue
            data, ends = ids.tobytes(), (4 * (last + 1)).tolist()
            self.known.update((piece, data[a:b]) for piece, a, b in zip(run, [0, *ends], ends))
        for piece, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[piece] = struct.pack(f"<{len(found.ids)}I", *found.ids)


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = 1000) -> bytes:
    """A zstandard dictionary for id arrays, from the ``sample`` documents with the smallest hashes.

    Empty if there is too little text to train one.
    """
    texts = docs.select("text", F.xxhash64("text").alias("key")).where("text <> ''")
    # Keys are sorted without their texts, or every task would send ``sample`` texts to the driver.
    last = texts.select("key").orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    rows = texts.where(F.col("key") <= last).select("text").limit(sample).collect() if last is not None else []
    encoder = Encoder(tokenizer)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [encoder.encode(row.text) for row in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, sample: int = 1000) -> None:
    """Write the token ids of every document of ``docs`` (doc_id, text) below ``path``.

    Documents stand in ascending doc_id order (NULL first, equal ids by text hash), each followed
    by id 0; a NULL text is empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    dictionary = train_dictionary(docs, tokenizer, sample)
    name = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    spark.range(1).select(F.lit(name).alias("sha256"), F.lit(dictionary).alias("dictionary")).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(shared.value[0])
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared.value[1]))
        part, start, size = TaskContext.get().partitionId(), 0, 0
        ids, counts, frames = [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            known = [i for i in ids if i is not None] or [None]
            row = (part, start, known[0], known[-1], name, ids, offsets, counts, b"".join(frames))
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            names = [column.split()[0] for column in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)], names)

        for batch in batches:
            for doc_id, data in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                ids.append(doc_id)
                counts.append(len(data) // 4)
                frames.append(packer.compress(data))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start, size = start + sum(counts), 0
                    ids, counts, frames = [], [], []
        if ids:
            yield block()

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("key"))
    ordered = keyed.repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key").select("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    sizes.write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document below ``path``.

    ``start`` is the number of ids before the document, ``n_tokens`` counts its own with the end
    id, ``ids`` holds them as little-endian 32-bit integers.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()["dictionary"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary)))
        for batch in batches:
            for row in batch.to_pylist():
                ends = [*row["offsets"][1:], len(row["frames"])]
                ids = [unpacker.decompress(row["frames"][a:b]) for a, b in zip(row["offsets"], ends)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["before"] + row["start"] + np.cumsum([0, *row["counts"]])[:-1]),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                })

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return blocks.select("before", "start", "doc_ids", "offsets", "counts", "frames").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The token ids of the documents with this id, decompressing no other document."""
    dictionary = spark.read.parquet(f"{path}/dictionary").first()["dictionary"]
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary)))
    here = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    at = here.select("frames", "offsets", F.posexplode("doc_ids").alias("i", "id")).where(F.col("id") == doc_id)
    length = F.coalesce(F.get("offsets", F.col("i") + 1), F.length("frames")) - F.get("offsets", F.col("i"))
    frame = F.substring("frames", F.get("offsets", F.col("i")) + 1, length)
    return [np.frombuffer(unpacker.decompress(bytes(row.frame)), "<u4") for row in at.select(frame.alias("frame")).collect()]
