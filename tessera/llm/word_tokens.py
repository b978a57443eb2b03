"""Token ids for tokenizers that drop white space: each distinct word is encoded once.

Texts are split into words in Spark.  Blocks of documents keep the places of their words; only the
distinct words of a block travel, dealt by hash and packed, to be encoded next to the same words of
other blocks, and their ids come back to the block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tessera.llm.storage import stored

# Words are dealt to this many groups; the words of a group are encoded by one task.
GROUPS = 256
# A task forgets the words that it has encoded when it holds this many.
HELD_WORDS = 1_000_000
# So many places are packed at a time.
RUN = 1 << 20
# So many texts at a time are put together from their words or tokens, to save memory.
SLICE = 500
BLOCK = pa.schema({
    "block": pa.int64(), "word_group": pa.int32(), "words": pa.binary(),
    "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int32()), "places": pa.list_(pa.binary()), "groups": pa.binary(),
})


def load_tokenizer(path: str) -> str:
    """The tokenizer file as text, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def _release_memory() -> None:
    """Python processes wait for their next task with all memory that they don't give back."""
    pa.default_memory_pool().release_unused()


def _by_higher_bits(high: np.ndarray) -> np.ndarray:
    return np.argsort(high.astype(np.min_scalar_type(high.max(initial=0))), kind="stable")


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers from 0 to 2**31 - 1: their highest bytes first, and each lower byte next to those with the same higher ones."""
    planes = [(numbers >> shift & 255).astype(np.uint8)[_by_higher_bits(numbers >> shift >> 8)] for shift in (24, 16, 8, 0)]
    return zstandard.compress(np.concatenate(planes).tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    numbers = np.zeros(planes.shape[1], np.int32)
    for plane in planes:
        order = _by_higher_bits(numbers)
        numbers <<= 8
        numbers[order] |= plane
    return numbers


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes each batch a block: a row with every word's place among the distinct ones, and these in a row for each group.

    Frequent words have small numbers, to compress well.  Words that a block holds only once come
    last, in the order of the text, so that 0 can stand for all their places.
    """
    part = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        block = part << 32 | number
        coded = batch["words"].flatten().dictionary_encode()
        found = coded.indices.to_numpy()
        times = np.bincount(found, minlength=len(coded.dictionary))
        order = np.argsort(-times, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(1, len(order) + 1)
        rank[times == 1] = 0
        places = [_pack(rank[found[start : start + RUN]]) for start in range(0, len(found), RUN)]
        words = coded.dictionary.take(pa.array(order))
        groups = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % GROUPS).astype(np.int32)
        by_group = words.take(pa.array(np.argsort(groups, kind="stable"))).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(batch["words"]).to_numpy()).tolist()
        rows = [{"block": block, "doc_ids": batch["doc_id"].to_pylist(), "ends": ends, "places": places, "groups": _pack(groups)}]
        start = 0
        for group, size in enumerate(np.bincount(groups, minlength=GROUPS).tolist()):
            if size:
                packed = zstandard.compress("\n".join(by_group[start : start + size]).encode())
                rows.append({"block": block, "word_group": group, "words": packed})
                start += size
        del batch, coded, found, words, by_group
        yield pa.RecordBatch.from_pylist(rows, BLOCK)
        del rows
        _release_memory()


def _put_back(block: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of a block's documents, from those of its words."""
    row = block.to_pylist()[0]
    places, groups = np.concatenate([_unpack(run) for run in row["places"]]), _unpack(row["groups"])
    once = np.flatnonzero(places == 0)
    places[once] = np.arange(len(groups) - len(once) + 1, len(groups) + 1)
    packed = words.sort_by("word_group")
    sizes, ids = (np.concatenate([_unpack(x) for x in packed[name].to_pylist()]) for name in ("sizes", "ids"))
    coded = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids, pa.int32()))
    at = np.empty(len(groups), np.int32)
    at[np.argsort(groups, kind="stable")] = np.arange(len(groups))
    ends, texts = np.array([0, *row["ends"]]), []
    for start in range(0, len(ends) - 1, SLICE):
        here = ends[start : start + SLICE + 1]
        taken = coded.take(pa.array(at[places[here[0] : here[-1]] - 1]))
        texts.append(pa.ListArray.from_arrays(taken.offsets.take(pa.array(here - here[0])), taken.values))
    return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.chunked_array(texts, pa.list_(pa.int32()))], ["doc_id", "ids"])


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, without special tokens around it.

    ``tokenizer`` is what :func:`load_tokenizer` returns; it must drop white space, so that words can
    be encoded one by one.  NULL and empty texts have no ids.  Repeated and NULL ids are rows of
    their own; other columns are ignored.
    """

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_str(tokenizer)
        known: dict[str, list[int]] = {}
        latest = None
        for batch in batches:
            sizes, ids = [], []
            for group, packed in zip(batch["word_group"].to_pylist(), batch["words"].to_pylist()):
                if group != latest or len(known) > HELD_WORDS:
                    known.clear()
                    latest = group
                words = zstandard.decompress(packed).decode().split("\n")
                new = [word for word in words if word not in known]
                known.update(zip(new, [found.ids for found in model.encode_batch_fast(new, add_special_tokens=False)]))
                found = [known[word] for word in words]
                sizes.append(_pack(np.fromiter(map(len, found), np.int32, len(found))))
                ids.append(_pack(np.fromiter(chain.from_iterable(found), np.int32)))
            columns = [batch["block"], batch["word_group"], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "word_group", "sizes", "ids"])
        _release_memory()

    words = F.split(F.coalesce("text", F.lit("")), "[ \t\n\r]+")
    rows = stored(docs.select(F.col("doc_id").cast("long"), words.alias("words")).mapInArrow(_number_words, from_arrow_schema(BLOCK)), "word-blocks")
    distinct = rows.where("word_group is not null").select("block", "word_group", "words")
    distinct = distinct.repartition("word_group").sortWithinPartitions("word_group")
    coded = distinct.mapInArrow(encode_words, "block long, word_group int, sizes binary, ids binary")
    blocks = rows.where("word_group is null").select("block", "doc_ids", "ends", "places", "groups")
    return blocks.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(_put_back, "doc_id long, ids array<int>")


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``: the pieces that the ids in ``ids`` stand for, joined by spaces.

    The table of pieces is as large as the tokenizer's vocabulary, so every task holds it.  ``ids``
    must come from the same ``tokenizer``, which has no decoder of its own; NULL gives NULL.
    """

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_str(tokenizer)
        pieces = pa.array([model.id_to_token(i) for i in range(model.get_vocab_size())])
        for batch in (whole.slice(start, SLICE) for whole in batches for start in range(0, len(whole), SLICE)):
            ids = batch["ids"]
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten()), mask=ids.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(found, " ")], [*batch.schema.names, "decoded"])
        _release_memory()

    rest = coded.drop("decoded")
    return rest.mapInArrow(join_pieces, T.StructType([*rest.schema.fields, T.StructField("decoded", T.StringType())]))
