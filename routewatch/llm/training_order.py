"""Token sequences written in training order, as binary shards of fixed-size records.

Documents are encoded, each ended by a separator, joined and cut into sequences of one
length, so that no space is lost to filling. Each sequence gets a number, and a keyed Feistel permutation turns numbers into slots: a
shuffle of the whole corpus that needs no table and can be recomputed from the key. The
permutation works on the next power of four; numbers that fall outside are permuted again
until they land inside (cycle-walking). Shards hold consecutive slots, so training reads
files from front to back and can resume at any slot: record ``slot % per_shard`` of shard
``slot // per_shard`` starts at a multiple of the record size.

Ids take two bytes each, which suits vocabularies of up to 65,536 tokens; a larger one is an
error. Null and empty texts are only a separator. The last sequence of each task is filled up
with separators. Shards are written under a temporary name and then renamed, so a repeated
task leaves the same file. Until then the ids are kept and moved in compressed form, since the
sequences are on disk several times while they are put in order. A sequence is short, so it
compresses better with a dictionary: ids of some documents, which its phrases can refer to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import bpe, tables
from routewatch.llm.shingles import mix
from routewatch.llm.transducer import SPLIT_PATTERN, parse_ranks
from routewatch.session import RunFolder

LENGTH = 1024
PER_SHARD = 4096
SEPARATOR = 50256
#: Documents that the dictionary is taken from, and the characters of each, at most.
EXAMPLES, EXAMPLE_LENGTH = 250, 2_000
#: Level of compression.
LEVEL = 6


def permute(numbers: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """Slots of the numbers: a keyed permutation of 0 .. count - 1."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask, out = (np.uint64(1) << half) - np.uint64(1), numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 1_000_003 + r) & (1 << 62) - 1)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def library_encoder(ranks_text: bytes) -> Callable[[str], bytes]:
    """Encodes a text into ids of 16 bits each, with the tokenizer library: the fast way when ids are all that is wanted."""
    import tiktoken

    ranks = parse_ranks(ranks_text)
    if max(ranks.values(), default=0) > 0xFFFF:
        raise ValueError("training shards hold token ids up to 65535")
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
    return lambda text: encode(text, disallowed_special=()).astype("<u2").tobytes()


def dictionary(docs: DataFrame, ranks_text: bytes) -> bytes:
    """Ids of a few documents, for compressing the sequences of all."""
    some = docs.select(F.substring("text", 1, EXAMPLE_LENGTH).alias("text")).where("text != ''").limit(EXAMPLES).collect()
    return b"".join(map(library_encoder(ranks_text), (r["text"] for r in some)))


def _shared(examples: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if examples else None


def sequences(docs: DataFrame, ranks_text: bytes, length: int = LENGTH, examples: bytes = b"") -> DataFrame:
    """Numbered sequences: number, doc_ids (in order), n_tokens and ``packed``, the ids (little-endian, 16 bits each) compressed.

    ``examples`` is the ``dictionary`` to compress with, which ``write_shards`` then needs too.
    """
    from pyspark import TaskContext

    end, full = SEPARATOR.to_bytes(2, "little"), 2 * length
    shared = docs.sparkSession.sparkContext.broadcast((ranks_text, examples))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, place = TaskContext.get().partitionId(), 0
        begun, owners, encode = b"", [], library_encoder(shared.value[0])
        known = _shared(shared.value[1])
        if known:
            known.precompute_compress(level=LEVEL)
        pack = zstandard.ZstdCompressor(LEVEL, dict_data=known).compress
        columns = ["task", "place", "doc_ids", "n_tokens", "packed"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data, doc_id = begun + encode(text or "") + end, None if pd.isna(doc_id) else int(doc_id)
                owners.append(doc_id)
                whole = len(data) - len(data) % full
                for at in range(0, whole, full):
                    rows.append((task, place, owners, length, pack(data[at:at + full])))
                    place, owners = place + 1, [doc_id]
                begun = data[whole:]
                if not begun:
                    owners = []
            yield pd.DataFrame(rows, columns=columns)
        if begun:
            n = len(begun) // 2
            yield pd.DataFrame([(task, place, owners, n, pack(begun + end * (length - n)))], columns=columns)

    rows = tables.stored(docs.select("doc_id", "text").mapInPandas(
        cut, "task int, place long, doc_ids array<long>, n_tokens int, packed binary"), "sequences")
    sizes = rows.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").toPandas()  # one row per task
    first = docs.sparkSession.createDataFrame(
        list(zip(sizes["task"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist())), "task int, first long")
    return rows.join(F.broadcast(first), "task").select(
        (F.col("first") + F.col("place")).alias("number"), "doc_ids", "n_tokens", "packed")


def write_shards(rows: DataFrame, path: str, key: int = 1, per_shard: int = PER_SHARD, examples: bytes = b"") -> DataFrame:
    """Write numbered sequences into shards under ``path``; per sequence its slot, shard and record."""
    count, shared = rows.count(), rows.sparkSession.sparkContext.broadcast(examples)

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, key))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from uuid import uuid4

        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        unpack = zstandard.ZstdDecompressor(dict_data=_shared(shared.value)).decompress
        shard = out = None
        name = lambda s: f"{folder}/shard-{s:08d}.bin"

        def close() -> None:
            if out is not None:
                out.close()
                store.move(temporary, name(shard))

        for batch in batches:
            for own, part in batch.groupby("shard", sort=True):
                if own != shard:
                    close()
                    shard, temporary = own, f"{folder}/.{uuid4().hex}"
                    out = store.open_output_stream(temporary)
                out.write(b"".join(map(unpack, part["packed"])))
            yield batch.drop(columns="packed")
        close()

    rows = rows.withColumn("slot", slot("number"))
    rows = rows.withColumn("shard", F.floor(F.col("slot") / per_shard)).withColumn("record", F.col("slot") % per_shard)
    rows = rows.select("slot", "shard", "record", "doc_ids", "n_tokens", "packed")
    shards = max(1, -(-count // per_shard))
    return tables.stored(rows.repartitionByRange(shards, "shard").sortWithinPartitions("slot").mapInPandas(
        written, "slot long, shard long, record long, doc_ids array<long>, n_tokens int"), "shard_index")


def read_slots(path: str, first: int, count: int, length: int = LENGTH, per_shard: int = PER_SHARD) -> Iterator[np.ndarray]:
    """The token ids of ``count`` consecutive slots from ``first`` on."""
    from pyarrow import fs

    store, folder = fs.FileSystem.from_uri(path)
    for slot in range(first, first + count):
        with store.open_input_file(f"{folder}/shard-{slot // per_shard:08d}.bin") as file:
            yield np.frombuffer(file.read_at(2 * length, 2 * length * (slot % per_shard)), "<u2")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as training shards; the place of each sequence and the documents in it."""
    docs, ranks_text = tables.read(spark, data_dir, "documents"), bpe.read_ranks()
    examples = dictionary(docs, ranks_text)
    rows = sequences(docs, ranks_text, examples=examples)
    return write_shards(rows, RunFolder(spark, "training-shards").path, examples=examples)
