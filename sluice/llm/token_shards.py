"""Token ids of a corpus in succinct shards.

A shard is one row of a Parquet dataset: the ids of consecutive documents as a
wavelet matrix, whose bit-planes answer which token stands at a position, how
often a token occurs and where, without unpacking the shard.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.byte_bpe import splitter
from sluice.llm.wavelet import WaveletMatrix
from sluice.llm.words import PieceMemory

# A shard takes whole documents until it holds this many tokens.
SHARD_TOKENS = 1 << 20
KEPT_PIECES = 500_000
TEXTS_AT_ONCE = 2048
# How byte-level vocabularies write a line break.
BYTE_LINE_BREAK = "Ċ"

SHARD = (
    "part int, shard int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
)


class WordEncoder:
    """A tokenizer whose results for the pieces of texts are remembered.

    Byte-level vocabularies cut texts into pieces by a pattern and encode each
    alone, so equal pieces have equal ids.  A single space goes to the piece
    after it.  Tokenizers that work in another way get whole texts.
    """

    # A space beside other white space or at the end, where words do not tell the pieces.
    _odd_space = r"[\t-\r\x{85}\pZ] | [\t-\r\x{85}\pZ]| $"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Strings of special tokens inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        steps = json.loads(definition)
        cut = steps.get("pre_tokenizer") or {}
        self.can_cut = (
            not any(steps.get(step) for step in ("normalizer", "truncation", "padding"))
            and all(token["special"] for token in steps.get("added_tokens", []))
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
        )
        self.line_break = self.tokenizer.token_to_id(BYTE_LINE_BREAK)
        self.memory = PieceMemory(" ", splitter(), self._ids_of_pieces)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _ids_of_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces as lines of one text, which is faster than one by one; white space is encoded by itself."""
        spaces = [i for i, piece in enumerate(pieces) if piece.isspace()]
        lines = pieces.copy()
        for i in spaces:
            lines[i] = "-"
        ids = self._ids(["\n".join(lines)])[0]
        ends = [*(np.flatnonzero(np.frombuffer(ids, "<u4") == self.line_break) * 4).tolist(), len(ids)]
        found = [ids[a:b] for _, a, b in zip(lines, [0, *(end + 4 for end in ends[:-1])], ends, strict=True)]
        for i, own in zip(spaces, self._ids([pieces[i] for i in spaces])):
            found[i] = own
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.can_cut:
            return self._ids(texts)
        self.memory.make_room(KEPT_PIECES)
        odd = pc.match_substring_regex(pa.array(texts, pa.large_string()), self._odd_space).to_pylist()
        # No space stands before a text's first word.
        cut = [(text, "", "") if whole else text.partition(" ") for text, whole in zip(texts, odd)]
        first = self.memory.encode([start for start, _, _ in cut])
        others = self.memory.encode_words([rest or None for _, _, rest in cut])
        return [start + rest for start, rest in zip(first, others)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(definition)


def _pack(ids: list[int | None], tokens: list[bytes], width: int, part: int, shard: int) -> pa.RecordBatch:
    values = np.frombuffer(b"".join(tokens), "<u4")
    if width <= 16:
        values = values.astype(np.uint16)
    row = {
        "part": part,
        "shard": shard,
        "n_tokens": len(values),
        "doc_ids": ids,
        "lengths": [len(x) // 4 for x in tokens],
        "planes": WaveletMatrix.of(values, width).to_bytes(),
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_pylist([row], pa.schema(list(zip(row, kinds))))


def write(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts, each followed by ``end_id``, into shards under ``folder`` in ascending id order.

    Null texts are empty and hold only the end id.  Rows with equal ids all
    stay, ordered by text; null ids come first.  The tokenizer file is read
    where the plan is built.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, shard = encoder(definition), TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                for i, x in zip(some.column(0).to_pylist(), own.encode(some.column(1).to_pylist())):
                    ids.append(i)
                    tokens.append(x + end)
                    size += len(x) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield _pack(ids, tokens, own.width, part, shard)
                        ids, tokens, size, shard = [], [], 0, shard + 1
        if ids:
            yield _pack(ids, tokens, own.width, part, shard)

    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(build, SHARD).write.option("compression", "zstd").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards under ``folder``."""
    return spark.read.schema(SHARD).parquet(folder)


def shard_starts(shards: DataFrame) -> DataFrame:
    """Per ``part`` and ``shard``: ``start``, the tokens of all shards before it.

    Sizes are added up inside each part first; only one row per part is
    gathered to add up the parts.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    begins = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("inside"))
    return inside.join(begins, "part").select("part", "shard", (F.col("begin") + F.col("inside")).alias("start"))


def read_documents(shards: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Each document's ids, unpacked from its shard.

    Returns the id, ``part`` and ``shard``, ``offset`` inside the shard,
    ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit integers).
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                values = WaveletMatrix.from_bytes(shard["planes"], shard["n_tokens"]).decode().astype("<u4")
                lengths = np.array(shard["lengths"], np.int64)
                ends = np.cumsum(lengths)
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    starts = ends[part] - lengths[part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(shard["doc_ids"][part], pa.int64()),
                            pa.array(np.full(len(starts), shard["part"], np.int32)),
                            pa.array(np.full(len(starts), shard["shard"], np.int32)),
                            pa.array(starts),
                            pa.array(lengths[part]),
                            pa.array([values[a:b].tobytes() for a, b in zip(starts, ends[part])], pa.binary()),
                        ],
                        names,
                    )

    names = [doc_id, "part", "shard", "offset", "n_tokens", "tokens"]
    schema = f"`{doc_id}` bigint, part int, shard int, offset bigint, n_tokens bigint, tokens binary"
    return shards.select("part", "shard", "n_tokens", "doc_ids", "lengths", "planes").mapInArrow(unpack, schema)
