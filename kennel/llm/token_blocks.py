"""Token files: documents as token ids in byte-aligned variable-length coding.

Ids are ranked by frequency over the whole corpus, so that the commonest take one byte each. A
rank is stored in 1 to 4 bytes; two bits a value say how many, four values to a control byte. Control
bytes and data bytes are kept apart, so a reader turns all control bytes into lengths with one table
lookup and then gathers the data in whole arrays, without a branch per value.

Files lie in one folder: `blocks`, a Parquet table of blocks in ascending document order (doc_ids,
n_tokens per document, control and data bytes), and `ranks`, which gives the id of every rank.
Parquet is the container so that any store Spark reaches can hold the files and a lost task leaves
no half-written one.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm import words
from kennel.llm.storage import stored
from kennel.llm.workers import map_batches
from kennel.operators.keys import range_partitions, running_total

END_ID = 1
# Tokens in a block; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 18
# Bytes of pieces and their ids that a worker remembers, some two million words.
CACHE_BYTES = 1 << 26
# Pieces given to the tokenizer in one sequence.
SEQUENCE = 256

# Bytes of text whose pieces are looked up together.
LOOKUP_BYTES = 1 << 24

# Kinds of ASCII characters between which words are cut.
LETTER, MARK = 1, 2

# For each control byte: the number of bytes, 1 to 4, of its four values.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first `count` values of what encode() made."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        if len(longer):
            values[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class Tokens:
    """Ids of texts by a tokenizer file that drops white space, with a memory for recurring words.

    Such a tokenizer never joins what a blank or line feed separates, so a text's ids are those of
    its pieces in turn, and each distinct piece is tokenized once. Words are also cut where the
    tokenizer always divides letters from the marks and digits around them.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        alphabet = "abcdefghijklmnopqrstuvwxyz"
        self.caseless = self.tokenizer.encode(alphabet).ids == self.tokenizer.encode(alphabet.upper()).ids
        # Whether an id ends a word, in vocabularies that mark it.
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[[ord(c) for c in string.ascii_letters]] = LETTER
        self.kinds[[ord(c) for c in string.punctuation + string.digits if self._stands_apart(c)]] = MARK
        self._forget()

    def _stands_apart(self, mark: str) -> bool:
        # An apostrophe can belong to the letters after it, and special tokens hold marks and letters.
        special = {c for token in self.tokenizer.get_added_tokens_decoder().values() for c in token.content}
        if mark == "'" or mark in special or self.tokenizer.pre_tokenizer is None:
            return False
        parts = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{mark}a")]
        return parts == [(0, 1), (1, 2), (2, 3)]

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.ids = np.zeros(0, "<u4")
        self.offsets = np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        """Tokenize distinct pieces that are not known yet."""
        plain = pc.utf8_is_alpha(pieces)
        letters, others = pieces.filter(plain).to_pylist(), pieces.filter(pc.invert(plain)).to_pylist()
        learnt, ids, lengths = [], [self.ids], []
        groups = [letters[at:at + SEQUENCE] for at in range(0, len(letters), SEQUENCE)]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups],
                                                                         add_special_tokens=False)):
            found = np.array(coded.ids, "<u4")
            ends = np.flatnonzero(self.ends[found]) + 1
            if len(ends) == len(group):
                learnt += group
                ids.append(found)
                lengths.append(np.diff(ends, prepend=0))
            else:  # a vocabulary without marks, or letters that it splits or drops
                others += group
        groups = [others[at:at + SEQUENCE] for at in range(0, len(others), SEQUENCE)]
        for group, coded in zip(groups, self.tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            learnt += group
            ids.append(np.array(coded.ids, "<u4"))
            lengths.append(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(group)))
        self.pieces = pa.concat_arrays([self.pieces, pa.array(learnt, pa.string())])
        self.ids = np.concatenate(ids)
        self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(np.concatenate(lengths)))

    def _coded(self, pieces: pa.Array) -> pa.Array:
        """The list of ids of each piece."""
        if self.caseless:  # where "A" and "a" are one to the tokenizer, so are words of such letters
            pieces = pc.if_else(pc.utf8_is_alpha(pieces), pc.ascii_lower(pieces), pieces)
        if self.pieces.nbytes + self.ids.nbytes + self.offsets.nbytes > CACHE_BYTES:
            self._forget()
        places, known = pc.index_in(pieces, value_set=self.pieces), len(self.pieces)
        if places.null_count:
            self._learn(pieces.filter(places.is_null()).unique())
            places = pc.coalesce(places, pc.add(pc.index_in(pieces, value_set=self.pieces[known:]), known))
        return pa.LargeListArray.from_arrays(self.offsets, self.ids).take(places)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where letters meet marks or digits that are tokens of their own."""
        kinds = self.kinds[data]
        cuts = np.flatnonzero(kinds[1:] ^ kinds[:-1] == LETTER ^ MARK) + 1
        # Characters of two or three bytes before a mark.
        marks = np.flatnonzero((kinds[1:] == MARK) & (data[:-1] > 0x7F)) + 1
        last, middle, first = (data[marks - k].astype(np.int64) for k in (1, 2, 3))
        two, three = middle >= 0xC0, (middle < 0xC0) & (first >= 0xE0)
        code = np.where(two, middle & 0x1F, (first & 0x0F) << 6 | middle & 0x3F) << 6 | last & 0x3F
        return np.concatenate([cuts, marks[(two | three) & _lasting_letters()[code]]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        ids, ends = self.encode_array(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit ids of all texts in turn, and the n+1 offsets of the texts among them. Nulls are empty."""
        data, ends = words.text_bytes(texts)
        inside = (data != 0x20) & (data != 0x0A)
        pieces, upto = words.runs(data, inside, ends, pa.string(), self._cuts(data))
        pieces = pieces.dictionary_encode()
        ids = self._coded(pieces.dictionary).take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[upto]


@cache
def _lasting_letters() -> np.ndarray:
    """Whether each character below 65,536 is a letter and has no mark at its end when composed and in lower case.

    A mark, as in the lower case of the dotted capital I, is one token with a full stop after it.
    """
    return np.array([c.isalpha() and unicodedata.normalize("NFC", c).lower()[-1].isalpha() for c in map(chr, range(1 << 16))])


_loaded: dict[str, Tokens] = {}


def tokens_of(path: str) -> Tokens:
    """One Tokens per file and worker process, so that its memory serves all its tasks."""
    if path not in _loaded:
        _loaded[path] = Tokens(path)
    return _loaded[path]


def write_tokens(docs: DataFrame, tokenizer: str, target: str) -> None:
    """Write all texts of docs (doc_id, text) as token files under the new folder `target`.

    `tokenizer` is the path, on every executor, of a tokenizer file for the tokenizers library. Each
    document ends with END_ID. A null or empty text has only that. Documents lie in ascending
    doc_id, null first; rows with the same doc_id in order of their ids. An empty table gives empty
    files. Columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(tokenizer)
        for batch in batches:
            for part in words.slices(batch, "text", LOOKUP_BYTES):
                ids, ends = tokens.encode_array(part.column("text"))
                ids = np.insert(ids, ends[1:], END_ID)
                ends = ends + np.arange(len(ends))
                ids = ids.astype("<u4" if ids.max() > 0xFFFF else "<u2")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(ends)), pa.Array.from_buffers(
                        pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends * ids.itemsize), pa.py_buffer(ids)]).cast(pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    coded = stored(map_batches(docs, tokenized, f"doc_id {kind}, n_tokens bigint, ids binary"), "token-ids")
    ids_of = _rank_ids(coded)
    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"rank": np.arange(len(ids_of)), "id": ids_of.astype(np.int64)})).coalesce(1).write.parquet(
        f"{target}/ranks")
    rank_of = np.zeros(int(ids_of.max()) + 1 if len(ids_of) else 1, np.uint32)
    rank_of[ids_of] = np.arange(len(ids_of))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        size = 0

        def block() -> pa.RecordBatch:
            control, data = encode(rank_of[np.concatenate([ids for _, ids in held])])
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([[i for i, _ in held]], pa.list_(doc_type)),
                 pa.array([[len(ids) for _, ids in held]], pa.list_(pa.int64())),
                 pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                ["block", "doc_ids", "n_tokens", "control", "data"])

        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for doc_id, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids"))):
                if held and size + n > BLOCK_TOKENS:
                    yield block()
                    number, held, size = number + 1, [], 0
                held.append((doc_id, np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")))
                size += n
        if held:
            yield block()

    order = [F.col("doc_id"), F.col("n_tokens"), F.xxhash64("ids")]
    lined = coded.repartitionByRange(range_partitions(coded), *order).sortWithinPartitions(*order)
    map_batches(lined, blocks, f"block bigint, doc_ids array<{kind}>, n_tokens array<bigint>, control binary, data binary"
                ).write.option("compression", "zstd").parquet(f"{target}/blocks")


def _rank_ids(coded: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first, ties by id. There are no more than the vocabulary has."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids").to_pylist()):
                count = np.bincount(np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4"), minlength=len(total))
                count[:len(total)] += total
                total = count
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    counts = map_batches(coded.select("n_tokens", "ids"), counted, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    ids, n = found.column("id").to_numpy(), found.column("n").to_numpy()
    return ids[np.lexsort((ids, -n))]


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit, little-endian)."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    ids_of = np.array([r[0] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").select("id").collect()], "<u4")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = blocks.select("block", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("n"))
    starts = running_total(sizes, [F.col("block")], "n", "upto", name="token-starts").select(
        "block", (F.col("upto") - F.col("n")).alias("block_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, doc_ids, lengths, control, data = (batch.column(c)[row] for c in
                                                          ("block", "doc_ids", "n_tokens", "control", "data"))
                ends = np.cumsum([0, *lengths.as_py()])
                ids = ids_of[decode(control.as_py(), data.as_py(), int(ends[-1]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(doc_ids)), doc_ids.values, pa.array(ends[:-1]), pa.array(np.diff(ends)),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["block", "doc_id", "place", "n_tokens", "ids"])

    read = map_batches(blocks, documents, f"block bigint, doc_id {kind}, place bigint, n_tokens bigint, ids binary")
    return read.join(starts, "block").select("doc_id", (F.col("block_start") + F.col("place")).alias("start"), "n_tokens", "ids")
