"""Token ids in a compact binary layout: plane-shuffled, compressed blocks with a chunk index.

A written folder is a Parquet dataset of *segments*.  A segment holds the ids of a run of
whole documents, in blocks of a fixed number of ids.  Each block is transposed into planes
(the first byte, or bit, of every id, then the second, ...), which puts similar values side
by side, and every plane is compressed on its own.  ``chunks`` says where each block's
planes lie in ``payload``, so one block can be read without the others.

=============  ======================================================================
part, start    range partition of the writer, and the ids before the segment in it
doc_ids        documents of the segment, ascending over the whole dataset
lengths        ids of each document, end id included
chunks         per block: number of ids, offset in ``payload``, bytes of each plane
payload        the compressed planes
=============  ======================================================================

Rows with a null text count as empty documents; repeated document ids are kept as separate
documents; a null document id sorts first.  An empty table gives an empty dataset.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from pesolens.llm.word_arrays import slices, text_buffer

SEGMENT_SCHEMA = (
    "part int, start long, doc_ids array<long>, lengths array<long>, "
    "chunks array<struct<ids: int, offset: long, planes: array<int>>>, payload binary"
)
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20

# Kinds of bytes.  The two-byte letters are Latin and Cyrillic ones; other characters beyond ASCII are of any kind.
_BLANK, _BREAK, _LETTER, _DIGIT, _SIGN, _QUOTE, _LEAD, _ANY = range(8)
_KINDS = np.full(256, _SIGN, np.uint8)
_KINDS[128:] = _ANY
_KINDS[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = _LEAD
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[48:58] = _DIGIT
_KINDS[9:14] = _BREAK
_KINDS[[ord(" "), ord("'")]] = _BLANK, _QUOTE
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u027f\u0400-\u047f"
# Pieces that the tokenizer never splits before it merges.
_PLAIN = f"^ ?(?:[{_LETTERS}]+|[0-9]+|[!-&(-/:-@\\[-`{{-~]+)$"
_WIDE_SPACES = "\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_KEPT_PIECES = 200_000


def _begins(before: int, kind: int) -> bool:
    """Whether the tokenizer always splits between bytes of these kinds, whatever else is around them."""
    if before <= _BREAK:
        return before == _BREAK and kind > _BREAK
    if kind <= _BREAK:
        return True
    signs = before == _SIGN and kind == _QUOTE
    return before <= _SIGN and kind <= _QUOTE and before != kind and not signs


_BEGINS = np.array([_begins(before, kind) for before in range(8) for kind in range(8)])


def _byte_letters() -> np.ndarray:
    """The code points by which byte-level vocabularies write bytes; line ends are left as they are."""
    letters = np.arange(256, dtype="<u4")
    others = np.array([*range(33), *range(127, 161), 173])
    letters[others] = 256 + np.arange(len(others))
    letters[ord("\n")] = ord("\n")
    return letters


def _take(ids: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the chosen pieces, one piece after the other, and where each ends (after a first 0)."""
    starts = ends[which]
    lengths = ends[which + 1] - starts
    out = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(starts - out[:-1], lengths) + np.arange(out[-1])], out


class PieceEncoder:
    """Encode texts with a byte-level BPE tokenizer: every different piece once, remembering the ids of short ones.

    Texts are cut only where the tokenizer splits them in any case.  Texts with an added token (such as an
    end marker) or a wide space next to another space are encoded whole, as are all texts if the tokenizer
    splits by other rules.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary, rules = self._tokenizer.get_vocab(), self._tokenizer.pre_tokenizer
        self._cuts = (
            isinstance(rules, ByteLevel) and rules.use_regex and not rules.add_prefix_space
            and self._tokenizer.normalizer is None and vocabulary.keys() >= set(ByteLevel.alphabet())
        )
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        spaces = f"[{_WIDE_SPACES}][\t-\r {_WIDE_SPACES}]|[\t-\r ][{_WIDE_SPACES}]"
        self._whole = "|".join([*added, spaces])
        # The same merges for pieces that need no splitting, one a line.
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit("\n")
        self._letters = _byte_letters()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pieces of the texts in order, and the number of the first piece of each text."""
        data, rows = text_buffer(texts)
        begins = np.zeros(len(data), bool)
        if self._cuts:
            kinds = _KINDS[data]
            leads = np.flatnonzero(kinds == _LEAD)
            # The signs for times and divided by lie among the letters.
            signs = (data[leads] == 0xC3) & np.isin(data[leads + 1], [0x97, 0xB7])
            kinds[leads] = kinds[leads + 1] = np.where(signs, _ANY, _LETTER)
            begins[1:] = _BEGINS[kinds[:-1] * 8 + kinds[1:]]
            # The last of several spaces goes with the word after it, if there is one.
            space = kinds <= _BREAK
            begins[1:-1] |= space[:-2] & space[1:-1] & ~space[2:]
            finals = rows[1:][np.diff(rows) > 1] - 1
            begins[finals] = _BEGINS[kinds[finals - 1] * 8 + kinds[finals]]
            whole = pc.match_substring_regex(texts, self._whole).to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(whole):
                begins[rows[row] : rows[row + 1]] = False
        begins[rows[:-1][np.diff(rows) > 0]] = True
        starts = np.flatnonzero(begins)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), np.searchsorted(starts, rows)

    def _encode(self, plain: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new pieces, and where each piece ends."""
        lines = self._letters[np.frombuffer("\n".join(plain).encode(), np.uint8)].tobytes().decode("utf-32-le")
        (found,) = self._merger.encode_batch_fast([lines], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        sizes = np.fromiter((len(piece.encode()) for piece in plain), np.int64, len(plain))
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum(sizes)) + 1
        rest = [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        more = np.cumsum([len(ids), *map(len, rest)])[1:]
        return np.concatenate([ids, *rest]), np.concatenate([ends, more])

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.string())
        pieces, rows = self._cut(texts)
        pieces = pieces.dictionary_encode()
        known = len(self._pieces)
        at = pc.index_in(pieces.dictionary, value_set=self._pieces).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        plain = pc.match_substring_regex(pieces.dictionary.take(pa.array(new)), _PLAIN).to_numpy(zero_copy_only=False)
        new = np.concatenate([new[plain], new[~plain]])
        at[new] = known + np.arange(len(new))
        learned = pieces.dictionary.take(pa.array(new))
        names = learned.to_pylist()
        count = int(plain.sum())
        new_ids, new_ends = self._encode(names[:count], names[count:])
        ids = np.concatenate([self._ids, new_ids])
        ends = np.concatenate([self._ends, len(self._ids) + new_ends])
        out, out_ends = _take(ids, ends, at[pieces.indices.to_numpy()])
        if known < _KEPT_PIECES:
            short = np.flatnonzero(pc.binary_length(learned).to_numpy() <= 32)
            self._pieces = pa.concat_arrays([self._pieces, learned.take(pa.array(short))])
            self._ids, self._ends = _take(ids, ends, np.concatenate([np.arange(known), known + short]))
        return [out[a:b].tobytes() for a, b in itertools.pairwise(out_ends[rows].tolist())]


@functools.lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PieceEncoder(tokenizer_file)


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """Transpose 32-bit ids into 4 byte planes or 32 bit planes."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if unit == "byte":
        return [column.tobytes() for column in table.T]
    bits = np.unpackbits(table, axis=1, bitorder="little")
    return [np.packbits(column).tobytes() for column in bits.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """Undo :func:`to_planes`; the number of planes tells bytes from bits."""
    columns = [np.frombuffer(p, np.uint8) for p in planes]
    if len(planes) == 32:
        bits = np.stack([np.unpackbits(c)[:count] for c in columns], axis=1)
        table = np.packbits(bits, axis=1, bitorder="little")
    else:
        table = np.stack(columns, axis=1)
    return np.ascontiguousarray(table).view("<u4").reshape(-1)


def _segment(part: int, start: int, doc_ids: list, lengths: list[int], ids: bytes, unit: str, level: int) -> dict:
    compressor = zstandard.ZstdCompressor(level=level)
    values, chunks, payload, offset = np.frombuffer(ids, "<u4"), [], [], 0
    for at in range(0, len(values), BLOCK_IDS):
        block = values[at : at + BLOCK_IDS]
        planes = [compressor.compress(p) for p in to_planes(block, unit)]
        sizes = [len(p) for p in planes]
        chunks.append({"ids": len(block), "offset": offset, "planes": sizes})
        payload += planes
        offset += sum(sizes)
    return {
        "part": part, "start": start, "doc_ids": doc_ids, "lengths": lengths,
        "chunks": chunks, "payload": b"".join(payload),
    }


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    unit: str = "byte",
    level: int = 3,
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending document order."""
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    segment_type = _arrow_schema()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, parts, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            row = _segment(part, start, doc_ids, lengths, b"".join(parts), unit, level)
            return pa.RecordBatch.from_pylist([row], schema=segment_type)

        for batch in slices(batches, "text"):
            encoded = encoder.encode(batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids += end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                size += lengths[-1]
                if size >= SEGMENT_IDS:
                    yield flush()
                    start += size
                    doc_ids, lengths, parts, size = [], [], [], 0
        if doc_ids:
            yield flush()

    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def _arrow_schema() -> pa.Schema:
    chunk = pa.struct([("ids", pa.int32()), ("offset", pa.int64()), ("planes", pa.list_(pa.int32()))])
    return pa.schema(
        [
            ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("chunks", pa.list_(chunk)), ("payload", pa.binary()),
        ]
    )


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers in one binary value (``numpy.frombuffer(ids, '<u4')``).
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each range partition of the writer.
    sizes = segments.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size")
    )
    before = sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - size AS base"
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                blocks = []
                for chunk in row["chunks"]:
                    at, planes = chunk["offset"], []
                    for size in chunk["planes"]:
                        planes.append(decompressor.decompress(row["payload"][at : at + size]))
                        at += size
                    blocks.append(from_planes(planes, chunk["ids"]))
                ids = np.concatenate(blocks)
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(texts, pa.binary()),
                    ],
                    ["part", "doc_id", "offset", "n_tokens", "ids"],
                )

    documents = segments.mapInArrow(decode, "part int, doc_id long, offset long, n_tokens long, ids binary")
    # A row for each part is few: sending it around spares a shuffle of all ids.
    return documents.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
