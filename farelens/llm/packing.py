"""Token documents and their best-fit packing into sequences of fixed length.

Packing is bulk-synchronous. Documents are range-sorted by length, and all of one
length form a batch. For each batch, longest first, a sweep finds the smallest
open gap that still fits (its successor among the gaps), conflicts over equal
gaps are settled by rank, the gaps are updated, and the next batch follows. A
batch of equal lengths and a run of equal gaps each need one entry, whatever the
number of documents, so the sweep handles at most ``capacity`` batches; every
document then finds its place from its own rank.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.components import _stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 2048
CACHED_WORDS = 1_000_000
SPACES = re.compile(r"(?:\A|\s) ")


def token_bytes(ranks_file: str):
    """A function from text to its token ids as little-endian 32-bit integers.

    ``ranks_file`` holds a byte-level vocabulary as base64 tokens and ranks. A
    token never spans a single space that follows a visible character, so texts
    are cut there and each distinct piece is encoded once while it stays cached.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        return array("I", encoding.encode_ordinary(text)).tobytes()

    class Cache(dict):
        def __missing__(self, piece: str) -> bytes:
            ids = self[piece] = encode(" " + piece)
            return ids

    cache = Cache()

    def run(text: str) -> bytes:
        if SPACES.search(text):
            return encode(text)
        first, *rest = text.split(" ")
        if len(cache) > CACHED_WORDS:
            cache.clear()
        return encode(first) + b"".join(map(cache.__getitem__, rest))

    return run


def token_pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Cut every document's tokens, closed by ``end_id``, into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the little-endian
    32-bit ids), and with ``with_ids`` the ids themselves as such bytes. Only
    documents longer than ``capacity`` are cut; all their pieces but the first are
    full. A null or empty text gives one piece with the closing id alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encode = token_bytes(ranks_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total, stop = len(ids) // 4, 0
                for piece in range(-(-total // capacity)):
                    start, stop = stop, stop + capacity if stop else (total - 1) % capacity + 1
                    part = ids[4 * start:4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), part))
            if rows:
                columns = list(zip(*rows))[:len(names)]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, schema)


def sweep(batches: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place batches of equally long documents, longest first, into the tightest gaps.

    ``batches`` maps a length to its number of documents. Returns rows (length,
    first rank, documents, first sequence, documents per sequence, offset): the
    documents of that length from the first rank on fill consecutive sequences
    from the first one on, so many each, starting at the offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    placed, opened = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps.setdefault(gap, []):
                heapq.heappush(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(batches, reverse=True):
        rank, left = 0, batches[length]
        too_small = []
        while left:
            while sizes and sizes[0] < length:
                too_small.append(heapq.heappop(sizes))
            if sizes:
                gap = sizes[0]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    heapq.heappop(sizes)
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, left // each)
            if full:
                placed.append((length, rank, full * each, first, each, capacity - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < count:
                placed.append((length, rank, left, first + full, left, capacity - gap))
                leave(gap - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(gap, first + full, count - full)
        for size in too_small:
            heapq.heappush(sizes, size)
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns doc_id, piece and length.

    Every sequence holds at most ``capacity`` tokens without gaps between its
    pieces. Equal lengths are ranked in salted groups, so a length shared by very
    many pieces is spread over tasks. Repeated rows are placed one by one; an
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt")
    groups = _stored(groups.withColumn("before", F.sum("n").over(before) - F.col("n")))
    batches = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(sweep(batches, capacity) or [(0, 0, 0, 0, 1, 0)],
                                 "length long, first_rank long, n long, first_sequence long, each long, base long")
    # Each salted group meets the few plan rows that its ranks overlap.
    spans = (groups.join(F.broadcast(plan.withColumnRenamed("n", "planned")), "length")
             .where("first_rank < before + n and before < first_rank + planned")
             .groupBy("length", "salt", "before")
             .agg(F.array_sort(F.collect_list(F.struct("first_rank", "first_sequence", "each", "base"))).alias("spans")))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("rank", F.row_number().over(order) - 1).join(spans, ["length", "salt"])
    rank = F.col("rank") + F.col("before")
    own = F.element_at(F.filter("spans", lambda s: s["first_rank"] <= rank), -1)
    inside = rank - F.col("own.first_rank")
    return (ranked.withColumn("own", own)
            .withColumn("sequence_id", F.col("own.first_sequence") + F.floor(inside / F.col("own.each")))
            .withColumn("offset", F.col("own.base") + inside % F.col("own.each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack a table of documents; one row per piece.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=capacity)
    return pack(_stored(pieces), capacity)


def sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces that carry their ``ids`` into one row of ids per sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"])).alias("ids"))
