"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A piece scores the logarithm of its share among all pieces of the corpus, counted
once in the model's own encoding, so a common word stays whole rather than falling
into short pieces.
All segmentations of a text form a lattice of pieces. A forward Viterbi pass gives
the best score up to every position; these scores are exact heuristics for an A*
search backward from the end, which therefore finds segmentations strictly in
order of score. No piece reaches over the start of a run of spaces, so a text falls into
units that are searched once each while they stay cached. The N best
segmentations of the text differ from the best one only in the N - 1 units whose
second choice costs least.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections import Counter
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNIT = re.compile(r" +[^ ]*|[^ ]+")
CACHED_UNITS = 500_000
UNKNOWN_PENALTY = 10.0
MISSING = object()


class Segmenter:
    """Segments by the scores of a model file, or by those given per piece, and decodes back to the same text."""

    def __init__(self, model_file: str, scores: np.ndarray | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.pieces: list[bytes] = []
        self.scores: dict[str, tuple[float, int]] = {}
        self.bytes: dict[int, int] = {}
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                self.pieces.append(bytes((int(name[3:5], 16),)))
            else:
                text = name.replace(SPACE, " ")
                self.pieces.append(text.encode())
                if not (model.is_control(i) or model.is_unknown(i) or re.search("[^ ] ", text)):
                    self.scores[text] = model.get_score(i) if scores is None else float(scores[i]), i
        self.longest = max(map(len, self.scores))
        self.unknown = min(s for s, _ in self.scores.values()) - UNKNOWN_PENALTY
        # Scores of all pieces, None for what only begins one; a single character always has a score.
        self.starts: dict[str, float | None] = {text[:n]: self.unknown if n == 1 else None for text in self.scores for n in range(1, len(text))}
        self.starts |= {text: score for text, (score, _) in self.scores.items()}
        self.units: dict[str, tuple[float, float, bytes, bytes]] = {}
        self.choices: dict[tuple[str, int], list[tuple[float, bytes, bytes]]] = {}

    def _piece(self, text: str) -> tuple[float, list[int]] | None:
        if found := self.scores.get(text):
            return found[0], [found[1]]
        if len(text) == 1:
            return self.unknown, [self.bytes[b] for b in text.encode("utf-8", "surrogatepass")]
        return None

    def forward(self, unit: str) -> tuple[list[float], list[float], list[int]]:
        """The best and second-best score of every prefix, and where its last piece starts."""
        size, lowest = len(unit), float("-inf")
        best, second = [0.0] + [lowest] * size, [lowest] * (size + 1)
        back = [0] * (size + 1)
        score_of, unknown, longest = self.starts.get, self.unknown, self.longest
        for start in range(size):
            one, two = best[start], second[start]
            for end in range(start + 1, (size if size - start < longest else start + longest) + 1):
                own = score_of(unit[start:end], MISSING)
                if own is None:
                    continue
                if own is MISSING:
                    if end > start + 1:
                        break
                    own = unknown
                score, known = one + own, best[end]
                if score > known:
                    other = two + own
                    second[end] = known if known > other else other
                    best[end], back[end] = score, start
                elif score > second[end]:
                    second[end] = score
        return best, second, back

    def n_best(self, unit: str, count: int) -> list[tuple[float, list[int]]]:
        """Up to ``count`` segmentations with their scores, best first."""
        best = self.forward(unit)[0]
        queue, order, found = [(-best[-1], 0, len(unit), 0.0, None)], 0, []
        while queue and len(found) < count:
            _, _, end, done, path = heapq.heappop(queue)
            if end == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((done, ids))
                continue
            for start in range(max(0, end - self.longest), end):
                if piece := self._piece(unit[start:end]):
                    order += 1
                    score = done + piece[0]
                    heapq.heappush(queue, (-(score + best[start]), order, start, score, (piece[1], path)))
        return found

    def _spelt(self, ids: list[int]) -> tuple[bytes, bytes]:
        """Ids as 32-bit integers, and what they decode to."""
        return array("I", ids).tobytes(), b"".join(map(self.pieces.__getitem__, ids))

    def _unit(self, unit: str) -> tuple[float, float, bytes, bytes]:
        """What the second-best segmentation costs, then score, ids and bytes of the best one."""
        if len(self.units) >= CACHED_UNITS:
            self.units.clear()
        best, second, back = self.forward(unit)
        ids, end, whole = [], len(unit), self.scores.get
        while end:
            piece, end = unit[back[end]:end], back[end]
            if known := whole(piece):
                ids.append(known[1])
            else:
                ids += reversed(self._piece(piece)[1])
        ids.reverse()
        self.units[unit] = found = best[-1] - second[-1], best[-1], *self._spelt(ids)
        return found

    def _choices(self, unit: str, count: int) -> list[tuple[float, bytes, bytes]]:
        """Score, ids and bytes of up to ``count`` segmentations, best first."""
        if (unit, count) not in self.choices:
            if len(self.choices) >= CACHED_UNITS:
                self.choices.clear()
            self.choices[unit, count] = [(score, *self._spelt(ids)) for score, ids in self.n_best(unit, count)]
        return self.choices[unit, count]

    def segment(self, text: str, count: int = 1) -> list[tuple[float, bytes, bytes]]:
        """Score, ids and decoded bytes of the ``count`` best segmentations of a text with a space put before it."""
        # The vocabulary's own space sign is spelt in bytes, or it would decode to a space.
        units = UNIT.findall(" " + text)
        known = self.units
        found = [known.get(unit) or self._unit(unit) for unit in units]
        losses, scores, ids, texts = zip(*found)
        total = sum(scores)
        result: list[tuple[float, dict[int, tuple]]] = [(0.0, {})]
        for at, _ in heapq.nsmallest(count - 1, enumerate(losses), key=itemgetter(1)):
            choices = self._choices(units[at], count)
            result = heapq.nsmallest(count, ((loss + choices[0][0] - choice[0], chosen | {at: choice} if i else chosen)
                                             for loss, chosen in result for i, choice in enumerate(choices)),
                                     key=itemgetter(0))
        segmentations = []
        for loss, chosen in result:
            own_ids, own_texts = list(ids), list(texts)
            for at, (_, changed, spelt) in chosen.items():
                own_ids[at], own_texts[at] = changed, spelt
            segmentations.append((total - loss, b"".join(own_ids), b"".join(own_texts)))
        return segmentations

    def encode(self, text: str, count: int = 1) -> list[tuple[float, list[int]]]:
        """Score and ids of the ``count`` best segmentations."""
        return [(score, array("I", ids).tolist()) for score, ids, _ in self.segment(text, count)]

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the space put before it."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=1)
def _segmenter(model_file: str, scores: bytes) -> Segmenter:
    """Kept between the tasks of a worker, with the words it has seen."""
    return Segmenter(model_file, np.frombuffer(scores))


def piece_scores(docs: DataFrame, model_file: str, text_col: str = "text") -> np.ndarray:
    """The log probability of every piece in the model's own encoding of all texts.

    Every task counts its different words and encodes each once; the vocabulary bounds what
    reaches the driver. Half a count is added to each piece.
    """

    def count(batches):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces, units = np.zeros(model.get_piece_size(), np.int64), Counter()

        def encoded():
            # The model puts a space before each unit by itself.
            found = model.encode([unit.removeprefix(" ") for unit in units], num_threads=1)
            times = np.repeat(np.fromiter(units.values(), np.int64), np.fromiter(map(len, found), np.int64))
            np.add.at(pieces, np.fromiter(chain.from_iterable(found), np.int64), times)
            units.clear()

        for batch in batches:
            for text in batch.column(0):
                units.update(UNIT.findall(" " + (text.as_py() or "")))
                if len(units) > CACHED_UNITS:
                    encoded()
        encoded()
        used = np.flatnonzero(pieces)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pieces[used])], names=["piece", "times"])

    counts = docs.select(text_col).mapInArrow(count, "piece long, times long").groupBy("piece").agg(F.sum("times")).collect()
    from sentencepiece import SentencePieceProcessor

    result = np.full(SentencePieceProcessor(model_file=model_file).get_piece_size(), 0.5)
    for piece, times in counts:
        result[piece] += times
    return np.log(result / result.sum())


def segment_documents(docs: DataFrame, tokenizer_dir: str | None = None, count: int = 2, with_ids: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``count`` best segmentations of every whole text, one row each.

    Returns the id, ``rank`` (from 1), ``score``, ``n_pieces``, ``ids_crc32`` (of the little-endian 32-bit
    ids), ``text_sha256`` of the text that the ids decode to and, with ``with_ids``,
    the ``ids``. A null or empty text has the single space piece; a text may have
    fewer than ``count`` segmentations. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = piece_scores(docs, model_file, text_col).tobytes()
    names = [id_col, "rank", "score", "n_pieces", "ids_crc32", "text_sha256"] + ["ids"] * with_ids
    kinds = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32())]

    def run(batches):
        segmenter = _segmenter(model_file, scores)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for rank, (score, ids, restored) in enumerate(segmenter.segment(text.as_py() or "", count), 1):
                    # The space put before the text is not part of it.
                    rows.append((doc, rank, score, len(ids) // 4, zlib.crc32(ids), sha256(memoryview(restored)[1:]).hexdigest(),
                                 array("I", ids).tolist() if with_ids else None))
            if rows:
                columns = list(zip(*rows))[:len(names)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = (f"`{id_col}` long, rank int, score double, n_pieces long, ids_crc32 long, text_sha256 string"
              + ", ids array<int>" * with_ids)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, schema)
