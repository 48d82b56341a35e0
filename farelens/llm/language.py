"""A hierarchical Pitman-Yor language model over the words of a corpus.

The next word comes from the restaurant of its context, the word before; all
context restaurants share one parent, which draws from a uniform base over the
known words and one unknown word. Seatings are sampled by Gibbs sweeps of the
Chinese-restaurant process, and the counts they leave are averaged into the
predictive probabilities that score texts.

Words are dealt to parts by ranges of their hashes. A part seats all customers of
its words, in every restaurant. A word seen once after its context has one
table there for good, so only pairs seen more often are seated anew. Between sweeps
a part tells how many tables these have in each context and gets back the
context's tables over all parts: every sweep seats with whole totals.

Texts are read once, in chunks of about equal bytes. A chunk asks for each of its
different (word, context) pairs once, in sorted order, and gets plain arrays of
answers in the same order, so neither tokens nor the vocabulary are ever
joined row by row. Chunks and parts hold a fixed amount of text whatever the size of the
corpus, and send each other nothing where they share no words.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.text import mix, words
from farelens.session import new_run_path

CHUNK_BYTES = 1 << 23
SWEEPS, BURN_IN = 5, 2
DISCOUNTS = (0.6, 0.8)
STRENGTHS = (10.0, 10.0)

# What parts and chunks tell each other: arrays for ``part``, from or about ``peer``.
MESSAGE = "kind string, part long, peer long, data array<binary>, totals array<long>"

_LOW = (1 << 32) - 1
# Words are told apart by the first 48 bits of their hashes; the rest would only take room.
_KEPT = np.uint64(((1 << 48) - 1) << 16)
_END = mix(np.array([7], dtype=np.uint64))[0] & _KEPT


def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's place among the different values, and these in order."""
    return pd.factorize(values, sort=True)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different words in order, each token's place among them, and the tokens of each text, an end included."""
    hashes, lengths = [], []
    for part in words(texts):
        hashes.append(np.insert(part.hashes & _KEPT, part.bounds[1:], _END))
        lengths.append(np.diff(part.bounds) + 1)
    place, names = _places(np.concatenate(hashes))
    return names, place, np.concatenate(lengths)


def _pairs(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the different pairs, and these in order.

    A pair holds the word's place in its upper half and that of the word before in its lower.
    """
    # The last token is an end, which also comes before the first text.
    return _places((place << 32) | np.roll(place, 1))


def _planes(values: np.ndarray) -> bytes:
    """An array byte plane by byte plane, compressed, after its size in bytes."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _from_planes(data: bytes, kind) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def _steps(values: np.ndarray) -> bytes:
    """Mostly rising unsigned integers as differences."""
    return _planes(np.diff(values, prepend=values.dtype.type(0)))


def _from_steps(data: bytes, kind) -> np.ndarray:
    return np.cumsum(_from_planes(data, kind), dtype=kind)


def _cut(names: np.ndarray, parts: int) -> np.ndarray:
    """Where the sorted words of each part begin; parts are equal ranges of word hashes."""
    limits = np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(names, limits), len(names))


def _messages(rows: list[tuple]) -> pa.Table:
    kind, part, peer, data, totals = zip(*rows) if rows else [()] * 5
    return pa.table({"kind": pa.array(kind, pa.string()), "part": pa.array(part, pa.int64()), "peer": pa.array(peer, pa.int64()),
                     "data": pa.array(data, pa.list_(pa.binary())), "totals": pa.array(totals, pa.list_(pa.int64()))})


def _by_kind(table: pa.Table) -> dict[str, list[tuple[int, list[bytes]]]]:
    """The peers and arrays of a part's messages, in order of peers."""
    found: dict[str, list[tuple[int, list[bytes]]]] = {}
    table = table.sort_by([("peer", "ascending")])
    for kind, peer, data in zip(*(table.column(c).to_pylist() for c in ("kind", "peer", "data"))):
        found.setdefault(kind, []).append((peer, data))
    return found


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating so many customers of one dish each.

    ``fresh`` is the weight of a new table. The first 32 customers sit down one by
    one, later ones in groups of a sixteenth of those seated.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = 1 if seated < 32 else seated // 16
        arriving = np.minimum(group, customers[active] - seated)
        chance = fresh[active] / (fresh[active] + seated - discount * tables[active])
        tables[active] += rng.binomial(arriving, np.clip(chance, 0.0, 1.0))
        seated += group
        active = active[customers[active] > seated]
    return tables


def sweep(single: np.ndarray, word: np.ndarray, counts: np.ndarray, tables: np.ndarray, top: np.ndarray,
          in_context: np.ndarray, totals: tuple[int, int, int], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat all customers anew: the tables of each pair seen more than once, and of each word in the parent.

    ``single`` has the number of each word's other pairs; ``word``, ``counts``, ``tables`` and
    ``in_context`` (tables in the pair's context) belong to the pairs. ``totals`` are the known
    words, the parent's customers and its tables, all over the whole corpus.
    """
    known, customers, all_top = totals
    fresh = (STRENGTHS[0] + DISCOUNTS[0] * all_top) / (known + 1)
    chance = (_served(single, word, tables) - DISCOUNTS[0] * top + fresh) / (STRENGTHS[0] + customers)
    tables = seat(counts, (STRENGTHS[1] + DISCOUNTS[1] * in_context) * chance[word], DISCOUNTS[1], rng)
    return tables, seat(_served(single, word, tables).astype(np.int64), np.full(len(single), fresh), DISCOUNTS[0], rng)


def _served(single: np.ndarray, word: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Each word's customers in the parent: its tables over all contexts."""
    return single + np.bincount(word, weights=tables, minlength=len(single))


def _read(chunk_bytes: int):
    """Read texts in chunks: each token's place among the chunk's different words, these, and what is known of each text."""

    def run(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            cut = np.cumsum(sizes + 16) // chunk_bytes
            starts = np.flatnonzero(np.diff(cut, prepend=-1))
            for begin, end in zip(starts, np.append(starts[1:], len(cut))):
                chunk += 1
                ids, texts, learn = (batch.column(i).slice(begin, end - begin) for i in range(3))
                names, place, lengths = _tokens(texts)
                yield from _messages([("text", 0, chunk, [
                    _planes(place.astype(np.uint32)), _planes(lengths.astype(np.uint32)), _planes(pc.fill_null(ids, 0).to_numpy()),
                    _planes(ids.is_valid().to_numpy(zero_copy_only=False)), _steps(names), _planes(learn.to_numpy(zero_copy_only=False))], None)]).to_batches()

    return run


def _ask(parts: int):
    """Each chunk's different pairs with their training counts, by part."""

    def run(batches):
        for batch in batches:
            for chunk, data in zip(batch.column(2).to_pylist(), batch.column(3)):
                place, lengths, _, _, names, learn = data.as_py()
                names, lengths = _from_steps(names, np.uint64), _from_planes(lengths, np.uint32)
                token, pairs = _pairs(_from_planes(place, np.uint32).astype(np.int64))
                trained = np.bincount(token, weights=np.repeat(_from_planes(learn, np.bool_), lengths), minlength=len(pairs)).astype(np.uint32)
                per_word = np.bincount(pairs >> 32, minlength=len(names)).astype(np.uint32)
                before, cuts = names[pairs & _LOW], _cut(names, parts)
                ends = np.searchsorted(pairs, cuts << 32)
                rows = [("ask", i, chunk, [_steps(names[a:b]), _planes(per_word[a:b]), _steps(before[c:d]), _planes(trained[c:d])], None)
                        for i, (a, b, c, d) in enumerate(zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:])) if b > a]
                yield from _messages(rows).to_batches()

    return run


def _sums(kind: str, part: int, parts: int, contexts: np.ndarray, sums: np.ndarray) -> list[tuple]:
    """Tables in each context, for the part that the context belongs to as a word."""
    cuts = _cut(contexts, parts)
    return [(kind, i, part, [_steps(contexts[a:b]), _planes(sums[a:b].astype(np.uint32))], None)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _seated(part: int, parts: int, contexts: np.ndarray, context: np.ndarray, single: np.ndarray, word: np.ndarray,
            tables: np.ndarray, top: np.ndarray, trained: int) -> list[tuple]:
    """A part's seating, and the tables of pairs seen more than once in each of their contexts."""
    totals = [trained, len(single), int(single.sum() + tables.sum()), int(top.sum())]
    sums = np.bincount(context, weights=tables, minlength=len(contexts))
    return [("seats", part, part, [_planes(tables.astype(np.uint32)), _planes(top.astype(np.uint32))], totals),
            *_sums("sums", part, parts, contexts, sums)]


def _gather(parts: int):
    """A part's trained pairs, where each chunk finds its own among them, and one table per pair to begin with."""

    def run(table: pa.Table) -> pa.Table:
        part, asked = table.column("part")[0].as_py(), _by_kind(table)["ask"]
        own = [_from_steps(data[0], np.uint64) for _, data in asked]
        word, names = _places(np.concatenate(own))
        repeats, trained = (np.concatenate([_from_planes(data[i], np.uint32) for _, data in asked]) for i in (1, 3))
        before = np.concatenate([_from_steps(data[2], np.uint64) for _, data in asked])
        context, contexts = _places(before)
        pair, pairs = _places((np.repeat(word, repeats) << 32) | context)
        counts = np.bincount(pair, weights=trained, minlength=len(pairs)).astype(np.int64)
        known = np.flatnonzero(counts)
        heads, word_of = np.unique(pairs[known] >> 32, return_inverse=True)
        # Pairs and words that were not trained on have the place after the last.
        pair_at, word_at = np.full(len(pairs), len(known), np.uint32), np.full(len(names), len(heads), np.uint32)
        pair_at[known], word_at[heads] = np.arange(len(known)), np.arange(len(heads))
        rows, a, c = [], 0, 0
        for (chunk, data), names_asked in zip(asked, own):
            b = a + len(names_asked)
            d = c + int(repeats[a:b].sum())
            rows.append(("places", part, chunk, [_steps(pair_at[pair[c:d]]), _steps(word_at[word[a:b]])], None))
            a, c = b, d
        counts, context = counts[known], pairs[known] & _LOW
        several = counts > 1
        single = np.bincount(word_of[~several], minlength=len(heads))
        used, in_used = np.unique(context[several], return_inverse=True)
        alone, times = np.unique(context[~several], return_counts=True)
        rows += [("words", part, part, [_steps(names[heads]), _planes(word_of.astype(np.uint32)), _planes(counts.astype(np.uint32))], None),
                 ("several", part, part, [_planes(single.astype(np.uint32)), _planes(word_of[several].astype(np.uint32)), _planes(in_used.astype(np.uint32)),
                                          _planes(counts[several].astype(np.uint32)), _steps(contexts[used])], None)]
        return _messages(rows + _sums("single", part, parts, contexts[alone], times) + _seated(
            part, parts, contexts[used], in_used, single, word_of[several], np.ones(several.sum()), np.ones(len(heads)), int(counts.sum())))

    return run


def _added(messages: list[tuple[int, list[bytes]]]) -> tuple[np.ndarray, np.ndarray]:
    """The contexts of several messages in order, and their tables added up."""
    place, names = _places(np.concatenate([_from_steps(data[0], np.uint64) for _, data in messages] or [np.zeros(0, np.uint64)]))
    tables = np.concatenate([_from_planes(data[1], np.uint32) for _, data in messages] or [np.zeros(0)])
    return names, np.bincount(place, weights=tables, minlength=len(names))


def _once(table: pa.Table) -> pa.Table:
    """The tables of pairs seen once in each context of a part, over all parts."""
    names, tables = _added(_by_kind(table)["single"])
    part = table.column("part")[0].as_py()
    return _messages([("alone", part, part, [_steps(names), _planes(tables.astype(np.uint32))], None)])


def _total(table: pa.Table) -> pa.Table:
    """The tables of a part's words as contexts, over all parts, for each part that has some."""
    part, found = table.column("part")[0].as_py(), _by_kind(table)
    names, tables = _added(found.get("alone", []) + found.get("sums", []))
    return _messages([("totals", peer, part, [_planes(tables[np.searchsorted(names, _from_steps(data[0], np.uint64))])], None)
                      for peer, data in found.get("sums", [])])


def _tables(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return _from_planes(data[0], np.uint32).astype(float), _from_planes(data[1], np.uint32).astype(float)


def _sweep(parts: int, number: int, totals: tuple[int, int, int]):
    """Seat one part's customers from its last seating and the totals of its contexts."""

    def run(table: pa.Table) -> pa.Table:
        part, found = table.column("part")[0].as_py(), _by_kind(table)
        data = found["several"][0][1]
        single, word, context, counts = (_from_planes(d, np.uint32).astype(np.int64) for d in data[:4])
        in_context = np.concatenate([_from_planes(d[0], float) for _, d in found.get("totals", [])] or [np.zeros(0)])
        tables, top = sweep(single, word, counts, *_tables(found["seats"][0][1]), in_context[context], totals, np.random.default_rng([number, part]))
        return _messages(_seated(part, parts, _from_steps(data[4], np.uint64), context, single, word, tables, top, 0))

    return run


def _answer(sweeps: int):
    """What each chunk needs of one part's pairs and words, averaged over the kept sweeps."""

    def run(table: pa.Table) -> pa.Table:
        part, found = table.column("part")[0].as_py(), _by_kind(table)
        heads, word_of, counts = (read(data, kind) for read, data, kind in zip(
            (_from_steps, _from_planes, _from_planes), found["words"][0][1], (np.uint64, np.uint32, np.uint32)))
        tables, top = np.ones(len(counts)), np.zeros(len(heads))
        kept = [_tables(data) for _, data in found["seats"]]
        tables[counts > 1] = sum(t for t, _ in kept) / sweeps
        top += sum(t for _, t in kept) / sweeps
        pair, word, seen, shown = np.zeros(len(counts) + 1, np.float32), *np.zeros((3, len(heads) + 1))
        pair[:-1] = counts - DISCOUNTS[1] * tables
        word[:-1] = np.bincount(word_of, weights=tables, minlength=len(heads)) - DISCOUNTS[0] * top
        seen[:-1] = np.bincount(word_of, weights=counts, minlength=len(heads))
        for kind, times in (("alone", 1), ("sums", sweeps)):
            names, sums = _added(found.get(kind, []))
            shown[np.searchsorted(heads, names)] += sums / times
        rows = []
        for chunk, (pairs, own) in found["places"]:
            own = _from_steps(own, np.uint32)
            rows.append(("answer", part, chunk, [_planes(pair[_from_steps(pairs, np.uint32)]), *(_planes(v[own].astype(np.float32)) for v in (word, seen, shown))], None))
        return _messages(rows)

    return run


def _score(trained: int, distinct: int, customers: float, tables: float):
    """Score one chunk's texts from the answers to its pairs."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending")])
        kinds, data = table.column("kind").to_pylist(), table.column("data").to_pylist()
        text = data[kinds.index("text")]
        place, lengths, ids, valid = (_from_planes(d, kind) for d, kind in zip(text, (np.uint32, np.uint32, np.int64, np.bool_)))
        token, pairs = _pairs(place.astype(np.int64))
        answers = [d for kind, d in zip(kinds, data) if kind == "answer"]
        pair, word, seen, shown = (np.concatenate([_from_planes(d[i], np.float32) for d in answers]).astype(float) for i in range(4))
        head, context = pairs >> 32, pairs & _LOW
        parent = (word + (STRENGTHS[0] + DISCOUNTS[0] * tables) / (distinct + 1)) / (STRENGTHS[0] + customers)
        # Each time a word is seen, one word or end follows: a context has as many customers.
        chance = (pair + (STRENGTHS[1] + DISCOUNTS[1] * shown[context]) * parent[head]) / (STRENGTHS[1] + seen[context])
        plain = (seen + 0.5) / (trained + 0.5 * (distinct + 1))
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        return pa.table({
            "id": pa.array(ids, mask=~valid), "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat((seen > 0)[place].astype(np.int64), starts), "train_tokens": np.full(len(lengths), trained),
            "base_score": np.add.reduceat(np.log10(plain)[place], starts), "score": np.add.reduceat(np.log10(chance)[token], starts)})

    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: int = 1,
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Train on the rows that are not held out and score every whole text.

    A row is held out if the crc32 of its id as text is ``held_out`` modulo 5. Returns
    the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (under the model). A null text counts as empty and has
    one token. Repeated rows are trained on and scored each; rows without an id are
    trained on. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    out = F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == held_out, F.lit(False))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select("id", "text", (~out).alias("learn"))
    parts = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes))
    path = new_run_path(spark, "language_model")

    def stored(messages: DataFrame, name: str):
        """Write messages once; gives those of one kind."""
        messages.write.partitionBy("kind").parquet(f"{path}/{name}")
        written = spark.read.schema(MESSAGE).parquet(f"{path}/{name}").select(messages.columns)
        return lambda kind: written.where(F.col("kind") == kind)

    def numbers(seats: DataFrame) -> list[int]:
        """Trained tokens, known words, and the parent's customers and tables."""
        return [n or 0 for n in seats.agg(*(F.sum(F.col("totals")[i]) for i in range(4))).first()]

    def by_part(*messages: DataFrame):
        return reduce(DataFrame.union, messages).groupBy("part")

    read = stored(texts.mapInArrow(_read(chunk_bytes), MESSAGE), "texts")("text")
    first = last = stored(by_part(read.mapInArrow(_ask(parts), MESSAGE)).applyInArrow(_gather(parts), MESSAGE), "start")
    alone = stored(by_part(first("single")).applyInArrow(_once, MESSAGE), "once")("alone")
    totals, kept = [numbers(last("seats"))], []
    for number in range(SWEEPS):
        in_context = by_part(alone, last("sums")).applyInArrow(_total, MESSAGE)
        last = stored(by_part(first("several"), last("seats"), in_context).applyInArrow(_sweep(parts, number, tuple(totals[-1][1:])), MESSAGE),
                      f"sweep{number}")
        totals.append(numbers(last("seats")))
        if number >= BURN_IN:
            kept += [last("seats"), last("sums")]
    trained, distinct, _, _ = totals[0]
    customers, tables = (sum(t[i] for t in totals[BURN_IN + 1:]) / (SWEEPS - BURN_IN) for i in (2, 3))
    answers = by_part(first("words"), first("places"), alone, *kept).applyInArrow(_answer(SWEEPS - BURN_IN), MESSAGE)
    scored = read.withColumn("data", F.slice("data", 1, 4)).union(answers).groupBy("peer").applyInArrow(
        _score(trained, distinct, customers, tables), "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
