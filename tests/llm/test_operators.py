"""Operators on text corpora against brute-force versions and exact round trips.

All texts, conversations, pages and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import chat, html, imatch, language, minhash, packing, pieces, pii, toxicity, vectors

DOC_SCHEMA = "doc_id long, text string, toxic string, id int, row string"


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, one long, null, empty and very short ones."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("aeioutnrs") for _ in range(5)) for _ in range(400)]
    result = [" ".join(draw.choices(vocabulary, k=draw.randint(20, 90))) for _ in range(40)]
    for text in result[:15]:
        changed = text.split()
        changed[draw.randrange(len(changed))] = "changed"
        result += [" ".join(changed), text.upper()]
    return result + [None, "", " \n", "one", "ONE", "two words", " ".join(draw.choices(vocabulary, k=6000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "x", i, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def shingles(text, size):
    found = word_list(text)
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if len(found) >= size else {tuple(found)} - {()}


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r["doc_id"]: r for r in minhash.near_duplicates(docs, shingle_words=4, tile_shingles=300).collect()}
    sets = [shingles(t, 4) for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i]["kept"] == (component[i] == i) for i in range(len(texts)))


def test_sketch_similarity_concentrates():
    one = np.arange(1000, dtype=np.uint64) * np.uint64(7919)
    sets = np.concatenate([one, one[200:], one[:3]])
    filled = minhash.sketch(sets, np.array([0, 1000, 1800, 1803]))
    assert (filled != np.iinfo(np.uint64).max).all()
    assert abs((filled[0] == filled[1]).mean() - 0.8) < 0.12


def test_packing_holds_every_token_once(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.packed_documents(docs, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] == ends - packed["length"]).all() and ends.max() <= 256
    gaps = []
    for length in sorted(packed["length"], reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 256) - length)
    assert packed["sequence_id"].nunique() == len(gaps)
    for doc, own in packed.sort_values("piece").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0], "<u4")
        assert own["length"].sum() == len(ids)
        for row in own.itertuples():
            assert zlib.crc32(ids[row.start:row.start + row.length].tobytes()) == row.ids_crc32
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_sweep_takes_the_tightest_gap():
    placed = packing.sweep({6: 1, 7: 1, 4: 1, 3: 1}, 10)
    assert {(p[0], p[3], p[5]) for p in placed} == {(7, 0, 0), (6, 1, 0), (4, 1, 6), (3, 0, 7)}


def test_conversations_read_back(spark):
    turns = [(1, 0, "user", r"\### </turn> <turn>x"), (1, 1, "assistant", "a\\b\né"), (2, None, None, None),
             (3, 5, "a\nb", ""), (3, 5, "a\nb", ""), (3, 6, "assistant", "<"), (3, 7, "assistant", "é")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    for row in rows:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row["conv_id"]]
        assert chat.read_turns(row["formatted"]) == own
        learnt = [chat.ESCAPED.sub(r"\1", row["formatted"][s["start"]:s["start"] + s["length"]]) for s in row["loss"]]
        assert learnt == [text for role, text in own if role == "assistant"]


def test_main_text_of_a_page():
    page = ("<head><title>T</title></head><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>A &amp; B</h1><script>var a='<p>';</script><p>First  <b>bold</b>\nline.<p>Last<!-- no --></article>"
            "<div id=comments><p>A reader wrote a fairly long comment here</p></div><footer>End</footer>")
    assert html.main_text(page, html.block_tree()) == "A & B\nFirst bold line.\nLast"
    assert html.main_text("", html.block_tree()) == "" and html.main_text("<p", html.block_tree()) == ""


def test_main_text_of_other_layouts():
    long = "This made-up paragraph is long enough to be read as the text of a page about nothing in particular."
    nav, tree = "<nav><a href=/>Home</a> <a href=/b>More</a></nav>", html.block_tree()
    pages = {
        "<p>Hello world.</p>": "Hello world.",
        f"{nav}<div class='post header-wide'><p>{long}</p><p>{long}</p></div>": f"{long}\n{long}",
        f"{nav}<article><p>{long}</p><p><a href=x>{long}</a></p><p>{long}</p></article>": f"{long}\n{long}\n{long}",
        f"<article><p>{long}</p><div class='search results'><p>{long}</p></div></article>": f"{long}\n{long}",
        f"<article><p>{long}</p></article><div class='site-header'><p>{long}</p></div><div id='post-comments'>{long}</div>": long,
        "<p><a href=x>Only a link</a></p>": "", f"{nav}<footer>{long}</footer>": ""}
    for page, text in pages.items():
        assert html.main_text(page, tree) == text, page


def test_base_spans_of_personal_data(spark):
    texts = ["a@b.c%d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111, 4111 1111 1111 1112", "+1 (017) 555-7713 +1",
             None, "", "é 10.0.0.1", "9" * 40000]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base"]] for r in found.collect()}
    assert spans == {0: [("email", 0, 5), ("email", 5, 11)], 1: [("ip", 0, 7), ("ip", 8, 15)], 2: [("card", 0, 19)],
                     3: [("phone", 0, 17)], 4: [], 5: [], 6: [("ip", 2, 10)], 7: []}


def test_phone_numbers_without_plus_are_proposed(spark):
    """Made-up numbers; the last is a date."""
    texts = ["call 555-123-4567 now", "0049 30 1234567", "(017) 555-7713", "tel 030 1234567", "on 2020-12-31"]
    found = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["id"]: [s["body"] for s in r["candidates"] if s["kind"] == "phone"] for r in found}
    assert spans == {0: ["555-123-4567"], 1: ["0049 30 1234567"], 2: ["(017) 555-7713"], 3: ["030 1234567"], 4: []}


@pytest.mark.parametrize("cell_rows", [256, 0.1, 0.0001])
def test_near_vectors_match_all_pairs(spark, cell_rows):
    """Small cells give the tables that one, sixteen thousand times and very many more rows would have."""
    draw = np.random.default_rng(3)
    base = draw.standard_normal((60, 32))
    near = base[:30] + 0.3 * draw.standard_normal((30, 32))
    table = np.concatenate([base, near, base[:3]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [0.0] * 32), (902, [math.nan] * 32), (903, [])]
    got = {r["vec_id"]: r for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cell_rows=cell_rows).collect()}
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(len(table))] == (links.sum(axis=1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903))


def test_sorted_windows_count_like_all_pairs():
    projected = np.round(np.random.default_rng(2).standard_normal((70, 5)), 1)
    counted = vectors.Windows(projected[20:], 0.5).collisions(projected[:30])
    apart = np.abs(projected[:30, None] - projected[None, 20:])
    assert ((apart < 0.499).sum(axis=2) <= counted).all() and (counted <= (apart < 0.501).sum(axis=2)).all()


def test_cell_tables_grow_slowly():
    copies = [vectors.cell_tables(count, 0.9)[0] for count in (10 ** 4, 10 ** 5, 10 ** 6, 10 ** 7)]
    assert copies == sorted(copies) and copies[-1] < 4 * copies[0]


def test_new_links_keep_earlier_ones():
    root = vectors._joined(np.arange(9), np.array([2, 2, 1, 0]), np.array([5, 6, 7, 8]))
    assert vectors._joined(root, np.array([5, 6]), np.array([7, 8])).tolist() == [0, 0, 0, 3, 4, 0, 0, 0, 0]


def test_chained_vectors_form_one_group(spark):
    """Two arcs on a narrow cone, on which each vector is close to its neighbours only."""
    place = np.delete(np.arange(600), [200, 201, 500, 501])
    turn = np.random.default_rng(5).permutation(place) * (2 * math.pi / 600)
    table = np.stack([np.full(len(turn), 3.0), np.cos(turn), np.sin(turn)], axis=1)
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    cosine = 1 - (1.5 * 2 * math.pi / 600) ** 2 / 20
    links = unit @ unit.T >= cosine
    component = np.arange(len(table))
    while (lower := np.where(links, component, len(table)).min(axis=1)).tolist() != component.tolist():
        component = lower
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vectors.near_vectors(rows.coalesce(1), cosine=cosine).collect()}
    assert len(set(component.tolist())) == 2
    assert [got[i]["component_id"] for i in range(len(table))] == component.tolist()
    assert [got[i]["n_links"] for i in range(len(table))] == (links.sum(axis=1) - 1).tolist()


def test_fingerprints_tell_edits_from_other_texts(docs, texts):
    lexicon = imatch.build_lexicon(docs, most=0.3)
    prints = {r["doc_id"]: r["fingerprint"] for r in imatch.fingerprints(docs, lexicon, ["doc_id"]).collect()}
    assert len(prints) == len(texts) and prints[0] == prints[41]
    pairs = docs.sparkSession.createDataFrame([(prints[i], prints[40 + 2 * i], prints[i + 1]) for i in range(15)], "a string, b string, c string")
    near, other = pairs.select(F.avg(imatch.likeness(F.col("a"), F.col("b"))), F.avg(imatch.likeness(F.col("a"), F.col("c")))).first()
    assert near > 0.6 > 0.3 > other


def test_segmentations_come_in_order_and_decode():
    segmenter = pieces.Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(text):
        return [(piece[0] + score) for n in range(1, len(text) + 1) if (piece := segmenter._piece(text[:n]))
                for score in every(text[n:])] if text else [0.0]

    for text in ("", "the  inn", "▁é\n", " then"):
        found = segmenter.encode(text, 4)
        assert [s for s, _ in found] == pytest.approx(sorted(every(" " + text), reverse=True)[:4])
        assert all(segmenter.decode(ids) == text for _, ids in found)


def test_common_words_stay_whole(spark):
    texts = ["the government said", "The  government", None, "", "governments ▁x\n" * 3] + ["the government of the people"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.segment_documents(docs, with_ids=True).collect()
    segmenter = pieces.Segmenter(model_file)
    assert all(segmenter.decode(r["ids"]) == (texts[r["doc_id"]] or "") and r["n_pieces"] == len(r["ids"]) for r in rows)
    assert all(r["text_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest() for r in rows)
    best = next(r["ids"] for r in rows if r["doc_id"] == 0 and r["rank"] == 1)
    assert [segmenter.pieces[i] for i in best] == [b" the", b" government", b" said"]


def test_language_scores(docs, texts):
    got = {r["doc_id"]: r for r in language.score_texts(docs, chunk_bytes=4000).collect()}
    tokens = [word_list(t) + [None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if zlib.crc32(str(i).encode()) % 5 != 1 for t in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(own), total)


def test_language_scores_do_not_depend_on_chunks(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(f"w{min(int(draw.paretovariate(0.7)), 500)}" for _ in range(100))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r["doc_id"]: r["score"] for r in language.score_texts(docs, chunk_bytes=n).collect()} for n in (1 << 20, 2000))
    assert abs(sum(many.values()) / sum(one.values()) - 1) < 0.0005


def test_language_model_tells_all_contexts_apart(spark):
    """Each of very many words is always followed by the same one, so all such pairs are about as likely."""
    rows = [(i, " ".join(f"a{n} b{n}" for n in range(i % 300 * 100, i % 300 * 100 + 100))) for i in range(3000)]
    scores = [r["score"] for r in language.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sum(scores) / len(scores) > 200 * math.log10(0.3)


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity.score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    held = scores.where("held_out").join(labels.where("toxic is not null"), "doc_id").select("toxic", "predicted").collect()
    assert sum(r["toxic"] == r["predicted"] for r in held) >= 0.93 * len(held)


def test_stems_count_in_all_labelled_rows(spark):
    """Made-up texts: "plain" is common in all, but only one partition holds toxic ones."""
    rows = [(f"nasty plain t{i}", 1) for i in range(40)] + [(f"plain c{i}", 0) for i in range(400)]
    parts = spark.createDataFrame(rows, "text string, toxic int").coalesce(1)
    found = {stem: (toxic, other) for stem, toxic, other in toxicity.learn_stems(parts)}
    assert found["nasty$"] == (40, 0) and "plain$" not in found
    counts = spark.createDataFrame(rows, "text string, toxic int").repartition(8, "toxic").mapInArrow(
        toxicity._stem_counts, "stem string, toxic long, other long")
    assert counts.where("stem = 'plain$'").agg(F.sum("toxic"), F.sum("other")).first() == (40, 400)


def test_toxicity_learns_from_every_labelled_row(spark, monkeypatch):
    """Made-up texts, more than a small share of a large corpus would hold."""
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 9 == 0).cast("int").alias("toxic"))
    taught = []
    monkeypatch.setattr(toxicity, "learn_stems", lambda labelled, *_, **__: taught.append(labelled.count()) or [])
    toxicity.score_toxicity(docs, labels)
    assert taught[0] == labels.where(~toxicity.is_held_out()).count() > 20_000


def test_toxicity_without_labels(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels).collect()} == {0.0}
