"""Toxicity scores by weak supervision.

Word stems that are much more frequent in documents labelled toxic become
lexicon voters; shouting and runs of exclamation marks are pattern voters. A
generative label model estimates from the votes of the whole corpus how often
each voter fires on toxic and on other documents and which voters repeat each
other, and turns the votes of a document into a posterior label. A logistic
regression over the stems learns these posterior labels and scores every
document.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import _stored
from farelens.session import bounded_broadcast

BROADCAST_ROWS = 1_000_000
# Different stems that a task counts before it passes the counts on.
STEMS_HELD = 200_000
STEMS = 400
VOTERS = 40
CHANCE_STEMS = 5
STEM_LENGTHS = range(4, 9)
PATTERNS = {"(shouting)": re.compile(r"[A-ZÀ-Þ]{4}"), "(exclaiming)": re.compile(r"!!")}
PATTERN_REPEATS = 5

_LETTERS = re.compile(r"[^\W\d_]+")


def distinct_words(text: str) -> set[str]:
    """The different runs of letters in a text, in lower case."""
    rough = set(text.lower().split())
    found = set(filter(str.isalpha, rough))
    for mixed in rough - found:
        found.update(_LETTERS.findall(mixed))
    return found


def stems(text: str, starts: set[str] | None = None) -> set[str]:
    """The stems of a text's words, of those only that begin like ``starts`` if given.

    Stems are the whole word, marked by a final ``$``, and its beginnings of 4 to 8
    letters, which catch endings; ``+`` follows a beginning that several
    different words share.
    """
    once, more = set(), set()
    for word in distinct_words(text):
        if starts is None or word[:4] in starts:
            once.add(word + "$")
            for stem in (word[:n] for n in STEM_LENGTHS if n <= len(word)):
                (more if stem in once else once).add(stem)
    return once.union(stem + "+" for stem in more)


def is_held_out(id_col: str = "doc_id", remainder: int = 0):
    """Whether a row is kept from learning: crc32 of its id as text, modulo 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == remainder, F.lit(False))


def _stem_counts(batches):
    """Of each stem, in how many toxic and other documents of these batches it occurs, in one or more rows."""
    found = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found[toxic].update(stems(text or ""))
            if len(found[toxic]) > STEMS_HELD:
                yield _count_rows(*found)
                found = Counter(), Counter()
    yield _count_rows(*found)


def _count_rows(other: Counter, toxic: Counter) -> pa.RecordBatch:
    names = list(other.keys() | toxic.keys())
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()),
         pa.array([other[n] for n in names], pa.int64())], names=["stem", "toxic", "other"])


def learn_stems(labelled: DataFrame, count: int = STEMS, by_chance: bool = False) -> list[tuple[str, int, int]]:
    """Stems that mark toxic documents, strongest first, with their document counts.

    ``labelled`` has text and toxic (0 or 1). A stem must be at least ten times as
    frequent in toxic documents as elsewhere, by more than chance: very many stems
    are tried, so the log-likelihood ratio has to exceed what about CHANCE_STEMS of
    them reach by luck. With ``by_chance`` the ratio only ranks the stems.
    Copies of a text count once.

    Toxic documents are counted first. Elsewhere only those stems are counted that
    could still exceed chance, which are few, so all labelled documents can take part.
    """
    labelled = _stored(labelled.dropDuplicates(["text", "toxic"]).select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    share = toxic / (toxic + other)

    def counted(side: int) -> DataFrame:
        return labelled.where(F.col("toxic") == side).mapInArrow(_stem_counts, "stem string, toxic long, other long")

    on_toxic = _stored(counted(1).groupBy("stem").agg(F.sum("toxic").alias("toxic")))
    chance = math.log(on_toxic.count() / CHANCE_STEMS + 1)
    if not by_chance:
        on_toxic = on_toxic.where(F.col("toxic") * -math.log(share) > chance)
    elsewhere = (counted(0).join(bounded_broadcast(on_toxic.select("stem"), BROADCAST_ROWS), "stem", "left_semi")
                 .groupBy("stem").agg(F.sum("other").alias("other")))
    summed = on_toxic.join(elsewhere, "stem", "left").na.fill(0, ["other"])
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
    rows = F.col("toxic") + F.col("other")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (rows * share))
                + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (rows * (1 - share)))).otherwise(0.0))
    frequent = summed.withColumn("odds", odds)
    if by_chance:
        best = frequent.where("odds > 0").orderBy(F.desc(surprise), "stem").limit(count)
    else:
        best = (frequent.where((F.col("odds") > math.log(10)) & (surprise > chance))
                .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "stem").limit(count))
    return [(r["stem"], r["toxic"], r["other"]) for r in best.collect()]


def find_stems(docs: DataFrame, known: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the ``found`` stems and patterns of every whole text."""
    wanted = set(known)
    starts = {s.rstrip("$+")[:4] for s in known}

    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                own = [name for name, pattern in PATTERNS.items() if len(pattern.findall(text)) >= PATTERN_REPEATS]
                found.append(sorted(own + [stem for stem in stems(text, starts) if stem in wanted]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))],
                                             names=["id", "found"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, found array<string>")


def choose_voters(known: list[tuple[str, int, int]], count: int = VOTERS) -> list[str]:
    """The strongest stems of which none begins another, and the patterns."""
    chosen: list[str] = []
    for stem, _, _ in known:
        bare = stem.rstrip("$+")
        if len(chosen) < count and not any(bare.startswith(c) or c.startswith(bare) for c in (x.rstrip("$+") for x in chosen)):
            chosen.append(stem)
    return chosen + list(PATTERNS)


SILENT = "(no vote)"


class LabelModel:
    """How often each voter fires on toxic and on other documents, and its weight.

    Rates start from the labelled rows and are refined by expectation
    maximisation over the counted vote patterns of all documents, in which the
    labelled rows and the whole corpus weigh alike. A silent voter
    abstains: stems of one language say nothing about texts in another. Only
    the silence of all voters counts as a vote of its own. Of voters that
    fire together more often than their rates explain, the most frequent keeps its
    full weight and the others count half.
    """

    def __init__(self, toxic: int, other: int, rates: dict[str, tuple[float, float]]):
        """``toxic`` and ``other`` count the labelled rows that the first ``rates`` come from."""
        self.labelled, self.rates = dict(rates), rates
        self.prior = (toxic + 1) / (toxic + other + 10)
        self.weights = dict.fromkeys(rates, 1.0)

    def posterior(self):
        """The probability that a document with the column ``votes`` is toxic."""
        odds = {v: self.weights[v] * math.log(toxic / other) for v, (toxic, other) in self.rates.items()}
        table = F.create_map(*(F.lit(x) for pair in odds.items() for x in pair))
        start = F.lit(math.log(self.prior / (1 - self.prior)))
        return 1 / (1 + F.exp(-F.aggregate("votes", start, lambda total, v: total + table[v])))

    def refine(self, patterns: DataFrame, steps: int = 2) -> None:
        """``patterns`` has the distinct ``votes`` with their ``count`` over all documents."""
        for _ in range(steps):
            fired = (patterns.withColumn("p", self.posterior() * F.col("count"))
                     .select("p", "count", F.explode(F.concat("votes", F.array(F.lit("")))).alias("voter"))
                     .groupBy("voter").agg(F.sum("p").alias("toxic"), F.sum("count").alias("all")).collect())
            sums = {r["voter"]: (r["toxic"], r["all"]) for r in fired}
            toxic, every = sums.pop("", (0.0, 0))
            self.prior = min(0.9, max(1e-4, (toxic + 1) / (every + 10)))
            for voter, (on_labelled, off_labelled) in self.labelled.items():
                on_toxic, total = sums.get(voter, (0.0, 0))
                self.rates[voter] = ((on_labelled + (on_toxic + 0.1) / (toxic + 1)) / 2,
                                     (off_labelled + (total - on_toxic + 0.1) / (every - toxic + 10)) / 2)
        together = (patterns.withColumn("p", self.posterior() * F.col("count"))
                    .select("p", F.explode("votes").alias("one"), "votes")
                    .select("p", "one", F.explode("votes").alias("two")).where("one < two")
                    .groupBy("one", "two").agg(F.sum("p").alias("n")).collect())
        repeats = {voter: set() for voter in self.rates}
        for row in together:
            one, two = self.rates[row["one"]][0] * toxic, self.rates[row["two"]][0] * toxic
            if row["n"] > 5 and row["n"] > 0.8 * min(one, two) and row["n"] > 3 * one * two / max(toxic, 1):
                repeats[row["one"]].add(row["two"])
                repeats[row["two"]].add(row["one"])
        full: set[str] = set()
        for voter in sorted(self.rates, key=lambda v: -self.rates[v][0]):
            if not repeats[voter] & full:
                full.add(voter)
        self.weights = {voter: 1.0 if voter in full else 0.5 for voter in self.rates}


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: the id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` has the id and ``toxic`` (0, 1 or null). Labels of held-out rows are never
    read; all others train the stems and the classifier. Only the text is an input of the score.
    Null and empty texts get the score of a text without any stem. Repeated rows
    are scored alike. If the labels are too few to tell any stem from chance, the likeliest
    stems still rank the documents, but all scores stay below 0.5 and none is predicted
    to be toxic; without any toxic label every score is 0.
    """
    known_ids = _stored(labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull() & ~is_held_out(id_col))
                        .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max("toxic").cast("int").alias("toxic")))
    known_ids = bounded_broadcast(known_ids, BROADCAST_ROWS)
    labelled = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(known_ids, "id")
    known = learn_stems(labelled)
    certain = bool(known)
    known = known or learn_stems(labelled, VOTERS, by_chance=True)
    held_out = is_held_out("id").alias("held_out")
    if not known:
        return docs.select(F.col(id_col).cast("long").alias("id")).select(
            F.col("id").alias(id_col), held_out, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    vocabulary = [stem for stem, _, _ in known] + list(PATTERNS)
    found = _stored(find_stems(docs, vocabulary, id_col, text_col))

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    start = {s: ((t + 0.1) / (toxic + 1), (o + 0.1) / (other + 10)) for s, t, o in known}
    voters = choose_voters(known)
    model = LabelModel(toxic, other,
                       {v: start.get(v, (0.05, 0.05)) for v in voters} | {SILENT: (0.1, 0.9)})
    fired = F.array_intersect("found", F.array(*map(F.lit, voters)))
    votes = F.when(F.size(fired) > 0, fired).otherwise(F.array(F.lit(SILENT))).alias("votes")
    model.refine(_stored(found.select(votes).groupBy("votes").count()))

    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="found", outputCol="features")
    taught = found.join(known_ids, "id").select("found", votes)
    taught = taught.groupBy("found", "votes").count().withColumn("p", model.posterior())
    taught = taught.select("found", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("p") * F.col("count")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), ((1 - F.col("p")) * F.col("count")).alias("weight")))).alias("side"))
    taught = _stored(counted.transform(taught.select("found", "side.label", "side.weight").where("weight > 1e-6").coalesce(12)))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30, standardization=False).fit(taught)
    score = vector_to_array("probability")[1] * (1.0 if certain else 0.49)
    return (fitted.transform(counted.transform(found)).select(F.col("id").alias(id_col), held_out, score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
