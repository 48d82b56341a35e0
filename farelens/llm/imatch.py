"""Document fingerprints from terms of medium document frequency (I-Match).

Very frequent terms say nothing about a document and very rare ones are often
slips, so only terms within a band of inverse document frequency form the
lexicon. Each slot of a fingerprint covers a random subset of the lexicon and
hashes the document's distinct terms in it. The subsets come in levels from the whole
lexicon to one term in 256, so some slots survive small edits of long
and of short texts alike. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.session import bounded_broadcast

LEAST_SHARE, MOST_SHARE = 0.001, 0.1
LEVELS, SLOTS = 4, 8
BROADCAST_ROWS = 1_000_000


def _terms(text: str) -> Column:
    """Hashes of the distinct terms of a text: runs without white space, in lower case."""
    parts = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"))
    return F.transform(F.array_remove(parts, ""), lambda term: F.xxhash64(term))


def build_lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE,
                  most: float = MOST_SHARE) -> DataFrame:
    """Terms that occur in a share of ``least`` to ``most`` of all documents, and in two at least.

    With T distinct terms in the average document there are at most T / ``least``
    such terms, however large the corpus. Each has its hash ``term`` and, per level,
    the ``slot`` whose subset it belongs to, if any.
    """
    total = docs.count()
    counts = docs.select(F.explode(_terms(text_col)).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(2, least * total), max(2, most * total)))
    slots = {f"slot{level}": F.pmod(F.xxhash64("term", F.lit(level)), F.lit(SLOTS * 4 ** level)) for level in range(1, LEVELS + 1)}
    return band.select("term", *(F.when(s < SLOTS, s).otherwise(-1).cast("int").alias(name) for name, s in slots.items()))


def fingerprints(docs: DataFrame, lexicon: DataFrame, key: list[str], text_col: str = "text") -> DataFrame:
    """The ``key`` columns and ``fingerprint`` of every whole text.

    The fingerprint joins one hexadecimal hash per slot by dots; a slot is empty
    if the text has no term of its subset. Combining the hashes of distinct
    terms by exclusive or gives each set of terms one hash, in any order of terms.
    Texts without any lexicon term are fingerprinted by all their terms. Null
    counts as empty. Rows that agree in ``key`` should have equal texts.
    """
    words = docs.select(*key, F.explode_outer(_terms(text_col)).alias("term"))
    known = words.join(bounded_broadcast(lexicon.withColumn("listed", F.lit(True)), BROADCAST_ROWS, materialize=True),
                       "term", "left")
    inside = F.when(F.col("listed"), F.xxhash64("term", F.lit(99)))
    slots = [F.bit_xor(inside)] + [F.bit_xor(F.when(F.col(f"slot{level}") == slot, inside))
                                   for level in range(1, LEVELS + 1) for slot in range(SLOTS)]
    sums = known.groupBy(*key).agg(F.bit_xor("term").alias("every"), *(s.alias(f"s{i}") for i, s in enumerate(slots)))
    first = F.coalesce(F.col("s0"), F.xxhash64("every"))
    parts = [F.coalesce(F.right(F.lpad(F.hex(c), 16, "0"), F.lit(8)), F.lit(""))
             for c in (first, *(F.col(f"s{i}") for i in range(1, len(slots))))]
    return sums.select(*key, F.concat_ws(".", *parts).alias("fingerprint"))


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal).

    Uses the sparsest level of which half the slots have terms: there the share of
    agreeing slots estimates the share of lexicon terms that both texts have.
    """
    left, right = F.split(one, r"\."), F.split(two, r"\.")
    result = F.lit(0.0)
    for level in range(1, LEVELS + 1):
        at = 2 + (level - 1) * SLOTS
        pairs = F.arrays_zip(F.slice(left, at, SLOTS).alias("a"), F.slice(right, at, SLOTS).alias("b"))
        used = F.filter(pairs, lambda p: (p["a"] != "") | (p["b"] != ""))
        equal = F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used)
        result = F.when(F.size(used) >= (SLOTS // 2 if level > 1 else 1), equal).otherwise(result)
    return F.when(one == two, 1.0).otherwise(result)
