"""Personal data in texts: strict base patterns plus spans chosen by boosted trees.

The base patterns find e-mail addresses, IP addresses, payment cards and phone
numbers with their checks. Looser generators propose further candidates, such as
spelt-out e-mail signs or numbers with unusual separators. Gradient-boosted trees
judge them by format and context, and calibrated thresholds decide which of them
are added. Everything runs as DataFrame and MLlib expressions.

The trees learn from the corpus itself: base spans, as they stand and rewritten
in the looser notations, are positive; candidates that fail the checks are not.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import _stored
from farelens.session import bounded_broadcast

KINDS = ("email", "ip", "card", "phone")

# A match starts where its first run of characters starts or where the previous
# match ended; saying so keeps the search linear on very long runs.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:\(at\)|\[at\]|\{at\})\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?(?:\(dot\)|\[dot\]|\{dot\})\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[./_\x20-]{1,3}[0-9]{4}){3}(?![0-9])",
    # Groups of 3, 3 and 4 digits, or any groups after a country code with 00 or an area code with 0.
    "phone": r"(?<![0-9])(?:(?:00[0-9]{1,3}[\x20./-]?)?\(?[0-9]{3}\)?[\x20./-]{0,2}[0-9]{3}[\x20./-][0-9]{4}"
             r"|(?:00[1-9][0-9]{0,2}[\x20./-]{0,2}\(?[0-9]{1,5}\)?|\(?0[1-9][0-9]{0,4}\)?)(?:[\x20./-]{1,2}[0-9]{2,8}){1,4})(?![0-9])",
}
CONTEXT = 24
CONTEXT_WORDS = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|pay|account",
                 "phone": "tel|phone|call|mobile|fax"}
BROADCAST_ROWS = 200_000
PRECISION = 0.95
FEATURES = ["kind_code", "length", "digits", "groups", "letters", "luhn", "small_parts", "glued_before", "glued_after",
            "hinted", "separators"]


SPAN = "array<struct<kind:string,start:int,end:int,body:string,before:string,after:string>>"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Matches with their position in code points, found from the texts between them."""
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    bodies = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["body"])
        context = F.least(F.lit(CONTEXT), begin)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["body"].alias("body"),
                        F.substring(text, begin - context + 1, context).alias("before"),
                        F.substring(text, end + 1, F.lit(CONTEXT)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(bodies)).alias("gap"), bodies.alias("body"))
    return F.aggregate(pairs, start, step, lambda state: state["out"])


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    return F.call_function("luhn_check", digits)


def _small_parts(body: Column) -> Column:
    """Whether all numbers in a dotted address are at most 255, whatever their length."""
    return ~F.exists(F.regexp_extract_all(body, F.lit("[0-9]+"), F.lit(0)),
                     lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int"), F.lit(256)) > 255)


def _valid(kind: str, body: Column) -> Column:
    if kind == "ip":
        return _small_parts(body)
    count = F.length(_digits(body))
    if kind == "card":
        return count.between(12, 19) & _luhn(_digits(body))
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, a key ``row`` of id and text, the valid ``base`` spans and other ``candidates``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    empty = F.array().cast(SPAN)

    def found(patterns: dict[str, str], kind: str, gate: Column) -> Column:
        return F.when(gate, _spans(F.col("text"), patterns[kind], kind)).otherwise(empty)

    any_digit = F.col("text").rlike("[0-9][\\x20-]?[0-9]")
    gates = {"email": F.contains("text", F.lit("@")), "card": any_digit,
             "ip": any_digit | F.col("text").rlike("[0-9]\\.[0-9]"), "phone": F.contains("text", F.lit("+"))}
    loose_gates = {"email": F.col("text").rlike("[(\\[{]at[)\\]}]"), "ip": F.col("text").rlike("[0-9][(\\[]\\.[)\\]]"),
                   "card": any_digit, "phone": any_digit}
    spans = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("id", "text").alias("row"), F.concat(*(found(BASE, k, gates[k]) for k in KINDS)).alias("strict"),
        F.concat(*(found(LOOSE, k, loose_gates[k]) for k in KINDS)).alias("loose"))

    def valid(span: Column) -> Column:
        rule = F.lit(False)
        for kind in KINDS:
            rule = F.when(span["kind"] == kind, _valid(kind, span["body"])).otherwise(rule)
        return rule

    base = F.filter("strict", valid)
    rest = F.concat(F.filter("strict", lambda s: ~valid(s)), F.col("loose"))
    apart = F.filter(rest, lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return spans.withColumn("base", base).select("id", "row", "base", apart.alias("candidates"))


def _each(spans: DataFrame, which: str) -> DataFrame:
    """One row per different span of a column."""
    return spans.where(F.size(which) > 0).select("row", F.explode(which).alias("s")).select("row", "s.*").distinct()


def _features(rows: DataFrame) -> DataFrame:
    digits = _digits(F.col("body"))
    code, hinted = F.lit(0.0), F.lit(False)
    for i, kind in enumerate(KINDS):
        code = F.when(F.col("kind") == kind, float(i)).otherwise(code)
        hinted = F.when(F.col("kind") == kind, F.col("before").rlike(f"(?i)(?:{CONTEXT_WORDS[kind]})")).otherwise(hinted)
    values = {
        "kind_code": code, "length": F.length("body"), "digits": F.length(digits),
        "groups": F.size(F.regexp_extract_all("body", F.lit("[0-9]+"), F.lit(0))),
        "letters": F.length(F.regexp_replace("body", "[^A-Za-z]", "")), "luhn": _luhn(digits),
        "small_parts": _small_parts(F.col("body")), "glued_before": F.col("before").rlike("[A-Za-z0-9\"'=#.]$"),
        "glued_after": F.col("after").rlike("^[A-Za-z0-9\"'=#]"), "hinted": hinted,
        "separators": F.length(F.regexp_replace("body", "[A-Za-z0-9]", ""))}
    rows = rows.withColumns({name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _rewritten(base: DataFrame) -> DataFrame:
    """Base spans in the notations that the loose generators look for, phone numbers in one of four."""
    local = F.regexp_replace("body", r"^\+[0-9]{1,3}[\x20.-]?", "")
    plain = F.regexp_replace(F.regexp_replace(local, "[()]", ""), r"[\x20.-]+", "-")
    country = F.regexp_extract("body", r"^\+([0-9]{1,3})", 1)
    area, rest = F.substring(_digits(local), 1, 3), F.substring(_digits(local), 4, 12)
    phones = F.array(local, plain, F.concat_ws(" ", F.concat(F.lit("00"), country), area, rest),
                     F.concat_ws(" ", F.concat(F.lit("0"), F.regexp_replace(area, "^0", "")), rest))
    body = (F.when(F.col("kind") == "email", F.replace("body", F.lit("@"), F.lit(" (at) ")))
            .when(F.col("kind") == "ip", F.replace("body", F.lit("."), F.lit("[.]")))
            .when(F.col("kind") == "card", F.regexp_replace(_digits(F.col("body")), "([0-9]{4})(?=[0-9])", "$1/"))
            .otherwise(F.get(phones, F.pmod(F.xxhash64("row", "start"), F.lit(4)).cast("int"))))
    return base.withColumn("body", body)


def _fit(base: DataFrame, candidates: DataFrame):
    """The trees and a threshold per kind, fitted on all spans, or None without both kinds of rows."""
    rows = base.union(_rewritten(base)).withColumn("label", F.lit(1.0)).union(
        candidates.where(~F.col("loose_form")).drop("loose_form").withColumn("label", F.lit(0.0)))
    rows = _features(rows).select("row", "start", "kind", "label", "features")
    rows = _stored(rows.repartition("row", "start").sortWithinPartitions("row", "start", "kind", "label"))
    if rows.select("label").distinct().count() < 2:
        return None
    tuned = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7, cacheNodeIds=False).fit(rows.where(~tuned) if rows.where(~tuned).select(
        "label").distinct().count() == 2 else rows)
    scored = model.transform(rows.where(tuned)).select("kind", "label", F.round(vector_to_array("probability")[1], 2).alias("p"))
    limits = dict.fromkeys(KINDS, 0.9)
    tallies = scored.groupBy("kind", "p").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("kind", F.desc("p"))
    good, every = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0)
    for r in tallies.collect():
        good[r["kind"]] += r["good"]
        every[r["kind"]] += r["n"]
        if good[r["kind"]] >= PRECISION * every[r["kind"]]:
            limits[r["kind"]] = max(0.5, min(limits[r["kind"]], r["p"]))
    return model, limits


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns the id column, ``row`` (a hash of id and text), ``base`` and ``added``:
    arrays of (kind, start, end), in code points with exclusive ends, ordered by
    start and then kind. Null counts as an empty text. Base spans follow the strict patterns alone; added spans
    are in a looser notation and never overlap base spans or better-scored ones.
    All spans found fit the trees. Every input row gives one row.
    """
    found = _stored(find_spans(docs, id_col, text_col))
    # Which notations are loose shows in the body; candidates that fail the checks are the negative examples.
    loose_form = F.lit(False)
    for kind in KINDS:
        form = F.col("body").rlike("^(?:" + LOOSE[kind] + ")$")
        loose_form = F.when(F.col("kind") == kind, form & _valid(kind, F.col("body"))).otherwise(loose_form)
    candidates = _each(found, "candidates").withColumn("loose_form", loose_form)
    fitted = _fit(_each(found, "base"), candidates)
    place = {kind: i for i, kind in enumerate(KINDS)}
    ranks = F.create_map(*(F.lit(x) for pair in place.items() for x in pair))

    def ordered(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"], ranks[s["kind"]].alias("rank"), s["end"], s["kind"]))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    result = found.select("row", F.col("id").alias(id_col), ordered(F.col("base")).alias("base"))
    if fitted is None:
        return result.withColumn("added", none)
    model, limits = fitted
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
    # The thresholds were set on rounded probabilities.
    chosen = (model.transform(_features(candidates)).withColumn("p", F.round(vector_to_array("probability")[1], 2))
              .where(F.col("loose_form") & (F.col("p") >= limit[F.col("kind")]))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("p", "start", "end", "kind")), asc=False).alias("best")))

    def keep(done: Column, s: Column) -> Column:
        clash = F.exists(done, lambda d: (d["start"] < s["end"]) & (s["start"] < d["end"]))
        return F.when(clash, done).otherwise(F.concat(done, F.array(F.struct(s["kind"], s["start"], s["end"]))))

    chosen = chosen.select("row", ordered(F.aggregate("best", none, keep)).alias("added"))
    return result.join(chosen, "row", "left").withColumn("added", F.coalesce("added", none))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every base and added span replaced by its kind in brackets.

    ``found`` is the result of ``personal_data`` for these documents. All columns and
    rows of ``docs`` stay, whatever their names; texts without spans, null included, stay as
    they are, and repeated rows are redacted alike.
    """
    text = F.col("doc").getField(text_col)
    spans = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        # Base spans of different kinds may overlap; the later one then only extends the cut.
        gap = F.greatest(F.lit(0), s["start"] - state["at"])
        piece = F.concat(F.substring(text, state["at"] + 1, gap),
                         F.when(s["start"] >= state["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], piece).alias("out"))

    whole = F.aggregate("spans", start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    hits = found.where(F.size("base") + F.size("added") > 0).select("row", "base", "added").dropDuplicates(["row"])
    hits = bounded_broadcast(hits.select("row", spans.alias("spans")), BROADCAST_ROWS, materialize=True)
    # The documents travel as one column, so theirs cannot clash with those of the spans.
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("key"))
    clean = F.when(F.col("spans").isNotNull(), whole).otherwise(text)
    return keyed.join(hits, F.col("key") == F.col("row"), "left").select(
        *((clean if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans and all spans as text, per document."""

    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    place = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    both = F.transform(F.array_sort(F.transform(
        F.concat("base", "added"), lambda s: F.struct(s["start"], place[s["kind"]].alias("rank"), s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"], s["start"], s["end"]))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.array_append(kinds, ""), kind)) for kind in KINDS]
    counts = [(F.size("base") + 1 - left).cast("long").alias(f"n_{kind}") for kind, left in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(line(F.col("base")), 256).alias("base_sha256"), line(both).alias("spans"))
