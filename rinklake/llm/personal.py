"""Finds and redacts personal data, with Spark's own functions throughout.

Mail addresses, IP addresses, card numbers and phone numbers are found by
fixed patterns and checks.  Beyond them, generators of high recall propose
spans that may overlap: anything like a number with separators, a mail address
written otherwise, or a long code.  Boosted trees judge these by their format
and by the words before them, and a threshold set on held-out spans selects
those to redact.  The trees learn from all spans that the fixed patterns confirm
or not, and serve as one SQL expression.

Finding spans takes far longer than judging them.  Store the documents of
:func:`with_spans` and give them to :func:`fit`, :func:`find` and :func:`redact`,
and each text is searched once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.samples import stored
from rinklake.sources.tables import read_table

#: Patterns of the fixed kinds.  Possessive repeats and the look-behinds only spare vain attempts on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

#: Patterns that propose further spans.
PROPOSALS = {
    "number": r"(?<![0-9])[+(]?[0-9][0-9\x20().+/-]{4,}[0-9]",
    "address": r"(?<![^\s,;])[^\s,;@]{2,64}+\x20?(?:@|\(at\)|\[at\])\x20?[^\s,;@]{2,64}",
    "code": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+",
}

#: Words that often come before personal data.
CUES = r"(?i)(mail|contact|tel|phone|call|fax|card|account|iban|address|adresse|konto|karte|carte|cuenta|tarjeta|llam|anruf)"

SPAN = "array<struct<start:int,end:int,hit:string,before:string>>"
PLACES = "array<struct<kind: string, start: int, end: int>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with their code points (end exclusive) and the text just before."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"), F.right(x["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    return F.when(F.size(hits) > 0, F.aggregate(steps, start, step)["found"]).otherwise(F.array().cast(SPAN))


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def valid(kind: str, hit: Column) -> Column:
    """The check that a match of each fixed kind must pass."""
    if kind == "ip":
        return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits(hit)).between(16, 19) & F.call_function("luhn_check", digits(hit))
    if kind == "phone":
        return F.length(digits(hit)).between(8, 15)
    return F.lit(True)


def confirmed(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: valid(kind, s["hit"]))


def placed(kind: str, *more) -> Column:
    """Spans of one kind as (kind, start, end), followed by what the functions ``more`` make of a span."""
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], *(f(s) for f in more)))


def span_columns(documents: DataFrame) -> set[str]:
    """The columns that :func:`with_spans` has added, if it has."""
    return {f.name for f in documents.schema if f.name in {*KINDS, *PROPOSALS} and f.dataType.simpleString() == SPAN}


def with_spans(documents: DataFrame) -> DataFrame:
    """Documents with an array of spans for each fixed kind and for each proposal; those that have them stay as they are."""
    if len(span_columns(documents)) == len(KINDS) + len(PROPOSALS):
        return documents
    text = F.coalesce("text", F.lit(""))
    # One quick look tells that most texts hold nothing of the kind.
    some = text.rlike(r"[0-9](?:[^0-9A-Za-z]{0,2}[0-9]){3}|@|[(\[]at[)\]]|[0-9][A-Za-z0-9]{5}|[A-Za-z0-9]{5}[0-9]|\+[0-9]")
    text = F.when(some, text).otherwise("")
    found = {k: confirmed(k, matches(text, p)) for k, p in KINDS.items()}
    return documents.withColumns(found | {k: matches(text, p) for k, p in PROPOSALS.items()})


def features(span: Column) -> list[Column]:
    """Format and context of a proposed span, as numbers."""
    hit, before = span["hit"], span["before"]
    count = lambda characters: F.length(F.regexp_replace(hit, f"[^{characters}]", ""))
    luhn = digits(hit).rlike("^[0-9]{12,19}$") & F.call_function("luhn_check", digits(hit))
    flags = [luhn, before.rlike(CUES), before.rlike(r"[:=]\s?$"), hit.startswith("+")]
    counts = [F.length(hit), *map(count, ["0-9", "a-z", "A-Z", r"\x20", "-", ".", "()", "@"])]
    return [c.cast("double") for c in counts + flags]


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (span["start"] < o["end"]) & (o["start"] < span["end"]))


def all_fixed() -> Column:
    """The spans of all fixed kinds, by kind and then by place."""
    return F.concat(*map(placed, KINDS))


@dataclass
class SpanModel:
    """Each tree is a leaf's value, or (feature, threshold, tree up to it, tree above it); ``least`` is the sum that selects a span."""

    trees: list
    least: float


def tree_of(node, weight: float):
    if node.getClass().getSimpleName() == "LeafNode":
        return weight * node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), tree_of(node.leftChild(), weight), tree_of(node.rightChild(), weight)


def value_of(tree, values: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, low, high = tree
    return F.when(values[feature] <= threshold, value_of(low, values)).otherwise(value_of(high, values))


def total_of(trees: list, values: Column) -> Column:
    return sum((value_of(t, values) for t in trees), F.lit(0.0))


def fit(documents: DataFrame, trees: int = 12, precision: float = 0.98) -> SpanModel:
    """Learn from the spans proposed in all documents.

    A proposal that overlaps a confirmed span counts as personal.  A third of the
    documents is held out; the threshold is the least at which ``precision`` of
    the spans selected there are personal.
    """
    spans = with_spans(documents.where("doc_id is not null")).withColumn("fixed", all_fixed())
    rows = spans.select("doc_id", "fixed", F.explode(F.concat(*PROPOSALS)).alias("span"))
    rows = rows.select(
        (F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(3)) == 0).alias("held_out"),
        F.array(*features(F.col("span"))).alias("values"),
        overlaps(F.col("span"), F.col("fixed")).cast("double").alias("label"),
    )
    rows = stored(rows, "proposed-spans")
    learning = rows.where("not held_out")
    if learning.select("label").distinct().count() < 2:
        return SpanModel([], float("inf"))
    count = len(rows.select("values").first()[0])
    columns = [F.col("values")[i].alias(f"v{i}") for i in range(count)]
    vectors = VectorAssembler(inputCols=[f"v{i}" for i in range(count)], outputCol="features")
    booster = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=32, seed=5)
    java = booster.fit(vectors.transform(learning.select("label", *columns)))._java_obj
    found = [tree_of(t.rootNode(), float(w)) for t, w in zip(java.trees(), java.treeWeights())]
    # One row for each sum that the trees give, however many spans there are.
    held = rows.where("held_out").groupBy(total_of(found, F.col("values")).alias("total")).agg(F.sum("label").alias("sum"), F.count("label").alias("count"))
    held = held.toPandas().set_index("total").sort_index(ascending=False).cumsum()
    good = held.index[held["sum"] >= precision * held["count"]]
    return SpanModel(found, float(good.min()) if len(good) else float("inf"))


def find(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add to documents with a text the columns ``fixed`` and ``personal``: arrays of (kind, start, end).

    Places are code points, with the end exclusive.  ``fixed`` has the spans of
    the fixed kinds, by kind and place.  ``personal`` has these and then the
    selected proposals, which overlap none of them.  A null text has no spans.
    """
    own = [f.name for f in documents.schema if f.name not in {*KINDS, *PROPOSALS, "fixed", "personal"}]
    found = span_columns(documents)
    spans = with_spans(documents.select(*own, *found)).withColumn("fixed", all_fixed())
    proposed = F.concat(*(placed(k, lambda s: F.array(*features(s)).alias("values")) for k in PROPOSALS))
    chosen = F.filter(proposed, lambda s: ~overlaps(s, F.col("fixed")) & (total_of(model.trees, s["values"]) >= model.least))
    chosen = F.transform(chosen, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    personal = F.concat("fixed", F.array_distinct(chosen) if model.trees else F.array().cast(PLACES))
    return spans.select(*own, *KINDS, "fixed", personal.alias("personal"))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """The documents with each personal span replaced by its kind in brackets; of overlapping spans the first stands for all."""
    columns = [c for c in documents.columns if c not in span_columns(documents)]
    found = find(documents, model)
    ordered = F.array_sort(F.transform("personal", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.concat(gap, F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["parts"], F.array(mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(ordered, start, step, lambda s: F.concat(F.concat_ws("", s["parts"]), F.substring("text", s["at"] + 1, F.length("text"))))
    text = F.when(F.size("personal") > 0, done).otherwise(F.col("text"))
    return found.withColumn("text", text).select(columns)


def listed(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, a digest of their places, and all places."""
    documents = with_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    spans = stored(documents.drop("text"), "spans")
    found = find(spans, fit(spans))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("personal").alias("spans"))
