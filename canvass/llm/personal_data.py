"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks (number ranges, check digits, digit counts)
give the base spans, which always stay.  Looser patterns propose further spans:
disguised addresses, numbers with unusual separators or without a prefix.
Gradient-boosted trees judge these by their format and by what stands before
them; those above a threshold are added unless they touch a base span.

No labels exist for this, so the trees learn from the documents themselves:
base spans, as they stand and rewritten in the looser forms, are positive
examples; proposals that touch no base span are negative, except those that may
well be disguised data themselves: they are no examples.  The trees learn from at
most ``TRAINING_ROWS`` examples of each kind.  The threshold of a kind is the lowest
at which ``PRECISION`` of all its other examples that are accepted are positive.

Everything runs as column expressions: the fitted trees are turned into one.

Defined cases: a null text counts as empty and has no spans; places count code
points from 0, ends are exclusive; repeated rows are searched alike; without
both kinds of examples nothing is added to the base spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty
from canvass.session import write_stage

TRAINING_ROWS = 20_000
PRECISION = 0.98

KINDS = ["email", "ip", "card", "phone"]

#: Possessive repeats keep the search linear; they cannot change what is found,
#: because no repeat can give back a sign that what follows it could use.  An
#: address starts where a run of its signs does, or right after the last address.
_NAME = r"[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

LOOSE = {
    "email": rf"(?<!{_NAME}){_NAME}++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:.])[0-9A-Fa-f]{1,4}+(?:[:.,][0-9A-Fa-f]{0,4}+){3,7}+",
    "card": r"(?<![0-9])[0-9]{4}+(?:[ ._/-]{0,2}+[0-9]{2,6}+){2,5}+",
    "phone": r"(?<![0-9])(?:\+|00)?[(]?[0-9]{2,4}+[)]?(?:[ ./-]{1,2}+[0-9]{2,5}+){1,4}+",
}

#: What only texts with such data contain.
_WORTH_A_LOOK = r"[0-9@]|[(\[]at[)\]]"

_CONTEXT = 24
_HINTS = {
    "email": r"(?i)mail|contact|write",
    "ip": r"(?i)\bip\b|addr|host|server",
    "card": r"(?i)card|visa|pay|credit",
    "phone": r"(?i)tel|phone|call|fax|mobile",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The checks that a strict match of this kind must pass."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches as ``start, end, value``: gaps and matches alternate along the text."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(values)), F.length)
    empty = F.expr("struct(0 as place, array_repeat(struct(0 as start, 0 as end, '' as value), 0) as found)")

    def step(state: Column, pair: Column) -> Column:
        start = state["place"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("place"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, empty, step, lambda state: state["found"])


def _features(kind: Column, value: Column, before: Column) -> Column:
    """Format and context of a span, as numbers."""
    digits = _digits(value)
    columns = [
        *[kind == k for k in KINDS],
        F.length(value),
        F.length(digits),
        F.call_function("luhn_check", digits) & (digits != ""),
        F.regexp_count(value, F.lit(r"[^A-Za-z0-9]")),
        F.regexp_count(value, F.lit("[A-Za-z]")),
        F.startswith(value, F.lit("+")),
        F.regexp_count(value, F.lit("@|[(\\[]at[)\\]]")),
        F.regexp_count(value, F.lit(r"\.")),
        F.size(F.split(value, "[^0-9A-Za-z]+")),
        _hinted(kind, before),
        F.regexp_like(before, F.lit(r"[A-Za-z0-9_=\"]$")),
    ]
    return F.array(*[c.cast("double") for c in columns])


def _loosened(kind: Column, value: Column) -> Column:
    """A strict span rewritten as people disguise or vary it."""
    email = F.regexp_replace(F.regexp_replace(value, "@", " (at) "), r"\.(?=[^.]*$)", " (dot) ")
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", F.regexp_replace(value, r"\.", ","))
        .when(kind == "card", F.regexp_replace(_digits(value), r"([0-9]{4})(?=[0-9])", "$1."))
        .otherwise(F.regexp_replace(F.regexp_replace(value, r"^\+[0-9] ?", ""), "[() ]+", "."))
    )


def _hinted(kind: Column, before: Column) -> Column:
    return reduce(lambda rest, k: F.when(kind == k, F.regexp_like(before, F.lit(_HINTS[k]))).otherwise(rest), KINDS, F.lit(False))


def _maybe_disguised(kind: Column, value: Column, before: Column) -> Column:
    """Whether a proposal passes the strict checks once its disguise is undone.

    Plain numbers can look like an IP address or a phone number; there, the words
    before it must speak of one as well.
    """
    dotted = F.regexp_replace(value, ",", ".")
    ip = F.regexp_like(dotted, F.lit(r"^[0-9]+(\.[0-9]+){3}$")) & _valid("ip", dotted)
    phone = F.length(_digits(value)).between(7, 15)
    return (
        F.when(kind == "email", F.regexp_like(value, F.lit(r"[(\[]at[)\]]")))
        .when(kind == "card", _valid("card", value))
        .otherwise(F.when(kind == "ip", ip).otherwise(phone) & _hinted(kind, before))
    )


def find_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans and ``proposed`` spans (``kind, start, end, value, before``)."""
    text = F.col("_text")

    def of_kind(kind: str, pattern: str, checked: bool) -> Column:
        found = _matches(text, pattern)
        if checked:
            found = F.filter(found, lambda span: _valid(kind, span["value"]))
        return F.transform(
            found,
            lambda span: F.struct(
                F.lit(kind).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                span["value"].alias("value"),
                F.substring(
                    text, F.greatest(span["start"] - _CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(_CONTEXT))
                ).alias("before"),
            ),
        )

    def spans(patterns: dict[str, str], checked: bool) -> Column:
        parts = [of_kind(kind, patterns[kind], checked) for kind in KINDS]
        nothing = F.expr("array_repeat(struct('' as kind, 0 as start, 0 as end, '' as value, '' as before), 0)")
        return F.when(F.regexp_like(text, F.lit(_WORTH_A_LOOK)), F.concat(*parts)).otherwise(nothing)

    found = documents.select("doc_id", text_or_empty().alias("_text")).select(
        "doc_id", spans(STRICT, True).alias("base"), spans(LOOSE, False).alias("proposed")
    )
    apart = F.filter(
        "proposed", lambda p: ~F.exists("base", lambda b: (p["start"] < b["end"]) & (b["start"] < p["end"]))
    )
    return write_stage(found, "spans").withColumn("proposed", apart)


def _as_column(tree: object, features: Column) -> Column:
    """A fitted tree as nested conditions on its features."""

    def of(node: object) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), of(node.leftChild())).otherwise(of(node.rightChild()))

    return of(tree._call_java("rootNode"))


def fit_judge(found: DataFrame) -> tuple[list[tuple[float, object]], dict[str, float]]:
    """Boosted trees with their weights, and the threshold of each kind they may accept."""
    base = found.select(F.explode("base").alias("s")).select("s.*")
    strict = base.select("kind", "value", "before", F.lit(1.0).alias("label"))
    loose = base.select("kind", _loosened(F.col("kind"), F.col("value")).alias("value"), "before", F.lit(1.0).alias("label"))
    other = found.select(F.explode("proposed").alias("s")).select("s.kind", "s.value", "s.before", F.lit(0.0).alias("label"))
    other = other.where(~_maybe_disguised(F.col("kind"), F.col("value"), F.col("before")))
    order = F.xxhash64("kind", "value", "before", "label")
    examples = write_stage(
        strict.union(loose)
        .union(other)
        .distinct()
        .select("kind", "label", order.alias("order"), _features(F.col("kind"), F.col("value"), F.col("before")).alias("features")),
        "examples",
    )
    learnable = examples.where(F.pmod("order", F.lit(4)) != 0)
    samples = [learnable.where(F.col("kind") == kind).orderBy("order").limit(TRAINING_ROWS) for kind in KINDS]
    sample = write_stage(reduce(DataFrame.union, samples), "sample")
    training = sample.select("label", array_to_vector("features").alias("features"))
    if training.select("label").distinct().count() < 2:
        return [], {}
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=3, cacheNodeIds=False).fit(training)
    judge = list(zip(model.treeWeights, model.trees, strict=True))
    last = {r.kind: r.last for r in sample.groupBy("kind").agg(F.max("order").alias("last")).collect()}
    learned = reduce(lambda rest, k: F.when(F.col("kind") == k, F.col("order") <= last[k]).otherwise(rest), last, F.lit(False))
    ranked = examples.where((F.pmod("order", F.lit(4)) == 0) | ~learned).select("kind", "label", F.round(likelihood(judge, F.col("features")), 2).alias("score"))
    steps = ranked.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    above = steps.alias("t").join(steps.alias("u"), (F.col("t.kind") == F.col("u.kind")) & (F.col("u.score") >= F.col("t.score")))
    precise = above.groupBy("t.kind", "t.score").agg((F.sum("u.right") / F.sum("u.all")).alias("precision"))
    limits = precise.where(F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("score").alias("limit")).collect()
    return judge, {r.kind: max(r.limit, 0.5) for r in limits}


def likelihood(judge: list[tuple[float, object]], features: Column) -> Column:
    margin = sum((F.lit(weight) * _as_column(tree, features) for weight, tree in judge), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of each document: ``doc_id, base, added`` (``kind, start, end, value, before``)."""
    found = find_spans(documents)
    judge, limits = fit_judge(found)
    if not limits:
        return found.select("doc_id", "base", F.slice("proposed", 1, 0).alias("added"))

    def accepted(span: Column) -> Column:
        limit = reduce(lambda rest, k: F.when(span["kind"] == k, F.lit(limits[k])).otherwise(rest), limits, F.lit(2.0))
        return likelihood(judge, _features(span["kind"], span["value"], span["before"])) >= limit

    return found.select("doc_id", "base", F.filter("proposed", accepted).alias("added"))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans must not overlap."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("out"))
    return F.aggregate(
        ordered,
        start,
        lambda state, s: F.struct(
            s["end"].alias("place"),
            F.concat(state["out"], F.substring(text, state["place"] + 1, s["start"] - state["place"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
        ),
        lambda state: F.concat(state["out"], F.substring(text, state["place"] + 1, F.length(text))),
    )


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind as listed in ``KINDS``, then by start, comma-joined."""
    keyed = F.transform(
        spans, lambda s: F.struct(F.array_position(F.lit(KINDS), s["kind"]).alias("k"), s["start"].alias("s"), s["end"].alias("e"), s["kind"].alias("n"))
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["n"], s["s"], s["e"])), ",")
