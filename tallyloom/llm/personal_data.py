"""Personal data in texts: exact patterns, and further spans by weak supervision.

Four patterns with their checks give the base spans. Looser patterns propose further spans.
Three labelers vote on every candidate: its form, a list of known prefixes and domains, and the
words before it. Expectation-maximisation over the vote counts estimates how reliable each
labeler is, and its probabilities train a naive Bayes classifier on the looks of a span, which
decides on the proposed ones. All row work is column functions; only counts per combination
of votes and features, whose number the code bounds, reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.located import located, runs_of
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

#: Kind -> (a character that every match holds, pattern). Possessive quantifiers never backtrack.
BASE = {
    "email": ("[@]", runs_of("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": ("[0-9]", runs_of("0-9") + r"(?:\.[0-9]++){3}+"),
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("[+]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Looser forms: addresses with the signs spelled out, and grouped numbers without a country code.
PROPOSED = {
    "email": (
        r"[\[({]at",
        runs_of("A-Za-z0-9._%+-") + r"\x20?[\[({]at[\])}]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[({]dot[\])}])\x20?[A-Za-z0-9-]++)++",
    ),
    "phone": ("[0-9]", r"(?<![0-9+.-])\(?[0-9]{2,4}\)?(?:[\x20.-]\(?[0-9]{2,5}\)?){1,4}+(?![0-9])"),
}
KNOWN = {
    "email": r"(?i)(?:gmail|outlook|hotmail|yahoo|icloud|proton|mail|web)[^@]*$|\b(?:com|org|net|edu|gov|de|fr|es|uk)$",
    "ip": r"^(?:10|127|172|192)\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|33|34|44|49)|\(?0|\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$)",
}
CUES = r"(?i)\b(?:e-?mail|contact|write|phone|tel|telephone|call|fax|mobile|card|visa|account|ip|host|address)\b[^a-z]{0,9}$"
DENIALS = r"(?i)\b(?:order|invoice|isbn|version|page|pages|ref|no|section|figure|table|lines?)\b[^a-z]{0,9}$"
CONTEXT = 40
MIN_PROBABILITY = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value, digits = span["value"], _digits(span["value"])
    if kind == "ip":
        return F.forall(F.split(value, "[.]"), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _found(text: Column, hint: str, pattern: str) -> Column:
    """Matches, searched only in texts that hold what every match has."""
    return F.when(text.rlike(hint), located(text, pattern)).otherwise(F.expr("array()"))


def _described(text: Column, kind: str, spans: Column, base: bool) -> Column:
    """Spans with a key of their votes (1 for, 0 against, - none) and features."""

    def describe(s: Column) -> Column:
        value, digits = s["value"], F.length(_digits(s["value"]))
        before = F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
        context = F.when(before.rlike(DENIALS), "0").when(before.rlike(CUES), "1").otherwise("-")
        form = F.lit("1") if base else F.when(digits.between(9, 15), "-").otherwise("0") if kind == "phone" else F.lit("-")
        known = F.when(value.rlike(KNOWN[kind]), "1").otherwise("-")
        groups = F.least(F.size(F.split(value, "[^A-Za-z0-9]+")), F.lit(6))
        votes = F.concat(form, known, context)
        looks = [F.floor(F.least(digits, F.lit(19)) / 3), groups, F.substring(value, 1, 1).rlike("[+(]").cast("int"), context]
        key = F.concat_ws("|", F.lit(kind), votes, *[x.cast("string") for x in looks])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), key.alias("key"))

    return F.transform(spans, describe)


def _reliabilities(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Key -> probability that its spans are personal data, by expectation-maximisation.

    A labeler has a chance of each vote given the truth; a kind has a share of true candidates.
    """
    parts = {key: (key.split("|")[0], key.split("|")[1]) for key in counts}
    belief = {k: (1 + v.count("1")) / (2 + v.count("1") + v.count("0")) for k, (_, v) in parts.items()}
    for _ in range(rounds):
        votes, shares = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
        for key, n in counts.items():
            kind, vote = parts[key]
            for truth, weight in ((1, n * belief[key]), (0, n * (1 - belief[key]))):
                shares[kind, truth] += weight
                for labeler, v in enumerate(vote):
                    votes[labeler, truth, v] += weight
        totals = {(l, t): sum(votes[l, t, v] for v in "01-") for l in range(3) for t in (0, 1)}
        for key, (kind, vote) in parts.items():
            yes, no = (
                shares[kind, t] * prod(votes[l, t, v] / totals[l, t] for l, v in enumerate(vote)) for t in (1, 0)
            )
            belief[key] = yes / (yes + no)
    return belief


def _classify(counts: dict[str, int], belief: dict[str, float]) -> dict[str, float]:
    """Key -> probability by naive Bayes on its features, trained on the beliefs."""
    seen, shares = defaultdict(lambda: 0.5), defaultdict(lambda: 1.0)
    features = {key: (key.split("|")[0], list(enumerate(key.split("|")[2:]))) for key in counts}
    for key, n in counts.items():
        kind, looks = features[key]
        for truth, weight in ((1, n * belief[key]), (0, n * (1 - belief[key]))):
            shares[kind, truth] += weight
            for look in looks:
                seen[kind, truth, look] += weight
    result = {}
    for key, (kind, looks) in features.items():
        yes, no = (shares[kind, t] * prod(seen[kind, t, x] / (shares[kind, t] + 1) for x in looks) for t in (1, 0))
        result[key] = yes / (yes + no)
    return result


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then by the order of the kinds, comma-joined."""
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> counts of the base spans by kind, their digest, and all spans.

    One row per row of ``docs``. Offsets count code points, the end is exclusive. Null texts
    count as empty: no spans. Proposed spans that touch a base span are dropped.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for kind, (hint, pattern) in BASE.items():
        rows = rows.withColumn(kind, F.filter(_found(text, hint, pattern), partial(_valid, kind)))
    for kind, (hint, pattern) in PROPOSED.items():
        rows = rows.withColumn(f"more_{kind}", _found(text, hint, pattern))
    described = [_described(text, k, F.col(k), True).alias(k) for k in BASE]
    described += [_described(text, k, F.col(f"more_{k}"), False).alias(f"more_{k}") for k in PROPOSED]
    spans = materialize(rows.select("doc_id", *described), "personal-data")

    every = F.concat(*[F.col(c) for c in spans.columns[1:]])
    tallied = spans.select(F.explode(every).alias("s")).groupBy("s.key").agg(F.count("*").alias("n"))
    counts = {row.key: row.n for row in tallied.collect()}
    chances = _classify(counts, _reliabilities(counts))
    chosen = [key for key, chance in chances.items() if chance >= MIN_PROBABILITY] or [""]

    def placed(kind: str, found: Column) -> Column:
        order = F.lit(list(BASE).index(kind)).alias("order")
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), order, F.lit(kind).alias("kind"), s["end"].alias("end")))

    base = F.concat(*[placed(k, F.col(k)) for k in BASE])
    more = F.concat(*[placed(k, F.filter(f"more_{k}", lambda s: s["key"].isin(chosen))) for k in PROPOSED])
    result = spans.withColumn("base", base).withColumn("more", more)
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return result.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in BASE],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", apart)).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents", ("doc_id", "text")))
