"""Secrets in texts: random-looking strings, with false alarms removed by a random forest.

A pattern proposes strings of 16 or more key characters that mix letters and digits. The forest
judges each by its length, how its characters change kind, how much of it is dictionary
words, the path it was found under and the words next to it. It is trained on labelled
findings; where none are given, findings with clear evidence for or against them label
themselves. All steps are column functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.located import located
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

KEY = "A-Za-z0-9+/_-"
#: An equals sign belongs to a string only as padding at its end, so that in ``name=value`` the value stands alone.
PADDING = rf"={{1,2}}+(?![={KEY}])"
CANDIDATE = (
    rf"(?<![{KEY}])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
    rf"(?=[{KEY}]{{16}}|[{KEY}]{{15}}{PADDING}|[{KEY}]{{14}}==(?![={KEY}]))[{KEY}]++(?:{PADDING})?+"
)
#: Up to so many labelled findings of a label are all trained on; of more, this many by how often they occur
#: and as many again from the different ones.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 20, 6
CONTEXT = 40
#: Common words inside names, paths and placeholders.
DICTIONARY = (
    "account|admin|api|application|class|client|code|config|content|count|data|default|demo|document|example|field|file"
    "|first|function|group|hash|hello|image|index|item|key|last|length|list|local|main|message|method|model|module|name|node"
    "|number|object|page|password|path|placeholder|public|query|record|request|response|result|sample|script|secret|server|service"
    "|session|source|string|system|table|target|template|test|text|time|token|type|update|user|value|version|with|word|your"
)
CREDENTIAL = r"(?i)(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key|private[_ -]?key|credentials?|auth|bearer)"
#: The name may go on, as in ``API_KEY_PROD``.
ASSIGNED = CREDENTIAL + r"(?:[_-][A-Za-z0-9_-]*)?[\"']?\s*(?:[:=]|=>|is)?\s*[\"']?$"
HARMLESS = r"(?i)(?:commit|sha-?\d*|md5|checksum|digest|hash|uuid|guid|revision|etag|integrity|href|src)[\"']?\s*[:= ]\s*[\"']?$"
#: Formats that only credentials have, as their issuers publish them.
ISSUED = "AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abp]-[A-Za-z0-9-]{16,}|AIza[A-Za-z0-9_-]{35}"
#: A slash belongs to keys as well as to paths; in a path such a credential stands between two of them.
IN_PATH = f"(?:^|/)({ISSUED})(?:/|$)"
FEATURES = ["length", "changes", "digits", "dictionary", "example_path", "path_depth", "assigned", "harmless", "quoted", "issued"]


def _place(path: str | None) -> Column:
    return (F.col(f"`{path}`") if path else F.lit(None)).cast("string")


def _row_key(path: str | None) -> Column:
    """Equal for rows that repeat, whose findings are the same."""
    parts = [F.col("doc_id"), F.col("text"), _place(path)]
    return F.xxhash64(*parts, F.concat(*[p.isNull().cast("string") for p in parts]))


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Proposed findings with their features, one row each, for rows of ``docs`` (doc_id, text, [path])."""
    spans = F.explode(located(F.col("text"), CANDIDATE))
    found = docs.select("doc_id", "text", _place(path).alias("path"), _row_key(path).alias("row_key"), spans.alias("s"))
    found = found.withColumn("part", F.regexp_extract("s.value", IN_PATH, 1)).withColumn("issued", F.col("part") != "")
    start = F.when(F.col("issued"), F.col("s.start") + F.expr("instr(s.value, part)") - 1).otherwise(F.col("s.start"))
    value = F.when(F.col("issued"), F.col("part")).otherwise(F.col("s.value"))
    found = found.select("doc_id", "row_key", "path", "text", "issued", start.alias("start"), value.alias("value"))
    found = found.select(
        "doc_id", "row_key", "path", "issued", "start", (F.col("start") + F.length("value")).alias("end"), "value",
        F.substring("text", F.greatest(F.col("start") - CONTEXT, F.lit(0)) + 1, F.least("start", F.lit(CONTEXT))).alias("before"),
    )
    value = F.col("value")
    kinds = value
    for run, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        kinds = F.regexp_replace(kinds, run, mark)
    size = F.length(value)
    yes = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return found.select(
        "doc_id", "row_key", "start", "end", "value",
        size.cast("double").alias("length"),
        (F.length(kinds) / size).alias("changes"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / size).alias("digits"),
        (1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / size).alias("dictionary"),
        yes(F.col("path").rlike("(?i)test|example|sample|fixture|docs?/")).alias("example_path"),
        yes(F.size(F.split("path", "/")) * F.col("path").isNotNull().cast("int")).alias("path_depth"),
        yes(F.col("before").rlike(ASSIGNED)).alias("assigned"),
        yes(F.col("before").rlike(HARMLESS)).alias("harmless"),
        yes(F.col("before").rlike("[\"'`]$")).alias("quoted"),
        yes(F.col("issued")).alias("issued"),
    )


def self_labelled(found: DataFrame) -> DataFrame:
    """Findings whose evidence is clear: an issuer's format or a credential's name before a random string,
    against a harmless name, dictionary words, an example's path, or no name at all."""
    random = (F.col("dictionary") < 0.3) & (F.col("changes") > 0.2)
    secret = ((F.col("issued") > 0) | ((F.col("assigned") > 0) & random)) & (F.col("example_path") == 0)
    plain = (F.col("harmless") > 0) | (F.col("dictionary") >= 0.5) | ((F.col("assigned") == 0) & (F.col("issued") == 0))
    return found.withColumn("label", F.when(secret, 1.0).when(plain, 0.0)).where("label IS NOT NULL")


def training_rows(kinds: DataFrame, totals: list[Row], most: int = SAMPLE_ROWS) -> DataFrame:
    """Findings to train on (label, features, weight) from ``kinds``, which has each different one with its number ``n``.

    ``totals`` has the ``total`` of findings and the number of ``kinds`` per label. A kind gets its share of
    ``most`` rows, or an equal share if that is more, and never more than its ``n``. Weights make up for
    the findings left out, so each label and kind counts as much as in all findings.
    """
    share = F.lit(None).cast("double")
    for row in totals:
        own = F.greatest(F.col("n") * (most / row.total), F.lit(most / row.kinds))
        share = F.when(F.col("label") == row.label, F.least(F.col("n").cast("double"), own)).otherwise(share)
    chance = F.pmod(F.xxhash64("label", *FEATURES), F.lit(1 << 20)) / (1 << 20)
    drawn = kinds.withColumn("share", share).withColumn("rows", F.floor(F.col("share") + chance).cast("int"))
    rows = drawn.select("label", *FEATURES, (F.col("n") / F.col("share")).alias("weight"), F.explode(F.array_repeat(F.lit(0), F.col("rows"))))
    return rows.drop("col").repartition(1).sortWithinPartitions("label", *FEATURES)


def judged(found: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``found`` plus ``probability`` that a finding is a secret.

    ``labelled`` has the feature columns and ``label`` (1 secret, 0 false alarm). With labels of
    one kind only there is nothing to learn, and that label is every finding's probability.
    """
    labelled = self_labelled(found) if labelled is None else labelled
    kinds = materialize(labelled.groupBy("label", *FEATURES).agg(F.count("*").alias("n")), "labelled-findings")
    totals = kinds.groupBy("label").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).collect()
    if len(totals) < 2:
        return found.withColumn("probability", F.lit(totals[0].label if totals else 0.0))
    sample = materialize(training_rows(kinds, totals), "training-rows")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(vectors.transform(sample))
    rated = forest.transform(vectors.transform(found))
    return rated.select(*found.columns, vector_to_array("probability")[1].alias("chance")).withColumnRenamed("chance", "probability")


def find_secrets(docs: DataFrame, path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, row_key, start, end, probability) of every secret in ``docs`` (doc_id, text, [path]).

    Offsets count code points, the end is exclusive. Null and empty texts have none; rows that
    repeat report their findings each.
    """
    found = materialize(candidates(docs, path), "findings")
    return judged(found, labelled).where("probability >= 0.5").select("doc_id", "row_key", "start", "end", "probability")


def redact(docs: DataFrame, path: str | None = None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    span = F.struct("start", "end")
    secrets = find_secrets(docs, path).groupBy("row_key").agg(F.array_sort(F.collect_set(span)).alias("secret_spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, s: Column) -> Column:
        clean = F.substring(F.col("doc.text"), done["at"] + 1, s["start"] - done["at"])
        return F.struct(s["end"].alias("at"), F.concat(done["out"], clean, F.lit(mark)).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(F.col("doc.text"), done["at"] + 1, F.length("doc.text")))
    clean = F.when(F.col("secret_spans").isNull(), F.col("doc.text")).otherwise(F.aggregate("secret_spans", start, cut, rest))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _row_key(path).alias("row_key"))
    return whole.join(secrets, "row_key", "left").select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; the source stands for the path."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text", "source"))
    return find_secrets(docs, "source").drop("row_key")
