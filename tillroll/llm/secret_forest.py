"""Secrets in documents: candidate strings, sifted by a random forest.

Anything long with a digit in it may be a key or a password, and so may any value
assigned to a credential's name; most of it is not. A forest trained on labelled findings tells them apart by their length, the
changes between kinds of characters, how much of them a dictionary covers, whether
they are part of a path or an address, and the words beside them. All of it runs
as Spark expressions and Spark's own forest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

_IN = "A-Za-z0-9+/_.@-"
_NAME = r"(?i:api_?key|key|token|secret|password|passwd|pwd|credential|auth)"
#: A credential's name and the sign that assigns a value to it.
ASSIGNED = _NAME + r"s?[\"'`]?\s{0,2}(?::=?|={1,3}>?)\s{0,2}"
#: A value in quotes, up to the closing one; a parameter of an address; or all up to a space, without the signs that end a clause.
_VALUE = "|".join([*(rf"(?<={ASSIGNED}{q})[^{q}\r\n]++" for q in "\"'`"),
                   rf"(?<={ASSIGNED})(?:[{_IN}]++(?=&\w{{1,32}}=)|(?![\"'`]|(?<=[:=])[=>])\S*[^\s\"'`.,;)}}\]])"])
#: Any value assigned to a credential's name (the short conditions first, as they rule most places out), or a run of at
#: least 16 characters of keys, paths and addresses with a digit among them.
CANDIDATE = (rf"(?<=[\s:=>\"'`])(?<=[:=>][\s\"'`]{{0,3}})(?:{_VALUE})"
             rf"|(?<![{_IN}])(?=[A-Za-z+/_.@-]*+[0-9])[{_IN}]{{16,}}+")
#: Characters kept on either side of a candidate.
BESIDE = 48

SECRET_WORD = _NAME
ADDRESS = r"(?i)(\w@[\w-]+\.\w|://|www\.|\.[a-z]{2,6}$)"


def secret_candidates(documents: DataFrame) -> DataFrame:
    """Every candidate: ``doc_id``, ``place`` (its number in the document, from 0), ``value``, and the text ``before`` and ``after`` it.

    Whole texts are searched. Null and empty texts have none; rows with equal
    doc_id and text give equal rows.
    """
    found = documents.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values")).where(F.size("values") > 0)
    between = F.split("text", CANDIDATE, -1)
    sides = found.select("doc_id", "values", F.transform(between, lambda x: F.right(x, F.lit(BESIDE))).alias("ends"),
                         F.transform(between, lambda x: F.substring(x, 1, BESIDE)).alias("starts"))
    return (sides.select("doc_id", F.posexplode(F.arrays_zip("values", F.slice("ends", 1, F.size("values")).alias("ends"), F.slice("starts", 2, F.size("values")).alias("starts"))).alias("place", "c"))
            .select("doc_id", "place", F.col("c.values").alias("value"), F.coalesce("c.ends", F.lit("")).alias("before"), F.coalesce("c.starts", F.lit("")).alias("after")))


def neighbouring_words(candidates: DataFrame, most: int = 400) -> list[str]:
    """The words of four letters or more that stand beside most candidates: the dictionary of this collection."""
    words = candidates.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"(?<=\s)[a-z]{4,12}(?=\s)"), F.lit(0))).alias("word"))
    counted = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(most)
    return [row["word"] for row in counted.collect()]


def _share(value: Column, pattern: str) -> Column:
    """Share of a value's characters that a pattern covers."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.greatest(F.length(value), F.lit(1))


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds the forest's inputs, the columns named in ``FEATURES``."""
    value = F.col("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0"), "[^aA0]+", "-")
    known = "(?i)" + "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) if dictionary else r"\b\B"
    return candidates.withColumns({
        "length": F.length(value).cast("double"),
        "transitions": F.length(kinds) / F.length(value),
        "different": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "coverage": _share(value, known),
        "path": F.length(F.regexp_replace(value, r"[^/.@]", "")).cast("double"),
        "address": value.rlike(ADDRESS).cast("double"),
        "assigned": F.col("before").rlike(r"[:=]\s*[\"'`]?$").cast("double"),
        "named": F.col("before").rlike(SECRET_WORD + r"\W{0,5}$").cast("double"),
        "near_word": F.concat_ws(" ", "before", "after").rlike(r"\b" + SECRET_WORD + r"\b").cast("double"),
    })


FEATURES = ["length", "transitions", "different", "digits", "capitals", "coverage", "path", "address", "assigned", "named", "near_word"]


def settled_label() -> Column:
    """1 or 0 for candidates that their format settles, null for the others.

    Stands in for reviewed findings: well-known key formats and values assigned to a
    credential's name are secrets; addresses, file names, other plain numbers and
    words of a sentence that goes on ("the key: patience and practice") are not.
    """
    value = F.col("value")
    named = F.col("before").rlike(ASSIGNED + r"[\"'`]?$")
    prose = value.rlike(r"^\p{L}\p{Ll}*$") & F.col("before").rlike(r"\s$") & F.col("after").rlike(r"^,?\s+\p{Ll}")
    return (F.when(value.rlike(r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abps]-[A-Za-z0-9-]{20,})$"), 1)
            .when(value.rlike(ADDRESS) | prose, 0).when(named, 1).when(value.rlike(r"^[0-9._/+-]+$"), 0))


@dataclass
class SecretForest:
    model: PipelineModel | None
    dictionary: list[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Adds ``score``: from 0 to 1, higher for likelier secrets; 0.5 if the forest had nothing to learn from."""
        if self.model is None:
            return candidates.withColumn("score", F.lit(0.5))
        judged = self.model.transform(with_features(candidates, self.dictionary))
        return judged.select(*candidates.columns, vector_to_array("probability")[1].alias("score"))


def fit_secret_forest(findings: DataFrame, dictionary: list[str], *, trees: int = 30, depth: int = 6, per_class: int = 10_000, seed: int = 3) -> SecretForest:
    """Trains on candidates with a ``label`` of 0 or 1, at most ``per_class`` of either."""
    chosen = [findings.where(F.col("label") == k).orderBy(F.xxhash64("value", "before"), "doc_id", "place").limit(per_class) for k in (0, 1)]
    sample = with_features(chosen[0].union(chosen[1]), dictionary).withColumn("label", F.col("label").cast("double")).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return SecretForest(None, dictionary)
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label").fit(inputs.transform(sample))
    return SecretForest(PipelineModel([inputs, forest]), dictionary)


def scan_secrets(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate of every document with the forest's verdict.

    Returns ``doc_id``, ``place``, ``shown`` (the first four characters), ``length``,
    ``digest`` (SHA-256 of the value), ``score`` and ``secret``. Values themselves stay
    out of the result. ``findings`` are reviewed candidates with a ``label``; without
    them the forest learns from those candidates that their format settles.
    """
    shared_dir(documents.sparkSession)
    candidates = secret_candidates(documents).checkpoint()
    labelled = findings if findings is not None else candidates.withColumn("label", settled_label())
    forest = fit_secret_forest(labelled, neighbouring_words(candidates))
    return forest.score(candidates).select("doc_id", "place", F.substring("value", 1, 4).alias("shown"), F.length("value").alias("length"),
                                           F.sha2("value", 256).alias("digest"), "score", (F.col("score") >= 0.5).alias("secret"))
