"""Secrets in texts: candidates judged by a random forest.

Candidates are long strings with a digit or in the format of a known key, and whatever is
assigned to a name like password or token. The forest removes the false ones
among them by their length, changes between character classes, the part covered by
dictionary words, the path they come from and the words around them. It learns from
labelled findings; ``rule_labels`` makes such labels from formats that are
certain. Everything runs on array and string functions and the forest of Spark's
own machine-learning library.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrlens.session import new_run_dir

MIN_LENGTH = 12
# A run of characters that keys and tokens are made of.
VALUE = r"[A-Za-z0-9+/_.@~-]{12,}={0,2}"
SECRET_WORDS = (r"(?i)(passw|passphrase|passcode|pwd|_pass\b|secret|token|api.?key|access.?key|credential"
                r"|auth(?!or)|private)")
# A name with such a word and what may stand between it and its value.
NAME = SECRET_WORDS + r"[\w.-]*(?: (?:key|phrase))?[\"'`\])]*"
ASSIGNED = r"[=:]>?[\"'` ]*$"
# A value in quotes, else up to white space, a closing tag or the next assignment.
ASSIGNED_VALUE = r"""("[^"]+"|'[^']+'|`[^`]+`|(?:(?![,;&][\w.-]+=|</)\S)+)"""
# Values that stand for a secret kept elsewhere or for none.
PLACEHOLDER = (r"(?i)^(true|false|null|none|nil|undefined|\*+|x+|\.+|<.*|[$%{].*|(os|process|env|self|this)\..*"
               r"|\w+\(.*|your\W.*|\[.*)$")
# Words that a quoted value may have.
QUOTED_WORDS = 200
SPACE = r"[ \t\n\r]+$"
HARMLESS_WORDS = r"(?i)(example|sample|dummy|phone|card|commit|sha\d*|md5|uuid|isbn|order|invoice)"
# Key formats of well-known services: a fixed prefix and a fixed alphabet.
KEY_FORMATS = (r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}"
               r"|AIza[0-9A-Za-z_-]{35}|sk_live_[0-9A-Za-z]{24,})$")
HINT = "[0-9]|AKIA|gh[pousr]_|xox|AIza|sk_live_"
CONTACT = r"^([^@]+@[^@]+\.[A-Za-z]{2,}|https?:.*|www\..*|[0-9.+-]+)$"
FEATURES = ("length", "digits", "capitals", "changes", "distinct", "dictionary", "test_path",
            "secret_near", "harmless_near", "assigned", "apart")
REDACTED = "[secret removed]"
# Documents with secrets that a task may hold in memory; more are joined by shuffling.
BROADCAST_DOCUMENTS = 100_000


def share(text: Column, pattern: str) -> Column:
    """Part of a text's characters that match a character class."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               path_col: str | None = "source") -> DataFrame:
    """Strings that could be secrets: ``(doc, place, value, before, after, path)``.

    ``place`` is the number of the word in its text and ``before`` and ``after`` are
    what stands around the string. A word may hold several, as in text without
    spaces. An assigned value in quotes may have several words. NULL texts have none.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    # Each word keeps the white space after it.
    words = F.split(F.col(text_col), r"(?<=[ \t\n\r])(?=[^ \t\n\r])")
    bare = lambda text: F.regexp_replace(text, SPACE, "")
    place = F.col("place")
    earlier = F.slice("w", F.greatest(place - 1, F.lit(1)), F.least("place", F.lit(2)))
    sign = F.col("word").rlike("[=:]") | F.get("w", F.greatest(place - 1, F.lit(0))).rlike("[=:]>?[ \t\n\r]*$")
    long = (F.length("word") >= MIN_LENGTH) & F.col("word").rlike(HINT)
    # A value starts in this word: after a name in it, or after one in the two words before.
    head = F.array_join("earlier", "")
    opened = F.when(head.rlike(NAME + r"\s*[=:]>?\s*$"), F.regexp_extract("rest", "^" + ASSIGNED_VALUE, 1)).when(
        head.rlike(NAME + r"\s*$"), F.regexp_extract("rest", "^[=:]>?" + ASSIGNED_VALUE, 1))
    within = F.concat(
        F.regexp_extract_all("word", F.lit(NAME + "[=:]>?" + ASSIGNED_VALUE), F.lit(2)),
        F.array(F.regexp_extract("rest", r"^\S*" + NAME + "[=:]>?" + ASSIGNED_VALUE, 2)))
    # Quotes around a value and punctuation after it are no part of it; a quote that never closes is dropped.
    plain = lambda v: F.regexp_replace(F.regexp_replace(v, r"""^(["'`])(.*)\1$""", "$2"), r"""^["'`]+|["'`,;)}\]>.]+$""", "")
    assigned = F.filter(F.transform(F.concat(F.array(F.coalesce(opened, F.lit(""))), within), plain), lambda v: v != "")
    strings = F.filter(F.regexp_extract_all("word", F.lit(VALUE), F.lit(0)),
                       lambda v: v.rlike("[0-9]") | v.rlike(KEY_FORMATS))
    found = (docs.select(F.col(id_col).alias("doc"), path.alias("path"), words.alias("w"))
             .select("doc", "path", "w", F.posexplode("w").alias("place", "word"))
             .filter(long | sign)
             .withColumns({"word": bare("word"), "earlier": earlier, "long": long,
                           "rest": F.array_join(F.slice("w", place + 1, F.when(
                               F.col("word").rlike("[\"'`]"), QUOTED_WORDS).otherwise(1)), "")})
             .withColumn("named", F.concat(F.array_join("earlier", ""), "word").rlike(SECRET_WORDS) & sign)
             .filter("long or named")
             .withColumn("value", F.explode(F.array_distinct(F.concat(
                 F.when(F.col("long"), strings).otherwise(F.array().cast("array<string>")),
                 F.when(F.col("named"), assigned).otherwise(F.array().cast("array<string>")))))))
    return found.select(
        "doc", "place", "value",
        F.concat_ws(" ", F.transform("earlier", bare), F.substring(
            "rest", F.lit(1), F.position("value", "rest") - 1)).alias("before"),
        F.coalesce(bare(F.get("w", place + 1)), F.lit("")).alias("after"),
        F.coalesce("path", F.lit("")).alias("path"))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to candidates."""
    value = F.col("value")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    runs = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0))
    known = F.filter(runs, lambda r: r.isin(dictionary)) if dictionary else F.array().cast("array<string>")
    near = F.concat_ws(" ", "before", "after")
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "digits": share(value, "[0-9]"),
        "capitals": share(value, "[A-Z]"),
        "changes": F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) / F.length(value),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "dictionary": F.length(F.array_join(known, "")) / F.length(value),
        "test_path": flag(F.col("path").rlike(r"(?i)(test|example|sample|fixture|docs?/)")),
        "secret_near": flag(F.col("before").rlike(SECRET_WORDS)),
        "harmless_near": flag(near.rlike(HARMLESS_WORDS)),
        "assigned": flag(F.col("before").rlike(ASSIGNED)),
        "apart": flag(F.col("before").rlike("[=:]>? +$")),
    })


def rule_labels(found: DataFrame) -> DataFrame:
    """Candidates whose ``label`` is certain: known key formats and assigned secrets, or harmless forms.

    A common word after a colon and a space is harmless, as in a sentence; other words there are not certain.
    """
    value = F.col("value")
    assigned = F.col("before").rlike(SECRET_WORDS) & F.col("before").rlike(ASSIGNED)
    in_sentence = (F.col("apart") == 1) & ~value.rlike("[0-9]")
    harmless = value.rlike(CONTACT) | value.rlike(PLACEHOLDER) | (
        in_sentence & ((F.col("dictionary") == 1) | (F.length(value) < 4)))
    return found.withColumn("label", F.when(value.rlike(KEY_FORMATS), 1.0).when(harmless, 0.0).when(
        assigned & ~in_sentence, 1.0)).filter(F.col("label").isNotNull())


def common_words(docs: DataFrame, text_col: str = "text", size: int = 3000) -> list[str]:
    """The dictionary: the ``size`` most common words of 3 to 12 letters a to z in all texts."""
    words = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0)))
    counts = docs.select(words.alias("word")).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def train_forest(labelled: DataFrame, trees: int = 20, depth: int = 6,
                 most_findings: int = 20_000) -> PipelineModel:
    """Fit the forest on labelled findings, of each label ``most_findings`` at most.

    Two made-up findings of each label, far from any real one, stand in if it is missing.
    """
    spark = labelled.sparkSession
    parts = []
    for label in (0.0, 1.0):
        part = (labelled.filter(F.col("label") == label)
                .orderBy(F.xxhash64("value", "before"), "value").limit(most_findings)
                .select(*FEATURES, "label"))
        stand_in = spark.createDataFrame([[-1.0] * len(FEATURES) + [label]] * 2, part.schema)
        parts += [part, stand_in]
    # Several passes over few rows: one partition each would only add tasks.
    rows = reduce(DataFrame.unionByName, parts).coalesce(4)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7)
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def judged(found: DataFrame, forest: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Add the forest's ``probability`` of a secret and whether it reaches the threshold."""
    scored = forest.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return (scored.withColumn("is_secret", F.col("probability") >= threshold)
            .drop("features", "rawPrediction", "prediction", *FEATURES))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = "source", labelled: DataFrame | None = None) -> DataFrame:
    """Judge every candidate in every whole text.

    ``labelled`` are findings with the columns of ``candidates`` and a ``label`` of
    0 or 1; without them, the documents' own certain findings are used. Returns
    ``(doc, place, value, before, after, path, probability, is_secret)``, one row
    per candidate; repeated rows are judged each.
    """
    dictionary = common_words(docs, text_col)
    folder = new_run_dir(docs.sparkSession, "secrets")
    found = stored(with_features(candidates(docs, id_col, text_col, path_col), dictionary),
                   f"{folder}/candidates")
    known = rule_labels(found) if labelled is None else with_features(labelled, dictionary)
    return judged(found, train_forest(stored(known, f"{folder}/labelled")))


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Replace the secrets among the findings in the texts; all other rows and columns stay.

    Short secrets and those without a digit may be common words, so they are replaced where they are assigned only.
    """
    secrets = (findings.filter("is_secret").groupBy("doc")
               .agg(F.collect_set("value").alias("_secrets"))
               .withColumn("_secrets", F.reverse(F.array_sort(
                   F.transform("_secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))))
    secrets = secrets.select(F.col("doc").alias("_doc"), F.col("_secrets.s").alias("_secrets"))
    if secrets.count() <= BROADCAST_DOCUMENTS:
        secrets = F.broadcast(secrets)
    # Longer secrets go first, as one may be part of another.
    cleaned = F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(
        F.aggregate("_secrets", F.col(text_col), lambda t, s: F.when(
            s.rlike(KEY_FORMATS) | (s.rlike("[0-9]") & (F.length(s) >= 8)), F.replace(t, s, F.lit(REDACTED)),
        ).otherwise(F.regexp_replace(t, F.concat(
            F.lit(f"({NAME}\\s*[=:]>?\\s*[\"'`]*)\\Q"), F.replace(s, F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
            F.lit("\\E(?![A-Za-z0-9])")), F.lit("$1" + REDACTED)))))
    return (docs.join(secrets, docs[id_col] == F.col("_doc"), "left")
            .withColumn(text_col, cleaned).drop("_doc", "_secrets").select(*docs.columns))
