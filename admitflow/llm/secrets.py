"""Secret scanning with a random forest that sorts out false findings.

Candidates are long runs of letters and digits that no ordinary word looks
like, whatever is assigned to a credential's name, the bodies of private keys, and
passwords within addresses. Each is described by its length, the changes between
kinds of character, how much of it dictionary words cover, whether it is part of a
path or address, and the words beside it. A random forest trained on labelled findings then
gives the chance that it is a secret.

Everything runs as column expressions and Spark ML. A document's candidates
come from its own row; only findings, which are few, are shuffled.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Twelve or more characters of a key's alphabet with a digit or eight capitals among them.
VALUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*(?:[0-9]|[A-Z]{8}))[A-Za-z0-9+/_-]{12,}={0,2}"
CREDENTIAL_WORDS = "passw|pwd|secret|token|api.?key|access.?key|auth(?!or(?!i))|credential|private.?key|bearer"
#: A credential's name with its sign of assignment, then the value: quoted, or up to white space or the next assignment.
ASSIGNED = (
    rf"(?i)((?:{CREDENTIAL_WORDS})[\w.-]*+[\"']?\]?[ \t]{{0,3}}(?:={{1,3}}+>?+|:=?+)[ \t]{{0,3}}(?:(?:bearer|basic)[ \t]+)?+)"
    r"(?:\"([^\"\n]{1,200})\"|'([^'\n]{1,200})'|[\"']?([^\s\"']\S*?)(?=[.,;:)\]}>\"']{0,3}(?:\s|$)|[;&,][\w.-]{1,40}=))"
)
#: A private key's first line, then its body over all lines up to the last one or the text's end.
KEY_BODY = r"(-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----)\s*([\s\S]{16,20000}?)(?=\s*(?:-----END|\z))"
#: The user of an address, then the password.
ADDRESS_PASSWORD = r"(://[^\s/:@]{0,60}:)([^\s/@]{1,200})@"
#: Variables, calls and constants that stand where a value would.
REFERENCE = r"(?i)^(\$.*|%\w+%|\{.*|<.*|\[.*|[a-z_][\w.]*[(\[].*|none|null|nil|true|false|undefined|\*+|x{3,})$"
#: Published formats of issued keys.
ISSUED = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35})$"
_IN_ADDRESS = r"^://[^\s/:@]*:$"
FEATURES = ["length", "transitions", "digits", "capitals", "hexadecimal", "dictionary", "path", "credential_word", "assigned", "password", "reference"]
REPLACEMENT = "[secret]"


def frequent_words(documents: DataFrame, size: int = 20_000) -> DataFrame:
    """``word``: the corpus's ``size`` most frequent lower-case words of three to twenty letters."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit("(?<![a-z0-9])[a-z]{3,20}(?![a-z0-9])"), F.lit(0)))
    counts = documents.select(words.alias("word")).groupBy("word").count()
    return counts.orderBy(F.desc("count"), "word").limit(size).select("word")


def find_candidates(documents: DataFrame) -> DataFrame:
    """Each distinct candidate of a document with the strongest evidence that any of its places gives.

    The columns are ``doc_id, value, context, path, credential_word, assigned,
    password``; ``context`` is the text before the most telling place. ``assigned``
    is one half after a colon and a space, which prose has too.
    """
    words = F.split("text", r"\s+")
    beside = lambda words, k, step: F.coalesce(F.substring(F.get(words, k + step), -40, 40), F.lit(""))

    def hit(words: Column) -> Column:
        found = F.transform(words, lambda x, k: F.when(
            (F.length(x) >= 12) & x.rlike(VALUE),
            F.struct(x.alias("word"), F.concat_ws(" ", beside(words, k, -2), beside(words, k, -1)).alias("before"), F.lit(False).alias("whole")),
        ))
        return F.filter(found, lambda x: x.isNotNull())

    def named(match: Column) -> Column:
        part = lambda k: F.regexp_extract(match, ASSIGNED, k)
        return F.struct(F.concat(part(2), part(3), part(4)).alias("word"), part(1).alias("before"), F.lit(True).alias("whole"))

    def exposed(pattern: str) -> Column:
        part = lambda match, k: F.regexp_extract(match, pattern, k)
        return F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda x: F.struct(part(x, 2).alias("word"), part(x, 1).alias("before"), F.lit(True).alias("whole")))

    runs = F.get(F.transform(F.array(words), hit), F.lit(0))
    assigned = F.transform(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0)), named)
    hits = documents.select("doc_id", F.explode(F.concat(runs, assigned, exposed(KEY_BODY), exposed(ADDRESS_PASSWORD))).alias("hit"))
    found = F.when(F.col("hit.whole"), F.array("hit.word")).otherwise(F.regexp_extract_all("hit.word", F.lit(VALUE), F.lit(0)))
    values = hits.select("doc_id", "hit", F.explode(found).alias("value"))
    left = F.call_function("substring_index", F.col("hit.word"), F.col("value"), F.lit(1))
    context = F.when(F.col("hit.whole"), F.col("hit.before")).otherwise(F.concat_ws(" ", "hit.before", left))
    # Signs that mark a path or address around a run may well belong to a password.
    path = F.when(F.col("hit.whole"), F.col("value").rlike(r"://|^www\.|^(~|\.{0,2})/\w+/|^[\w.+-]+@[\w-]+(\.[\w-]+)+$"))
    path = path.otherwise(F.col("hit.word").rlike(r"://|^www\.|\w/\w+/|\\|@|\.\w{2,4}$"))
    number = lambda test: test.cast("double")
    before = F.col("context")
    places = values.select("doc_id", "value", context.alias("context"), number(path).alias("path")).select(
        "*",
        number(F.lower("context").rlike(f"{CREDENTIAL_WORDS}|{_IN_ADDRESS}")).alias("credential_word"),
        F.when(before.rlike(":\\s+$"), 0.5).otherwise(number(before.rlike("[=:]>?\\s*[\"']?$|[=:]\\s*(?i:bearer|basic)\\s+$|KEY(?: BLOCK)?-----$"))).alias("assigned"),
        number(F.lower("context").rlike(f"(passw|pwd)[\\w.-]*[\"']?\\]?\\s*[=:]+>?\\s*[\"']?$|{_IN_ADDRESS}")).alias("password"),
    )
    telling = F.struct(F.col("credential_word") + F.col("assigned"), -F.col("path"), "context")
    return places.groupBy("doc_id", "value").agg(
        F.max_by("context", telling).alias("context"),
        F.min("path").alias("path"),
        F.max("credential_word").alias("credential_word"),
        F.max("assigned").alias("assigned"),
        F.max("password").alias("password"),
    )


def with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The candidates with the columns of ``FEATURES``; ``dictionary(word)`` must be small, as ``frequent_words`` is."""
    value, length = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    runs = candidates.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    covered = runs.join(F.broadcast(dictionary), "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    number = lambda test: test.cast("double")
    return candidates.join(covered, "value", "left").select(
        "doc_id", "value", "context",
        length.cast("double").alias("length"),
        share("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]").alias("transitions"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        number(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")).alias("hexadecimal"),
        (F.coalesce("covered", F.lit(0)) / length).alias("dictionary"),
        "path", "credential_word", "assigned", "password",
        number(value.rlike(REFERENCE)).alias("reference"),
    )


def label_by_format(findings: DataFrame) -> DataFrame:
    """Labels for training where a finding speaks for itself, in ``label``; doubtful ones are left out.

    Keys of a published format, mixed values assigned to a credential's name, and
    whatever is assigned to a password's name are secrets. Plain numbers elsewhere,
    parts of addresses, variables, ordinary words after a colon, and values without
    any sign of a credential beside them are not.
    """
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1)
    named = (F.col("credential_word") > 0) & (F.col("assigned") > 0)
    plain = (F.col("path") == 0) & (F.col("reference") == 0)
    password = (F.col("password") > 0) & ((F.col("assigned") == 1) | mixed)
    secret = F.col("value").rlike(ISSUED) | (named & mixed & (F.col("length") >= 16)) | (named & plain & ((mixed & (F.col("length") >= 8)) | password))
    word = (F.col("assigned") < 1) & ((F.col("dictionary") > 0.99) | (F.col("length") < 3))
    harmless = (F.col("digits") == 1) | ~plain | word | ~((F.col("credential_word") > 0) | (F.col("assigned") > 0))
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label IS NOT NULL")


def train_forest(labelled: DataFrame, max_findings: int = 20_000, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """A forest over ``FEATURES`` from findings with a ``label`` of 0 or 1; None without both.

    ``max_findings`` bounds the training sample of each label, on average, by a hash
    of the value, so rare secrets are all kept. Both labels weigh the same in all.
    """
    sizes = {r["label"]: r["count"] for r in labelled.where("label IN (0, 1)").groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    by_label = lambda of: F.when(F.col("label") == 1, of(sizes[1])).otherwise(of(sizes[0]))
    share = by_label(lambda n: min(1.0, max_findings / n))
    sample = labelled.where("label IN (0, 1)").where(F.pmod(F.xxhash64("value", "doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = sample.withColumn("weight", by_label(lambda n: max(1.0, max_findings / n)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="label", featuresCol="features", weightCol="weight")
    return PipelineModel([vectors, forest.fit(vectors.transform(sample))])


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, value, context, probability, is_secret`` for every distinct candidate of each document.

    ``labelled`` holds reviewed findings with the columns of ``with_features`` and
    ``label``; without it, the corpus's own clear cases train the forest. If those
    are all of one kind there is nothing to learn, and a candidate counts as a
    secret if ``label_by_format`` calls it one. Null and empty texts have no
    candidates. Other columns are not read.
    """
    texts = documents.select("doc_id", "text")
    dictionary = frequent_words(texts).checkpoint()
    findings = with_features(find_candidates(texts), dictionary).checkpoint()
    model = train_forest(label_by_format(findings) if labelled is None else labelled)
    if model is None:
        clear = label_by_format(findings).select("doc_id", "value", F.col("label").alias("probability"))
        judged = findings.join(clear, ["doc_id", "value"], "left").fillna({"probability": 0.0})
    else:
        judged = model.transform(findings).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "value", "context", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with each secret in their text replaced by ``REPLACEMENT``; all rows and columns stay.

    Rows are told apart by id and text together, so null and repeated ids are redacted like any other.
    """
    row_id = F.xxhash64("doc_id", "text")
    secrets = scan_secrets(documents.select(row_id.alias("doc_id"), "text")).where("is_secret")
    # Longest first, so that a secret within another leaves no rest.
    longest = F.transform(F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False), lambda x: x["value"])
    per_document = secrets.groupBy(F.col("doc_id").alias("row_id")).agg(longest.alias("secrets"))
    rows = documents.select(F.struct("*").alias("document"), row_id.alias("row_id")).join(per_document, "row_id", "left")

    def without(text: Column, value: Column) -> Column:
        quoted = F.concat(F.lit("\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        # Short or plain values may be part of other words, which stay.
        alone = F.regexp_replace(text, F.concat(F.lit(r"(?<!\w)"), quoted, F.lit(r"(?!\w)")), F.lit(REPLACEMENT))
        return F.when(value.rlike(f"^{VALUE}$"), F.replace(text, value, F.lit(REPLACEMENT))).otherwise(alone)

    redacted = F.aggregate("secrets", F.col("document.text"), without)
    text = F.coalesce(redacted, "document.text")
    return rows.select(*[(text if c == "text" else F.col("document")[c]).alias(c) for c in documents.columns])
