"""Leaked credentials in texts: patterns propose, a random forest rejects false positives.

Candidates are runs of 16 or more characters of keys and tokens, with letters and digits, and
whatever a word such as "password" or "token" gives a value to, from 6 characters on. The
forest judges each by its length, its characters and their transitions, how much of it
dictionary words cover, whether it is part of a path, and the words next to it. It learns
from labelled findings. Everything runs as DataFrame expressions and Spark ML in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.sources.storage import materialize
from ratingcast.sources.tables import read_table

_CHARS = "A-Za-z0-9+/_-"
_RUN = (
    f"(?<![{_CHARS}])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[{_CHARS}]{{16,}}={{0,2}}"
)
#: But for secretaries, authors and tokenizers.
SECRET_WORDS = (
    r"(?i:secret(?!ar)|token(?!iz)|passw|passphrase|pwd|api.?key|credential|auth(?!ors?\b)|private.?key|access.?key)"
)
_SCHEME = "(?i:bearer|basic) "
# Most positions fail at the first, short look behind.
_AFTER_SECRET_WORD = (
    rf"(?<=[=:\s\"'])(?<=[=:]\s{{0,2}}(?:{_SCHEME})?[\"']?)"
    rf"(?<={SECRET_WORDS}[\w-]{{0,16}}[\"']?\s{{0,2}}[=:]\s{{0,2}}(?:{_SCHEME})?[\"']?)(?!{_SCHEME})"
)
#: In quotes a value may hold spaces; without them it ends at one.
CANDIDATE = (
    rf"{_AFTER_SECRET_WORD}(?:(?<=[\"'])[^\"'\r\n]{{6,}}+(?=[\"'])|[^\s\"',;]{{6,}})|{_RUN}"
)
#: Common parts of identifiers, names and paths.
DICTIONARY = (
    "about access account action address admin archive article asset author backup base "
    "build cache client cloud code commit common config content country data date default "
    "demo detail document download east error event example export feature file final folder "
    "format group guide header history home html http image import index info item latest "
    "library license list local main master media message model module month name network "
    "news north number object order package page part photo policy post product profile "
    "project public query record release report request resource result sample script search "
    "section server service session setting source south start static status style summary "
    "system table template test text theme time title type update upload user value version "
    "video view web week west year"
).split()
PLAIN_WORDS = r"(?i)commit|digest|checksum|sha-?\d|md5|uuid|version|image|href|http|file|path|see "
CONTEXT_CHARS = 40
#: The forest learns from about so many labelled findings, chosen by hash.
LABELLED_FINDINGS = 20_000
REMOVED = "[secret]"

FEATURES = (
    "length", "digits", "cases", "transitions", "usual_pairs", "symbols", "variety", "words",
    "placeholder", "in_path", "assigned", "quoted", "secret_words", "plain_words",
)
#: What a scan adds to the columns of its texts.
FOUND = ("start", "end", "value", "score", "is_secret")


def find_candidates(texts: DataFrame) -> DataFrame:
    """One row for each candidate: the other columns of ``texts``, start and end (code
    points, end exclusive), value and what stands before and after it."""
    other = [c for c in texts.columns if c != "text"]
    found = texts.where(F.col("text").rlike(CANDIDATE)).select(
        *other,
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split("text", CANDIDATE, -1).alias("between"),
    )
    # Lengths add up to positions; each match follows the piece of the same number.
    lengths = F.zip_with("between", "values", lambda b, v: F.length(b) + F.coalesce(F.length(v), F.lit(0)))
    found = found.withColumn("lengths", lengths).select("*", F.posexplode("values").alias("number", "value"))
    before, after = F.get("between", F.col("number")), F.get("between", F.col("number") + 1)
    end = F.aggregate(F.slice("lengths", F.lit(1), F.col("number") + 1), F.lit(0), lambda a, x: a + x)
    return found.select(
        *other,
        (end - F.length("value")).cast("long").alias("start"),
        end.cast("long").alias("end"),
        "value",
        F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
    )


def _share(pattern: str) -> Column:
    return F.length(F.regexp_replace("value", f"[^{pattern}]", "")) / F.length("value")


def describe(candidates: DataFrame) -> DataFrame:
    """Adds the features that the forest judges by."""
    kind_changes = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
    dictionary = "(?i)" + "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w)))
    pairs = sorted({word[i : i + 2] for word in DICTIONARY for i in range(len(word) - 1)})
    features = {
        "length": F.length("value"),
        "digits": _share("0-9"),
        "cases": F.least(_share("a-z"), _share("A-Z")),
        "transitions": F.regexp_count("value", F.lit(kind_changes)) / F.length("value"),
        "usual_pairs": F.regexp_count("value", F.lit(f"(?i)(?={'|'.join(pairs)})")) / F.length("value"),
        "symbols": 1 - _share("A-Za-z0-9"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "words": 1 - F.length(F.regexp_replace("value", dictionary, "")) / F.length("value"),
        "placeholder": F.col("value").rlike(r"^[<$%{\[(]|[(\[]|\*{3}|(?i)^your|x{4}|example").cast("int"),
        "in_path": F.regexp_count("value", F.lit("/")) + F.col("before").rlike(r"[/.:\\]$").cast("int"),
        "assigned": F.col("before").rlike(rf"[=:]\s*(?:{_SCHEME})?[\"']?$").cast("int"),
        "quoted": F.col("before").rlike(r"[\"']$").cast("int"),
        "secret_words": F.regexp_count("before", F.lit(SECRET_WORDS)),
        "plain_words": F.regexp_count("before", F.lit(PLAIN_WORDS)) + F.col("after").rlike(r"^\.\w").cast("int"),
    }
    return candidates.select("*", *(features[name].cast("double").alias(name) for name in FEATURES))


def train(labelled: DataFrame, most_findings: int = LABELLED_FINDINGS) -> PipelineModel | None:
    """A forest from labelled findings: ``text`` with the surroundings of a finding and
    ``is_secret``, whether the candidates in it are secrets. Rows without either don't count; without any findings there is no forest."""
    labelled = labelled.select("text", "is_secret").where("text is not null and is_secret is not null")
    share = min(1.0, most_findings / max(1, labelled.count()))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    findings = describe(find_candidates(labelled.where(chance < share)))
    # The forest reads its findings once for each level of its trees.
    findings = materialize(findings.select("is_secret", *FEATURES))
    if findings.isEmpty():
        return None
    forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=8, seed=1)
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    return Pipeline(stages=steps).fit(findings.withColumn("label", F.col("is_secret").cast("double")))


def template_findings(documents: DataFrame, most: int = LABELLED_FINDINGS) -> DataFrame:
    """Labelled findings for a start, until reviewed ones exist: about ``most``, one for each
    of so many documents, chosen by hash.

    A document gives its digest, in a form and among words that are typical either for
    credentials or for harmless values, between words of its own.
    """
    share = min(1.0, most / max(1, documents.count()))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    documents = documents.where(chance < share).select(F.coalesce("text", F.lit("")).alias("text"))
    one_of = lambda n: F.get("names", F.pmod(F.xxhash64(F.lit(n), "text"), F.lit(len(DICTIONARY))).cast("int"))
    documents = (
        documents.withColumns({"digest": F.sha2("text", 256), "names": F.array(*map(F.lit, DICTIONARY))})
        .withColumns({"base64": F.regexp_replace(F.base64(F.unhex("digest")), "=", ""), "words": F.array(*map(one_of, range(4)))})
    )
    digest, base64 = F.col("digest"), F.col("base64")
    letters = F.translate(base64, "0123456789+/", "ghijkmnpqrst")
    word = lambda n: F.get("words", F.lit(n))
    of_length = lambda text, low, high: F.left(text, (F.pmod(F.xxhash64(F.lit("length"), "text"), F.lit(high - low + 1)) + low).cast("int"))
    # Reads like a word, but is in no dictionary.
    other_word = F.concat(F.left(word(0), F.lit(4)), F.right(word(1), F.lit(4)))
    forms = (
        (True, 'token = "', F.left(digest, F.lit(40)), '"'),
        (True, "api_key: ", F.left(base64, F.lit(32)), ""),
        (True, "password='", of_length(base64, 8, 20), "'"),
        (True, "passwd: ", of_length(base64, 8, 15), ""),
        (True, "client_secret=", of_length(letters, 8, 32), ""),
        (True, "db_password=", F.lower(of_length(letters, 8, 20)), ""),
        (True, 'password = "', of_length(letters, 8, 20), '"'),
        (True, 'passphrase: "', F.array_join("words", " "), '"'),
        (True, "AWS_SECRET_ACCESS_KEY=", F.left(base64, F.lit(40)), ""),
        (True, "Authorization: Bearer ", base64, ""),
        (False, "commit ", F.left(digest, F.lit(40)), ""),
        (False, "sha256: ", digest, ""),
        (False, "https://example.com/", F.concat(word(0), F.lit("/"), word(1), F.lit("-2024/"), F.left(digest, F.lit(8))), ".html"),
        (False, "", F.concat(word(0), F.lit("_"), word(1), F.lit("_report_2023")), ""),
        (False, "md5 checksum ", F.left(digest, F.lit(32)), " "),
        (False, "password: ", other_word, " before use"),
        (False, "Password: ", F.concat(word(0), F.lit("ed")), " for all"),
        (False, "auth_token: ", F.concat(word(0), word(1)), ""),
        (False, "password = ", F.concat(word(0), F.lit("."), word(1), F.lit("["), word(2), F.lit("]")), ""),
        (False, 'secret: "', F.concat(F.lit("<"), word(0), F.lit("-"), word(1), F.lit(">")), '"'),
        (False, "API_KEY=", F.concat(F.lit("${"), F.upper(word(0)), F.lit("_KEY}")), ""),
        (False, "password=", F.concat(F.lit("${"), F.upper(of_length(letters, 4, 16)), F.lit("}")), ""),
    )
    made = [
        F.struct(F.concat(F.lit(before), value, F.lit(after)).alias("finding"), F.lit(secret).alias("is_secret"))
        for secret, before, value, after in forms
    ]
    number = F.pmod(F.xxhash64(F.lit("form"), "text"), F.lit(len(made))).cast("int")
    # Neighbouring text without candidates or secret words of its own.
    near = F.regexp_replace(F.left("text", F.lit(80)), f"[{_CHARS}]{{16,}}", "")
    near = F.regexp_replace(near, SECRET_WORDS, "")
    made = documents.select(near.alias("near"), F.get(F.array(*made), number).alias("made"))
    space = F.lit(" ")
    findings = F.concat("near", space, F.col("made.finding"), space, "near").alias("text")
    return materialize(made.select(findings, F.col("made.is_secret").alias("is_secret")))


def scan_secrets(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """One row for each candidate in ``texts``: their other columns, start and end (code
    points, end exclusive), value, score (0 to 1) and is_secret (from 0.5). Null and empty
    texts have none; repeated rows repeat their findings; without a forest all score 1. Other
    columns that are named like these give way to them."""
    own = [c for c in texts.columns if c not in ("text", *FOUND)]
    # Own columns travel in one, as they might be named like a feature.
    judged = find_candidates(texts.select((F.struct(*own) if own else F.lit(0)).alias("own"), "text"))
    score = F.lit(1.0)
    if model:
        judged = model.transform(describe(judged))
        score = F.get(vector_to_array("probability"), F.lit(1))
    judged = judged.select("own", "start", "end", "value", F.coalesce(score, F.lit(0.0)).alias("score"))
    columns = [F.col("own").getField(c).alias(c) for c in own]
    return judged.select(*columns, "start", "end", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def remove_secrets(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``documents`` with each secret in text replaced by ``[secret]``; all else stays, other
    mentions of the same characters included.

    Only documents with candidates are joined with their findings.
    """
    suspect = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    suspects = documents.where(suspect).select(F.struct(*documents.columns).alias("own"), F.xxhash64("text").alias("row"))
    found = scan_secrets(suspects.select("row", "own.text").dropDuplicates(["row"]), model)
    # Whether each candidate of a text is a secret, in the order of the text.
    verdicts = F.transform(F.array_sort(F.collect_list(F.struct("start", "is_secret"))), lambda x: x["is_secret"])
    verdicts = found.groupBy("row").agg(verdicts.alias("verdicts"), F.max("is_secret").alias("any"))
    mended = suspects.join(verdicts.where("any"), "row", "left")
    text = F.col("own.text")
    values = F.zip_with(
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), "verdicts", lambda v, secret: F.when(secret, REMOVED).otherwise(v)
    )
    pieces = F.zip_with(F.split(text, CANDIDATE, -1), values, lambda b, v: F.concat(b, F.coalesce(v, F.lit(""))))
    clean = F.when(F.col("verdicts").isNull(), text).otherwise(F.array_join(pieces, ""))
    columns = [clean.alias(c) if c == "text" else F.col("own").getField(c).alias(c) for c in documents.columns]
    return documents.where(~suspect).unionByName(mended.select(*columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the stored documents with its score; values only as digests."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(documents, train(template_findings(documents)))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")
