"""Secrets in texts: candidates, and a random forest that drops false findings.

A candidate is a long run of letters and digits with at least one digit, a value
in an issuer's format, a value assigned to a word for secrets, or a password in
an address; the last three whatever their length and characters. A value ends
at white space. What tells a credential from an order number or a checksum is its make-up (length,
changes between kinds of characters, how much of it is dictionary words), the
path or address it stands in, and the words before it. A random forest learns
that from labelled findings and judges every candidate. Where there are no
labelled findings, it learns from examples made of templates (``EXAMPLES``).

Everything is column expressions and Spark ML; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.storage import cut_lineage

#: Distinct labelled findings that a forest is trained on at most, half of them
#: of each kind, chosen by a hash.
TRAINING_FINDINGS = 20_000

#: Words that tend to name a secret, and words that tend to name something harmless.
SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "access_key", "private_key", "credential", "auth", "bearer")
HARMLESS_WORDS = ("commit", "sha1", "sha256", "md5", "checksum", "digest", "uuid", "order", "invoice", "isbn", "card", "phone", "version", "example", "sample")
#: Common parts of identifiers, file names and addresses.
DICTIONARY = (
    "the", "and", "for", "with", "from", "this", "that", "file", "name", "user", "data", "test", "page", "image", "index", "item", "node", "list", "time",
    "date", "value", "type", "class", "model", "version", "release", "build", "config", "table", "report", "photo", "video", "product", "article", "section",
    "your", "here", "password", "token", "secret", "example", "sample", "change", "enter", "insert", "default", "null", "none", "true", "false", "undefined",
    "search", "result", "home", "about", "news", "blog", "post", "category", "public", "static", "content", "upload", "download", "document", "library",
    "local", "server", "service", "client", "account", "order", "number", "group", "project", "source", "target", "main", "master", "branch", "update",
)
#: Formats that issuers document: a finding of this form is a credential.
ISSUED_FORMATS = (
    r"(?<![A-Za-z0-9])((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])"
)

# What stands before an assigned value, and before a password in an address.
# Bounded, since look-behinds must be.
_ASSIGNED = "(?i:" + "|".join(SECRET_WORDS) + r")[\"']?\s{0,9}[=:]\s{0,9}[\"']?"
_ADDRESS = r"://[^\s/@:]{0,255}:"
# Matches start only where a run starts, so long runs take time in proportion.
_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
_VALUE = "|".join([
    rf"(?<=[=:\s\"'])(?<={_ASSIGNED})[^\s\"'<>\x01]*[^\s\"'<>\x01.,;:)\]}}]",
    rf"(?<=:)(?<={_ADDRESS})[^\s/\"'<>\x01]+(?=@)",
    ISSUED_FORMATS,
    _RUN,
])
FEATURES = ["length", "transitions", "digits", "capitals", "dictionary", "slashes", "in_address", "assigned", "secret_word", "harmless_word", "named", "issued", "password_place", "marks", "prose"]

#: Labelled examples: texts with secrets (1) and with what looks like them (0).
#: ``fill_example`` replaces what stands in braces.
EXAMPLES = (
    ("key AKIA{capitals16}", 1), ("ghp_{base36}", 1), ("sk_live_{base24}", 1), ("AIza{base35}", 1),
    ("{name}={base20}", 1), ("{name}={hex40}", 1), ('{name} = "{hex40}"', 1), ('{name} = "{base40}"', 1), ("{name}: {base24}", 1), ("{name}={digits16}", 1),
    ("{name}={made}7", 1), ("{name}: {made}4!{made2}", 1), ('"{name}": "{made}"', 1), ("{name}={made}", 1), ("{name} = {hex1}", 1), ("{name}={digits6}", 1),
    ("{name} {base40}", 1), ("{name} {hex40}", 1), ("authorization: bearer {base40}", 1),
    ("db://{made}:{made2}@{word}", 1), ("https://{word}:{base20}@{made}.com/{word2}", 1), ("db://{made}:{made2}{digits6}@{word}/{word2}", 1),
    ("commit {hex40}", 0), ("sha256 {hex64}", 0), ("checksum = {hex32}", 0), ("md5: {hex32}", 0), ("{made} {hex40}", 0), ("version={hex20}", 0), ("uuid {hex8}-{hex4}-{hex4}-{hex12}", 0),
    ("{name} checksum: {hex40}", 0), ("{name} commit {hex40}", 0), ("{name} order {digits16}", 0), ("order {digits16}", 0), ("card {digits16}", 0), ("{made} {digits16}", 0), ("{made}, {digits20}", 0),
    ("https://{made}.com/{word}/{word2}-{made2}/{hex20}", 0), ("{name} https://{made}.com/{word}/{hex32}", 0), ("https://{made}.com/{word}?id={base20}", 0),
    ("{word}/{word2}/{made}-{word}-{digits6}", 0), ("{made}-{word}-{made2}-{word2}-{digits6}", 0),
    ("{name}=your-{word}-{word2}-1", 0), ("{name}=example_{word}_{word2}", 0), ("{name}=/{word}/{word2}/{word}-{digits6}", 0), ('{name}: "/{word2}/{made}/{word}"', 0),
    ("{name}=${{made}}", 0), ("{name}=${DB_PASSWORD}", 0), ("{name}={{{word}}}", 0), ("{name}=%({word})s", 0), ("{name}=******", 0), ("{name}=null", 0), ("{name}: none", 0), ("{name}=undefined", 0), ("{name}=true", 0),
    ("{name}: {made} {made2}", 0), ("{name}: Remember me", 0), ("{name}: {word} {made}", 0),
)


def find_candidates(docs: DataFrame, kept: list[Column]) -> DataFrame:
    """One row per candidate: ``kept`` (expressions over ``docs``), ``word_no``
    (the white-space run it stands in), ``value``, ``word`` and ``before`` (the
    two runs before it, and what stands before it in its own)."""
    words = F.split("text", r"[\x20\x09-\x0D]+")
    may_hold = lambda own, w, i: (F.length(w) >= 15) | w.rlike("[=:]") | F.get(own, i - 1).rlike("[=:][\"']?$")
    # A lambda keeps the array of words computed once per text.
    near = F.transform(
        F.array(words),
        lambda own: F.filter(
            F.transform(own, lambda w, i: F.when(
                may_hold(own, w, i),
                F.struct(i.alias("word_no"), w.alias("word"), F.array_join(F.slice(own, F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))), " ").alias("words_before")),
            )),
            lambda x: x.isNotNull(),
        ),
    )[0]
    rows = docs.select(*kept, F.inline(near))
    names = [c for c in rows.columns if c not in ("words_before",)]
    # An assignment may begin in the words before. Values are set off by a
    # control character, so every second part is one.
    lead = F.concat(F.regexp_extract("words_before", "(?i:" + "|".join(SECRET_WORDS) + ")[\"']?\\s*[=:]?\\s*[\"']?$", 0), F.lit(" "))
    marked = F.regexp_replace(F.concat("lead", F.translate("word", "\x01", "\x02")), F.lit(_VALUE), F.lit("\x01$0\x01"))
    parts = rows.withColumn("lead", lead).withColumn("parts", F.split(marked, "\x01")).where(F.size("parts") > 1)
    found = parts.select("*", F.posexplode("parts").alias("place", "value")).where("place % 2 = 1")
    in_word = F.expr("substring(array_join(slice(parts, 1, place), ''), length(lead) + 1)")
    found = found.select(*names, "value", F.lower(F.concat_ws(" ", "words_before", in_word)).alias("before"))
    return found.where(F.col("value").rlike("[0-9]") | F.col("value").rlike(ISSUED_FORMATS) | F.col("before").rlike(f"({_ASSIGNED}|{_ADDRESS})$"))


def describe(findings: DataFrame) -> DataFrame:
    """``findings`` with the forest's inputs as columns named in ``FEATURES``."""
    value, length = F.col("value"), F.length("value")
    runs = F.regexp_replace(value, "[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++", "x")
    rest = lambda pattern, text=value: F.length(F.regexp_replace(text, pattern, ""))
    has = lambda words: F.col("before").rlike("|".join(words)).cast("double")
    return findings.withColumns({
        "length": length.cast("double"),
        "transitions": (F.length(runs) - 1) / length,
        "digits": 1 - rest("[0-9]") / length,
        "capitals": 1 - rest("[A-Z]") / length,
        "dictionary": 1 - rest("|".join(DICTIONARY), F.lower(value)) / length,
        "slashes": (length - rest("/")).cast("double"),
        "in_address": F.col("word").rlike(r"://|@|www\.|\.[a-z]{2,4}(/|$)").cast("double"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$").cast("double"),
        "secret_word": has(SECRET_WORDS),
        "harmless_word": has(HARMLESS_WORDS),
        "named": F.col("before").rlike(_ASSIGNED + "$").cast("double"),
        "issued": value.rlike(ISSUED_FORMATS).cast("double"),
        "password_place": (F.col("before").rlike(_ADDRESS + "$") & F.col("word").contains("@")).cast("double"),
        "marks": 1 - rest(r"[${}()%*\[\]]") / length,
        "prose": (value.rlike(r"^\p{L}\p{Ll}*$") & F.col("before").rlike(r":\s$")).cast("double"),
    })


def fill_example(text: Column, row: Column) -> Column:
    """``text`` with random parts, made of a hash of ``row``, for ``{name}`` (a
    word for secrets), ``{word}`` (a dictionary word), ``{made}`` (made-up
    letters), and ``{hex..}``, ``{base..}``, ``{capitals..}`` and ``{digits..}``
    followed by their length."""
    drawn = lambda kind: F.sha2(F.concat_ws(":", row.cast("string"), F.lit(kind)), 256)
    pick = lambda words, kind: F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.xxhash64(row, F.lit(kind)), F.lit(len(words))) + 1).cast("int"))
    made = lambda kind: F.substr(F.translate(drawn(kind), "0123456789abcdef", "aeiourtnslmdkpbg"), F.lit(1), pick(range(4, 11), kind))
    base = F.translate(F.base64(F.unhex(drawn("base"))), "+/=", "xY7")
    parts = {"name": pick(SECRET_WORDS, "name"), "word": pick(DICTIONARY, "word"), "word2": pick(DICTIONARY, "word2"), "made": made("made"), "made2": made("made2")}
    parts |= {f"hex{n}": F.substring(drawn("hex"), 1, n) for n in (1, 4, 8, 12, 20, 32, 40, 64)}
    parts |= {f"base{n}": F.substring(base, 1, n) for n in (20, 24, 35, 36, 40)}
    parts |= {f"digits{n}": F.substring(F.translate(drawn("digits"), "abcdef", "581379"), 1, n) for n in (6, 16, 20)}
    parts["capitals16"] = F.upper(F.substring(base, 1, 16))
    for name, part in parts.items():
        text = F.replace(text, F.lit(f"{{{name}}}"), part)
    return text


def example_findings(spark: SparkSession, per_example: int = 100, seed: int = 0) -> DataFrame:
    """Labelled findings for ``train_forest``: ``per_example`` of each of
    ``EXAMPLES``, between other words. They are made up; none is real."""
    kinds = F.array(*[F.struct(F.lit(text).alias("example"), F.lit(label).alias("is_secret")) for text, label in EXAMPLES])
    row = F.xxhash64("id", "example", F.lit(seed))
    texts = spark.range(per_example).select("id", F.inline(kinds)).select(
        fill_example(F.concat(F.lit("{made2} {made} "), "example", F.lit(" {made}")), row).alias("text"), "is_secret"
    )
    return find_candidates(texts, [F.col("is_secret")])


def _with_vector(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(described)


def train_forest(labelled: DataFrame, trees: int = 40, depth: int = 10) -> Model | None:
    """A forest from findings with ``is_secret``, or None unless both kinds
    are there. Uses at most ``TRAINING_FINDINGS`` distinct findings."""
    label = F.col("is_secret").cast("double").alias("is_secret")
    # A finding in a passage that many texts share counts once.
    once = labelled.groupBy("value", "before", label).agg(F.min("word").alias("word"))
    drawn = lambda kind: once.where(F.col("is_secret") == kind).orderBy(F.xxhash64("value", "before"), "value", "before").limit(TRAINING_FINDINGS // 2)
    rows = cut_lineage(describe(drawn(0).union(drawn(1))).select(*FEATURES, "is_secret"))
    if rows.select("is_secret").distinct().count() < 2:
        return None
    return RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=1).fit(_with_vector(rows))


def judge(findings: DataFrame, forest: Model | None) -> DataFrame:
    """``findings`` with the forest's ``probability`` of being a secret; 0 for
    all without a forest."""
    if forest is None:
        return findings.withColumn("probability", F.lit(0.0))
    judged = forest.transform(_with_vector(describe(findings)))
    return judged.select(*findings.columns, vector_to_array("probability")[1].alias("probability"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of every whole text, with the forest's verdict.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Without
    ``labelled`` findings the forest learns from ``example_findings``. Returns
    ``doc_id``, ``word_no``, ``value``, ``before``, ``probability`` and
    ``is_secret`` (0.5 or more). Null and empty texts have no candidates;
    repeated rows and values are all reported.
    """
    found = find_candidates(docs, [F.col("doc_id")])
    judged = judge(found, train_forest(example_findings(docs.sparkSession) if labelled is None else labelled))
    return judged.select("doc_id", "word_no", "value", "before", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced in ``text``; all rows and
    columns stay. Equal texts share their findings, whatever their ids.

    A long secret is replaced wherever it stands in its text, a shorter one of
    letters and digits wherever it stands alone, and any other only where it is
    assigned or part of an address, since it may be an ordinary word."""
    found = find_candidates(docs, [F.xxhash64("text").alias("doc_id")])
    judged = judge(found, train_forest(example_findings(docs.sparkSession))).where("probability >= 0.5")
    secrets = cut_lineage(judged.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set("value").alias("secrets")))
    # Longest first, so that no secret is cut by a shorter one inside it.
    longest = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    quoted = lambda secret: F.regexp_replace(secret, "([^A-Za-z0-9])", r"\\$1")
    alone = lambda secret: F.when(secret.rlike("^(?=.*[0-9])(?=.*[A-Za-z]).{6,}$"), "(?<![A-Za-z0-9])").otherwise(f"(?<={_ASSIGNED}|{_ADDRESS})")
    new = mask.replace("\\", "\\\\").replace("$", "\\$")
    hidden = F.aggregate(longest, F.col("row.text"), lambda text, secret: F.when(F.length(secret) >= 16, F.replace(text, secret, F.lit(mask))).otherwise(
        F.regexp_replace(text, F.concat(alone(secret), quoted(secret), F.lit("(?![A-Za-z0-9])")), F.lit(new))
    ))
    rows = docs.select(F.xxhash64("text").alias("key"), F.struct(*docs.columns).alias("row")).join(secrets, "key", "left")
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(hidden)
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
