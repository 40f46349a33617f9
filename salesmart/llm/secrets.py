"""Secret scan whose false positives are removed by a random forest.

A pattern proposes every long token with letters and digits, however many one word holds,
and whatever follows a credential word, however short. Most of these are checksums, host names, file
names, identifiers or plain words. A random forest, trained from labelled findings, keeps the secrets. It sees
the token's length and character transitions, how much of it is dictionary words, whether it is part
of a path, and the words before it.

Everything is a DataFrame expression or Spark's own forest. Null and empty texts hold no token.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a token. ``=`` only pads its end; before that it separates a name from a value.
CHARACTERS = r"A-Za-z0-9+/_.~:@\-"
#: A code point that Unicode keeps out of texts. With a digit it marks where a token begins and ends;
#: one that stands in a text all the same is kept as ``PLAIN``.
MARK = "\ufdd0"
PLAIN, BEGIN, END = MARK + "0", MARK + "1", MARK + "2"
#: Words that announce a credential, and words that announce a harmless token.
CREDENTIAL_WORDS = "token key apikey api_key secret client_secret password passwd pwd auth authorization bearer credential access_key private_key".split()
HARMLESS_WORDS = "commit sha sha1 sha256 md5 checksum digest hash uuid guid id revision build version etag ref order invoice tracking".split()
PASSWORD_WORDS = ["password", "passwd", "pwd"]
#: Words that names, hosts and placeholders are made of.
DICTIONARY = (
    "example test user mail image file data page post item index home static assets download upload www http https "
    "com org net html json version release build server host local admin your here change sample dummy placeholder "
    "the and for with from this that name type list none null true false required optional string value enter reset "
    "forgot default empty config env input field function return"
).split()
FEATURES = ["length", "transitions", "digits", "upper", "dictionary", "path", "credential_word", "harmless_word", "distinct", "symbols", "assigned", "password"]


def _label(words: list[str]) -> str:
    return rf"(?<![A-Za-z0-9])(?i:{'|'.join(sorted(words, key=len, reverse=True))})(?![A-Za-z0-9])"


LABEL = _label(CREDENTIAL_WORDS)
#: What assigns a value to a name, as in ``name = "``, ``"name":"``, ``name is`` and ``<name>``.
ASSIGNED = r"""\\?["']?\]?(?:\s*(?:[:=]+>?|>)\s*|\s+(?:is|was)\s+)\\?["'(<\[]?"""
FOLLOWED = rf"""(?:{ASSIGNED}|["']?\s+\\?["'(<\[]?)"""
_NAMED = rf"""{LABEL}\\?["']?[:=]"""
#: A quoted value ends with its quote. Others end at a blank, without the punctuation before it, or
#: where the next field, a tag or the quote around the whole assignment follows.
VALUE = "|".join([
    rf"""(?<=\\")[^\s"{MARK}]+?(?=\\")""",
    rf"""(?<=")[^\s"{MARK}]++(?:(?<=\\)"[^\s"{MARK}]++)*+(?=")""",
    rf"""(?<=')[^\s'{MARK}]++(?=')""",
    rf"""(?!["'])[^\s{MARK}]+?(?=[.,;:)\]}}>"']{{0,8}}(?:\s|$)|[?&;,|][\w.\-]{{1,64}}=|["'\\](?![A-Za-z0-9])|</|{MARK}|{_NAMED})""",
])
#: A name before a colon and a long token, without the punctuation after it or a credential's name in it.
TOKEN = (
    rf"(?<![{CHARACTERS}])(?![{CHARACTERS}]{{0,15}}{_NAMED})((?:[A-Za-z_]++:)?+)"
    rf"([{CHARACTERS}]{{16,}}?={{0,2}})(?=[.:]{{0,8}}(?![{CHARACTERS}=])|{_NAMED})"
)
PROPOSED = rf"((?:{LABEL}{FOLLOWED}){{1,4}})({VALUE})|{TOKEN}"


def _marked(text: Column) -> Column:
    """The text with every proposed token between ``BEGIN`` and ``END``."""
    return F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(PLAIN)), PROPOSED, f"$1$3{BEGIN}$2$4{END}")


def _unmarked(text: Column) -> Column:
    for mark, plain in ((BEGIN, ""), (END, ""), (PLAIN, MARK)):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def _tokens(before: Column, word: Column) -> Column:
    """``token`` and ``context`` of every marked token in a word."""
    parts = F.split(word, BEGIN)
    # What stands between the tokens names them, as in {"id":"...","api_key":"..."}.
    between = F.transform(parts, lambda part: F.call_function("substring_index", part, F.lit(END), F.lit(-1)))

    def found(part: Column, i: Column) -> Column:
        lead = F.array_join(F.slice(between, F.greatest(i - 15, F.lit(1)), F.least(i, F.lit(16))), "")
        field = F.regexp_extract(lead, r"[,;&?{]([^,;&?{]*[A-Za-z][^A-Za-z]*)$", 1)
        context = F.when(field != "", field).otherwise(F.concat_ws(" ", before, lead))
        return F.when(i > 0, F.struct(F.substring_index(part, END, 1).alias("token"), _unmarked(context).alias("context")))

    return F.filter(F.transform(parts, found), lambda x: x.isNotNull())


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``position`` in words, ``token`` and ``context`` of every proposed token.

    The context is the field name before the token, or else up to three words before it.
    """
    split = docs.select(key, F.split(_marked(F.coalesce(F.col(text), F.lit(""))), r"\s+").alias("_words"))

    def place(word: Column, i: Column) -> Column:
        before = F.concat_ws(" ", *[F.get("_words", i - back) for back in (3, 2, 1)])
        return F.when(word.contains(BEGIN), F.struct(i.alias("position"), word.alias("word"), before.alias("before")))

    places = F.filter(F.transform("_words", place), lambda x: x.isNotNull())
    found = split.select(key, F.explode(places).alias("_place")).select(key, "_place.*")
    found = found.select(key, "position", F.explode(_tokens(F.col("before"), F.col("word"))).alias("_found")).select(key, "position", "_found.*")
    announced = F.col("context").rlike(f"{LABEL}{FOLLOWED}$")
    return found.where(announced | F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]"))


def _mentions(words: list[str]) -> Column:
    return F.lower("context").rlike(rf"(?:^|[^a-z0-9])(?:{'|'.join(words)})(?:$|[^a-z0-9])").cast("double")


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows with ``token`` and ``context``."""
    token, size = F.col("token"), F.length("token")
    left = lambda pattern: F.length(F.regexp_replace(token, pattern, ""))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    unknown = F.regexp_replace(F.lower(token), "|".join(sorted({*DICTIONARY, *CREDENTIAL_WORDS}, key=len, reverse=True)), "")
    return found.withColumns({
        "length": size.cast("double"),
        "transitions": (F.length(classes) - 1) / size,
        "digits": 1 - left("[0-9]") / size,
        "upper": 1 - left("[A-Z]") / size,
        "dictionary": 1 - F.length(unknown) / size,
        "path": (token.rlike(r"[/.@].*[/.]|\.[a-z]{2,4}$|@") | F.col("context").rlike(r"://\S*$")).cast("double"),
        "credential_word": _mentions(CREDENTIAL_WORDS),
        "harmless_word": _mentions(HARMLESS_WORDS),
        "distinct": F.size(F.array_distinct(F.split(token, ""))) / size,
        "symbols": left("[A-Za-z0-9]") / size,
        "assigned": F.col("context").rlike(f"{LABEL}{ASSIGNED}$").cast("double"),
        "password": F.col("context").rlike(f"{_label(PASSWORD_WORDS)}{FOLLOWED}$").cast("double"),
    })


def invented_findings(spark: SparkSession, rows: int = 10000) -> DataFrame:
    """Labelled findings to start with: ``token``, ``context`` and ``label`` (1 is a secret).

    All tokens are hashes of row numbers in the shapes that credentials and their look-alikes have.
    Short ones follow a credential word: passwords, and the plain words and numbers of ordinary text.
    Findings that people have reviewed can be added or put in their place.
    """
    hexed = lambda salt: F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")).cast("binary"), 256)
    based = F.regexp_replace(F.base64(F.unhex(hexed("b"))), "=", "")
    uuid = F.concat_ws("-", *[F.substring(hexed("u"), a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    pick = lambda words, salt: F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(words))) + 1).cast("int"))
    secret_name, plain_name, word = pick(CREDENTIAL_WORDS, 1), pick(HARMLESS_WORDS, 2), pick(DICTIONARY, 3)
    named = F.concat_ws(" ", word, secret_name, F.lit("="))
    plain = F.concat_ws(" ", word, plain_name)
    letters = lambda salt, n: F.translate(F.substring(hexed(salt), 1, n), "0123456789", "ghiklnorst")
    digits = lambda salt, n: F.substring(F.translate(hexed(salt), "abcdef", ""), 1, n)
    symbol = pick([*"!$&#%*?+"], 9)
    password = F.concat_ws(" ", word, pick(PASSWORD_WORDS, 10), pick(["=", ":", "is", '= "'], 11))
    other = pick([w for w in CREDENTIAL_WORDS if w not in PASSWORD_WORDS], 12)
    other_named = F.concat_ws(" ", word, other, pick(["=", ":", "is", '= "'], 13))
    untold = F.concat(word, F.lit(" "), secret_name, F.lit(" "))
    shapes = [
        (F.substring(hexed("t"), 1, 40), named, 1),
        (F.substring(hexed("t"), 1, 32), named, 1),
        (based, named, 1),
        (F.substring(based, 1, 24), named, 1),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(hexed("k"), 1, 16))), pick([*CREDENTIAL_WORDS, *DICTIONARY], 4), 1),
        (F.concat(F.lit("ghp_"), F.substring(based, 1, 36)), pick([*CREDENTIAL_WORDS, *DICTIONARY], 5), 1),
        (F.substring(hexed("c"), 1, 40), plain, 0),
        (hexed("d"), plain, 0),
        (uuid, plain, 0),
        (F.concat(word, F.substring(hexed("h"), 1, 2), F.lit(".example.com")), pick(DICTIONARY, 6), 0),
        (F.concat(word, F.lit("/"), pick(DICTIONARY, 7), F.lit("/"), F.substring(hexed("p"), 1, 8), F.lit(".html")), pick(DICTIONARY, 8), 0),
        (F.concat_ws("-", F.lit("your"), secret_name, F.lit("here-123")), named, 0),
        (F.concat(F.initcap(letters("l", 6)), digits("n", 4), symbol), password, 1),
        (F.concat(F.initcap(letters("m", 3)), digits("o", 1), letters("q", 4), symbol, digits("r", 1)), password, 1),
        (F.concat(letters("s", 6), digits("v", 1)), F.concat(word, F.lit(" "), pick(PASSWORD_WORDS, 14), pick([" ", " = ", ": "], 15)), 1),
        (letters("w", 9), password, 1),
        (digits("x", 6), password, 1),
        (F.substring(based, 1, 12), other_named, 1),
        (F.concat(F.substring(based, 1, 6), symbol, F.substring(based, 9, 4)), other_named, 1),
        (pick(DICTIONARY, 16), password, 0),
        (pick(DICTIONARY, 17), other_named, 0),
        (letters("y", 7), other_named, 0),
        (letters("z", 5), untold, 0),
        (letters("A", 10), untold, 0),
        (digits("B", 3), other_named, 0),
        (digits("C", 4), F.concat(word, F.lit(" "), other, F.lit(" ")), 0),
        (pick([*"-{(|=*", "...", "****", "--"], 18), pick(["password = ", "key: ", "token ", "secret is "], 19), 0),
        (F.concat(pick(["${", "<", "{{", "$", "%"], 20), F.upper(secret_name), pick(["}", ">", "}}", "", "%"], 20)), password, 0),
        (F.concat(F.lit("your_"), secret_name), password, 0),
    ]
    choice = F.array(*[F.struct(t.alias("token"), c.alias("context"), F.lit(label).alias("label")) for t, c, label in shapes])
    return spark.range(rows).select(F.element_at(choice, (F.col("id") % len(shapes) + 1).cast("int")).alias("f")).select("f.*")


def train(labelled: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel:
    """Fit the forest on findings with ``token``, ``context`` and ``label``."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(with_features(labelled))


def find_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``position``, ``token`` and ``score`` of every finding that the forest takes for a secret."""
    judged = model.transform(with_features(candidates(docs, key, text)))
    judged = judged.withColumn("score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= threshold).select(key, "position", "token", "score")


def mask_secrets(docs: DataFrame, model: PipelineModel, mask: str = "[secret]", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns stay."""
    # Longer secrets come first, as they may hold shorter ones.
    secret = F.struct((-F.length("token")).alias("order"), "token")
    found = find_secrets(docs, model, key=key, text=text).groupBy(key).agg(F.sort_array(F.collect_set(secret)).alias("_secrets"))
    found = found.withColumnRenamed(key, "_key")
    cover = lambda t, x: F.replace(t, F.concat(F.lit(BEGIN), x["token"], F.lit(END)), F.lit(mask))
    masked = _unmarked(F.aggregate("_secrets", _marked(F.col(text)), cover))
    # A short password may be a part of ordinary words; a long token is a secret wherever it stands.
    masked = F.aggregate(F.filter("_secrets", lambda x: x["order"] <= -16), masked, lambda t, x: F.replace(t, x["token"], F.lit(mask)))
    joined = docs.join(found, docs[key] == found["_key"], "left")
    return joined.withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in the documents. Tokens are shown by digest, so the report holds no secret."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), train(invented_findings(spark)))
    return found.select("doc_id", "position", F.sha2(F.col("token").cast("binary"), 256).alias("token_sha256"), F.length("token").alias("length"), "score")
