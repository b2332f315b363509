"""Personal data in texts: exact patterns, and further spans that boosted trees pick from loose candidates."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendflow.session import materialize, store
from trendflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Secrets, such as access tokens and passwords, have no exact pattern; all spans of theirs are added ones.
ALL_KINDS = (*KINDS, "secret")
#: The exact patterns. Lookbehinds and possessive repeats only keep long runs from being tried at every character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Generators of loose candidates, by the kind of the spans they propose.
LOOSE = (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}(?: ?@ ?| ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{2,63}(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]{2,63}){0,3}(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z]{2,10}(?![A-Za-z])"),
    ("phone", r"(?<![0-9A-Za-z.])\(?[0-9]{1,4}\)?(?:[ .()/-]{1,2}[0-9]{2,5}){2,5}(?![0-9A-Za-z])"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])"),
    ("secret", r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{16})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]++=*+"),
)
#: Names of secrets, and such a name with a sign that a quoted value follows.
SECRET_NAME = r"(?i)(?:token|secret|passw|pwd|credential|(?:api|access|private|auth|signing)[ _-]?key)"
SECRET_VALUE = SECRET_NAME + r"""[a-z]*["']? ?[:=] ?["']$"""
#: Words and numbers joined by signs, as in names of files and settings.
JOINED_WORDS = r"^(?:[A-Za-z]+|[0-9]+|[A-Za-z][0-9]+)(?:[_+/-]+(?:[A-Za-z]+|[0-9]+|[A-Za-z][0-9]+))*=*$"
#: Words before a span that speak of such data.
CUES = r"(?i)(mail|contact|write|phone|tel|call|mobile|fax|card|visa|account|reach)"
#: Dates, and sums of seven or eight digits in groups of thousands.
DATE_OR_SUM = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{2}\1[0-9]{2}(?![0-9])|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9])|[1-9][0-9]?(?:[ .][0-9]{3}){2}$)"
#: An ordinary word before "at" and a host, as in "more at example.com".
PROSE = r"^[A-Za-z]+ at [A-Za-z0-9.-]+$"
#: A sentence that begins without a space, as in "look at home.Then".
NEW_SENTENCE = r" at [A-Za-z0-9-]+\.[A-Z][a-z]+$"
#: The first digits of payment cards.
CARD_START = r"^(?:2[2-7]|[3-6])"
#: Ways of writing '@' and the dots after it that the exact pattern misses.
SPELLINGS = ((" (at) ", " dot "), (" at ", " dot "), (" at ", "."), (" @ ", "."))
#: The share of accepted labelled candidates that must be personal data where the thresholds are set.
PRECISION = 0.98
FEATURES = ("length", "digits", "letters", "groups", "dots", "signs", "brackets", "at", "beside", "cue", "named", "mixed", "kind_no")


def matches(text: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as structs (start, end, match), in code points, end exclusive."""
    every = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    span = "struct<start:int,end:int,match:string>"
    none = F.array().cast(f"array<{span}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(acc: Column, pair: Column) -> Column:
        first = acc["at"] + F.length(pair["gap"])
        last = first + F.length(pair["match"])
        return F.struct(last.alias("at"), F.concat(acc["out"], F.array(F.struct(first.alias("start"), last.alias("end"), pair["match"].alias("match")))).alias("out"))

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(F.col(text), pattern, -1), 1, F.size(found))
        pairs = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda acc: acc["out"]))

    # The matches are an element of an array, so that they are searched for once.
    return F.coalesce(F.transform(F.array(every), place)[0], none)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _small_parts(x: Column) -> Column:
    return F.forall(F.split(x, r"\."), lambda p: F.regexp_like(p, F.lit("^0*[0-9]{1,3}$")) & (p.cast("decimal(38,0)") <= 255))


def exact_spans(text: str) -> Column:
    """Every span that an exact pattern finds and its check accepts, as structs (start, kind_no, end), sorted."""
    kept = (matches(text, EMAIL), F.filter(matches(text, IP), lambda x: _small_parts(x["match"])), F.filter(matches(text, CARD), lambda x: F.call_function("luhn_check", _digits(x["match"]))),
            F.filter(matches(text, PHONE), lambda x: F.length(_digits(x["match"])).between(9, 15)))

    def numbered(k: int, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(k).alias("kind_no"), x["end"].alias("end")))

    return F.array_sort(F.concat(*(numbered(k, found) for k, found in enumerate(kept))))


def loose_spans(text: str) -> Column:
    """Overlapping candidates of all loose generators, with the text before and after each."""
    def proposed(kind: str, pattern: str) -> Column:
        return F.transform(matches(text, pattern), lambda x: F.struct(
            x["start"].alias("start"), F.lit(ALL_KINDS.index(kind)).alias("kind_no"), x["end"].alias("end"), x["match"].alias("match"),
            F.substring(F.col(text), F.greatest(x["start"] - 23, F.lit(1)), F.least(x["start"], F.lit(24))).alias("before"),
            F.substring(F.col(text), x["end"] + 1, F.lit(2)).alias("after")))

    return F.concat(*(proposed(kind, pattern) for kind, pattern in LOOSE))


def _with_features(candidates: DataFrame) -> DataFrame:
    """Format and context features of loose candidates; of a secret, which may be of any length and alphabet, only how mixed it is."""
    def count(pattern: str) -> Column:
        return F.when(_is_secret(), 0.0).otherwise(F.regexp_count("match", F.lit(pattern)).cast("double"))

    mixed = F.regexp_count("match", F.lit("[a-z][A-Z0-9]|[A-Z][0-9]|[0-9][A-Za-z]")) / F.length("match")

    return candidates.select("*", F.when(_is_secret(), 0.0).otherwise(F.length("match").cast("double")).alias("length"), count("[0-9]").alias("digits"), count("[A-Za-z]").alias("letters"), count("[0-9]+").alias("groups"),
                             count(r"\.").alias("dots"), count("[ /-]").alias("signs"), count("[()]").alias("brackets"), count(" at ").alias("at"),
                             (F.regexp_like("before", F.lit("[0-9][ ,;-]+$")) | F.regexp_like("after", F.lit("^[ ,;-][0-9]"))).cast("double").alias("beside"), F.regexp_like("before", F.lit(CUES)).cast("double").alias("cue"),
                             F.regexp_like("before", F.lit(SECRET_NAME)).cast("double").alias("named"), F.when(_is_secret(), mixed).otherwise(0.0).alias("mixed"))


def _label(same: Column, other: Column) -> Column:
    """1 if an exact span of the candidate's kind overlaps it (``same``), 0 if it is clearly something else, null if nothing tells.

    A secret is known by a name and a quoted value after it; without any name before it, a string is none.
    """
    def like(x: str, pattern: str) -> Column:
        return F.regexp_like(x, F.lit(pattern))

    digits = _digits(F.col("match"))
    not_this = {"email": like("match", NEW_SENTENCE) | (like("match", PROSE) & ~like("before", CUES)),
                "phone": ~F.length(digits).between(7, 15) | like("match", DATE_OR_SUM) | (like("before", "[0-9][ ,;]+$") & like("match", "^[0-9 .]+$")),
                "card": ~F.call_function("luhn_check", digits) | ~like("match", CARD_START),
                "secret": ~like("before", SECRET_NAME) | like("match", JOINED_WORDS)}
    ruled_out = F.coalesce(*(F.when(F.col("kind_no") == ALL_KINDS.index(kind), rule) for kind, rule in not_this.items()))
    return F.when(same, 1.0).when(other | ruled_out, 0.0).when(_is_secret() & like("before", SECRET_VALUE), 1.0)


def _is_secret() -> Column:
    return F.col("kind_no") == ALL_KINDS.index("secret")


def _disguised() -> Column:
    """The match of a known candidate, written as unknown ones may be: '@' spelled out, half of the phone numbers without a country code."""
    match, way = F.col("match"), F.pmod(F.xxhash64("match", "key", "start"), F.lit(len(SPELLINGS))).cast("int")
    name, host = F.trim(F.substring_index(match, "@", 1)), F.trim(F.substring_index(match, "@", -1))
    spelled = F.array(*(F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in SPELLINGS))
    national = F.regexp_replace(match, r"^[0-9]{1,3}[ .-]+(?=.{9})", "")
    return F.when((F.col("label") == 0) | _is_secret(), match).when(match.contains("@"), F.get(spelled, way)).when((F.col("kind_no") == KINDS.index("phone")) & (way % 2 == 0), national).otherwise(match)


class SpanModel:
    """Boosted trees over candidate features and, for each kind, the least probability that is accepted; without trees, all of these kinds is."""

    def __init__(self, trees: PipelineModel | None, thresholds: dict[int, float]):
        self._trees, self._thresholds = trees, thresholds

    def accepted(self, candidates: DataFrame) -> DataFrame:
        """The rows of ``candidates`` at or over their kind's threshold."""
        if not self._thresholds:
            return candidates.limit(0)
        if self._trees is None:
            return candidates.filter(F.col("kind_no").isin(*self._thresholds))
        least = F.coalesce(*(F.when(F.col("kind_no") == k, F.lit(t)) for k, t in self._thresholds.items()), F.lit(2.0))
        return self._trees.transform(_with_features(candidates)).filter(vector_to_array("probability")[1] >= least)


def fit_spans(labelled: DataFrame) -> SpanModel:
    """Learn to tell personal data from other text by format and context, from all candidates whose ``label`` is known.

    A quarter of them, chosen by hash, sets the thresholds, and the trees are fitted on the others.

    Exact matches and named secrets are the examples of personal data. They are disguised first, so that the
    trees cannot go by the marks that only these have. One in ten numbers passes a
    card's check digit by chance, so one that fails it counts as a ninth of one that passes.
    """
    failed = (F.col("kind_no") == KINDS.index("card")) & (F.col("label") == 0) & ~F.call_function("luhn_check", _digits(F.col("match")))
    known = _with_features(labelled.withColumn("weight", F.when(failed, 1 / 9).otherwise(1.0)).withColumn("match", _disguised()))
    known = store(known.select(*FEATURES, "label", "weight", (F.pmod(F.xxhash64("key", "start"), F.lit(4)) == 0).alias("held")), "labelled-spans")
    seen = {(r.kind_no, r.label) for r in known.select("kind_no", "label").distinct().collect()}
    if all(label == 1 for _, label in seen):
        return SpanModel(None, {kind: 0.0 for kind, _ in seen})
    if known.filter("not held").select("label").distinct().count() < 2:
        return SpanModel(None, {})
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = PipelineModel([assembler, GBTClassifier(maxDepth=3, maxIter=10, seed=1, checkpointInterval=-1, weightCol="weight").fit(assembler.transform(known.filter("not held")))])
    return SpanModel(trees, _thresholds(trees.transform(known.filter("held")).select("kind_no", "label", "weight", vector_to_array("probability")[1].alias("p"))))


def _thresholds(scored: DataFrame) -> dict[int, float]:
    """For each kind the least probability ``p`` at or over which ``PRECISION`` of the weight is personal data."""
    # Ninths are whole numbers, whose sums do not depend on their order.
    ninths = F.round(F.col("weight") * 9).cast("long")
    levels = scored.groupBy("kind_no", "p").agg(F.sum(F.when(F.col("label") == 1, ninths).otherwise(0)).alias("right"), F.sum(ninths).alias("every"))
    down = Window.partitionBy("kind_no").orderBy(F.desc("p"))
    levels = levels.select("kind_no", "p", F.sum("right").over(down).alias("right"), F.sum("every").over(down).alias("every"), F.lead("p").over(down).alias("next"))
    least = levels.filter(F.col("right") >= PRECISION * F.col("every")).groupBy("kind_no").agg(F.min("p").alias("p"), F.min_by("next", "p").alias("next"))
    # Half way to the next one below, since the least that is known is not the least of all.
    return {r.kind_no: min(r.p, 0.5) if r.next is None else (r.p + r.next) / 2 for r in least.collect()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, key (a hash of the text), ``exact`` and ``added`` spans.

    Spans are structs (start, kind_no, end) in code points, sorted; kind_no counts in
    ``ALL_KINDS``. Exact spans always stay; added ones overlap none
    of them, but that a secret may hold some. Null and empty
    texts have none; repeated rows and equal texts get the same spans. All work on texts is
    one pass of built-in functions; the spans found are stored, and only they are shuffled.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = materialize(text.select("doc_id", F.xxhash64("text").alias("key"), exact_spans("text").alias("exact"), loose_spans("text").alias("loose")))

    def overlaps(same: bool) -> Column:
        # Digits inside a secret may pass for a card, which does not make the secret anything else.
        return F.exists("exact", lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start")) & ((x["kind_no"] == F.col("kind_no")) == F.lit(same))
                        & ~(_is_secret() & (x["start"] >= F.col("start")) & (x["end"] <= F.col("end"))))

    candidates = spans.select("key", "exact", F.inline("loose")).withColumn("label", _label(overlaps(True), overlaps(False))).drop("exact")
    new = fit_spans(candidates.filter("label is not null")).accepted(candidates.filter(F.col("label").isNull() | (_is_secret() & (F.col("label") == 1))))
    added = new.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "kind_no", "end"))).alias("added"))
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int>>")
    return spans.drop("loose").join(added, "key", "left").withColumn("added", F.coalesce("added", none))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in square brackets."""
    spans = find_personal_data(docs).select("key", F.array_sort(F.concat("exact", "added")).alias("spans")).filter(F.size("spans") > 0).dropDuplicates(["key"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, ALL_KINDS)), x["kind_no"] + 1)), F.lit("]"))
        kept = F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, x["start"] - acc["at"]), label)
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"), F.when(x["start"] >= acc["at"], kept).otherwise(acc["out"]).alias("out"))

    rest = F.aggregate("_spans", start, step, lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    joined = docs.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit("")))).join(spans.withColumnRenamed("key", "_key").withColumnRenamed("spans", "_spans"), "_key", "left")
    return joined.select(*(F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else c for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, digest and list the personal data of every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, ALL_KINDS))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind_no"] + 1), x["start"].cast("string"), x["end"].cast("string"))))

    def count(k: int) -> Column:
        return F.size(F.filter("exact", lambda x: x["kind_no"] == k)).cast("long").alias(f"n_{KINDS[k]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(listed(F.col("exact")).cast("binary"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("exact", "added"))).alias("spans"))
