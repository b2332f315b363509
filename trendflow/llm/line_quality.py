"""Quality rules for documents: figures of each text, and lines that recur across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.session import run_folder
from trendflow.sources.tables import read_table

#: White space between words, as a regular expression's character class.
SPACE = r"[\x20\x09-\x0D]"
#: Texts of fewer words fail, and texts with more than this share of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED_SHARE = 50, 0.5
#: A line is removed from a host's documents where more than this share of the host's different texts hold it, and more than this number.
MAX_LINE_SHARE, MAX_LINE_TEXTS = 0.05, 10
#: Documents that keep less than this share of their words are depleted.
MIN_KEPT_SHARE = 0.5
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _lines(text: str = "text") -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _normalised(line: Column) -> Column:
    """A line without outer or repeated white space, in lower case, with every number as 0."""
    return F.lower(F.regexp_replace(F.trim(F.regexp_replace(line, SPACE + "+", " ")), "[0-9]+", "0"))


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def with_text_figures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole ``text`` (none for null).

    Words are runs without white space. Symbols are the signs ``#*$%&|<>``. A line counts as duplicate
    if it has a word and equals an earlier line. A word counts as repeated if it lies in a three-word
    window that occurs twice or more in the text, the first time included.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    # Each list goes through a generator, so that it is made once and not for every use.
    rows = docs.select(*others, "text", F.inline(F.array(F.struct(_words(text).alias("_words"), _lines(text).alias("_lines")))))
    window = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.struct(F.xxhash64(F.col("_words")[i], F.col("_words")[i + 1], F.col("_words")[i + 2]).alias("h"), i.alias("at")))
    windows = F.when(F.size("_words") > 2, F.sort_array(window)).otherwise(F.array().cast("array<struct<h:bigint,at:int>>"))
    figures = rows.select(*others, "text", F.inline(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows")))))

    same = F.filter("_windows", lambda w, k: (F.get("_windows", k - 1)["h"] == w["h"]) | (F.get("_windows", k + 1)["h"] == w["h"]))
    at = figures.select(*others, "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.inline(F.array(F.struct(F.sort_array(F.transform(same, lambda w: w["at"])).alias("_at")))))
    # A window adds its three words, less those that the next one covers again.
    steps = F.zip_with("_at", F.slice("_at", 2, F.greatest(F.size("_at"), F.lit(1))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return at.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)).drop("_at")


def host_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word in ``docs`` (text, source) as host, text_hash, line_no, line_hash and line_words."""
    host = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    lines = F.transform(F.split("text", "\n"), _normalised)
    numbered = docs.select(host.alias("host"), F.unhex(F.md5("text")).alias("text_hash"), F.posexplode(lines).alias("line_no", "line")).filter("line != ''")
    # Normalised lines have one space between words.
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return numbered.select("host", "text_hash", "line_no", F.unhex(F.md5("line")).alias("line_hash"), words.cast("long").alias("line_words"))


def frequent_lines(lines: DataFrame, max_share: float = MAX_LINE_SHARE, max_texts: int = MAX_LINE_TEXTS) -> DataFrame:
    """The (host, line_hash) of ``lines``, as ``host_lines`` gives them, that more different texts of the host hold than both limits allow."""
    held = lines.groupBy("host", "line_hash").agg(F.count_distinct("text_hash").alias("texts")).filter(F.col("texts") > max_texts)
    hosts = lines.groupBy("host").agg(F.count_distinct("text_hash").alias("all_texts"))
    return held.join(hosts, "host").filter(F.col("texts") > max_share * F.col("all_texts")).select("host", "line_hash")


def judge_quality(docs: DataFrame, max_share: float = MAX_LINE_SHARE, max_texts: int = MAX_LINE_TEXTS) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, source) with its text's figures, base_failed, n_kept_words, kept and kept_text.

    A document's host is its ``source``. Lines are compared in normalised form, by a 128-bit
    digest. Where more different texts of a host hold a line than both limits allow, it is left out of
    ``kept_text``; exact copies count as one text, so that copies alone make no line
    frequent. A document is kept if it passes the base rules (``MIN_WORDS``,
    ``MAX_REPEATED_SHARE``) and at least half of its words stay.

    Null texts count as empty and fail; documents without a source are a host of their own;
    repeated rows get equal verdicts, null ids stay. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "host-lines")
    host_lines(docs).write.parquet(folder)
    lines = spark.read.parquet(folder)
    lost = lines.join(frequent_lines(lines, max_share, max_texts), ["host", "line_hash"]).select("text_hash", "host", "line_no", "line_words").distinct()
    lost = lost.groupBy("text_hash", "host").agg(F.sum("line_words").alias("lost_words"), F.collect_set("line_no").alias("lost_lines"))

    host = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = with_text_figures(docs.select("doc_id", host.alias("host"), F.unhex(F.md5("text")).alias("text_hash"), "text"))
    rows = rows.join(lost, ["text_hash", "host"], "left")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    kept_words = F.col("n_words") - F.coalesce("lost_words", F.lit(0))
    cleaned = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("lost_lines", k)), "\n")
    return rows.select("doc_id", *FIGURES, failed.alias("base_failed"), kept_words.alias("n_kept_words"),
                       (~failed & (kept_words >= MIN_KEPT_SHARE * F.col("n_words"))).alias("kept"),
                       F.when(F.col("lost_lines").isNull(), F.col("text")).otherwise(cleaned).alias("kept_text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop("kept_text")
