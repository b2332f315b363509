"""Jobs over the raw message feed (table ``rsvp_messages``, one row per message).

They turn message values into text, decode them leniently or validate them
strictly, scan them as JSON lines, summarise decode quality per arrival
hour, and count US topic mentions by arrival time, including the rolling
top ten of one-second counts that an arrival-time streaming job prints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.functions import floor_to_seconds, payload_text
from trendflow.operators import decode as D
from trendflow.operators import mentions as M
from trendflow.operators import trends as TR
from trendflow.operators import validate as V
from trendflow.schemas import GROUP_TYPE
from trendflow.session import materialize, run_folder
from trendflow.sources.tables import read_table

POSITION = ["partition", "offset"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rsvp_messages")


def message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's position and its value as UTF-8 text (U+FFFD for invalid bytes)."""
    return _messages(spark, data_dir).select(*POSITION, payload_text("value").alias("payload"))


def decode_rsvps_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that decode to an RSVP record, flattened to one column per leaf."""
    decoded = D.decode_lenient(_messages(spark, data_dir), keep=POSITION)
    return decoded.select(*POSITION, *D.flat_rsvp_columns("rec"))


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rows set aside to the table at ``path`` and return that table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def strict_rejections(messages: DataFrame) -> DataFrame:
    """Messages the strict decoder rejects: ``partition, offset, payload, reason``."""
    checked = V.strict_check(messages, POSITION)
    return checked.where(F.col("reason").isNotNull()).select(*POSITION, "payload", "reason")


def validate_rsvps_strict(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every message the strict decoder would reject, with the first problem, in a quarantine table."""
    path = quarantine or run_folder(spark, "strict-quarantine")
    return write_quarantine(strict_rejections(_messages(spark, data_dir)), path)


def read_rsvp_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload lines scanned as JSON with the declared record; bad lines kept, flagged in ``corrupt_record``."""
    lines = D.with_payload(_messages(spark, data_dir)).where(
        F.col("payload").isNotNull() & (F.col("payload") != ""))
    parsed = D.parsed_once(lines, "payload", [*POSITION, "payload"])
    rec = F.col("rec")
    groups = [rec["group"][f.name].alias(f.name) for f in GROUP_TYPE.fields]
    corrupt = F.when(rec.isNull(), F.col("payload")).otherwise(rec[D.CORRUPT])
    return parsed.select(*POSITION, rec["mtime"].alias("mtime"), rec["rsvp_id"].alias("rsvp_id"),
                         rec["guests"].alias("guests"), rec["response"].alias("response"),
                         *groups, corrupt.alias("corrupt_record"))


def decode_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: messages, null values, lenient drops, strict rejections and decoded rows."""
    msgs = _messages(spark, data_dir).withColumn("_is_null", F.col("value").isNull())
    checked = V.strict_check(msgs, ["timestamp", "_is_null"])
    judged = checked.select("timestamp", "_is_null", F.col("reason").isNotNull().alias("_rejected"),
                            D.lenient_ok(F.col("payload")).alias("_kept"))
    summary = (judged.groupBy(floor_to_seconds("timestamp", 3600).alias("arrival_hour"))
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count(F.when(F.col("_is_null"), 1)).alias("null_values"),
                    F.count(F.when(~F.col("_is_null") & ~F.col("_kept"), 1)).alias("lenient_dropped"),
                    F.count(F.when(F.col("_rejected"), 1)).alias("strict_rejected")))
    return summary.withColumn(
        "decoded", F.col("messages") - F.col("null_values") - F.col("lenient_dropped"))


def lenient_us_mentions(messages: DataFrame, keep: list[str], country: str = "us") -> DataFrame:
    """Leniently decoded mentions of one country: ``keep``, ``mtime``, ``urlkey``."""
    decoded = D.decode_lenient(messages, keep=keep)
    rec = F.col("rec")
    m = decoded.select(*keep, rec["mtime"].alias("mtime"), rec["group"]["group_country"].alias("country"),
                       F.explode(rec["group"]["group_topics"]).alias("t"))
    return M.in_country(m, country).select(*keep, "mtime", F.col("t.urlkey").alias("urlkey"))


def arrival_second_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """US mentions per topic in each one-second batch of arrival time."""
    m = lenient_us_mentions(_messages(spark, data_dir), ["timestamp"])
    return TR.batch_counts(m, ts="timestamp").select("batch_start", "urlkey", "n")


def strict_us_mentions(messages: DataFrame, keep: list[str], rejected_to: str | None = None,
                       country: str = "us") -> DataFrame:
    """Mentions of strictly accepted messages of one country; rejections optionally set aside.

    With ``rejected_to``, the judged messages are checkpointed once in a slim
    form (the text only for rejected ones, the mentioned keys otherwise), and
    both the quarantine table and the mentions are read from it, so the
    payloads are validated once.
    """
    checked = V.strict_check(messages, list(dict.fromkeys([*POSITION, *keep])))
    if rejected_to:
        slim = checked.select(*dict.fromkeys([*POSITION, *keep]), "reason", "country", "urlkeys",
                              F.when(F.col("reason").isNotNull(), F.col("payload")).alias("text"))
        checked = materialize(slim)
        write_quarantine(checked.where(F.col("reason").isNotNull()).select(*POSITION, "text", "reason"),
                         rejected_to)
    return M.in_country(V.strict_mentions(checked, keep), country).drop("country")


def rolling_top10_topics(spark: SparkSession, data_dir: str, rejected_to: str | None = None) -> DataFrame:
    """Every 5 s of arrival time, the ten largest one-second US topic counts of the last 10 s.

    Rows are per-batch counts, not window totals, so a topic can be listed
    once per second it was seen in the window. The result is materialized
    once; every window is printed as ``word, count``.
    """
    m = strict_us_mentions(_messages(spark, data_dir), ["timestamp"],
                           rejected_to or run_folder(spark, "rolling-rejected"))
    per_second = TR.batch_counts(m, ts="timestamp")
    rows = TR.sliding_batch_counts(per_second, "10 seconds", "5 seconds")
    top = TR.top_k_per_window(rows, 10, order=TR.leader_order("n", "urlkey", "batch_start"))
    result = materialize(top.select("window_start", "position", F.col("urlkey").alias("word"),
                                    F.col("n").alias("count"), "batch_start"))
    print_windows(result)
    return result


def print_windows(top: DataFrame) -> None:
    """Print the ``word, count`` rows of every window in order, fetching one partition at a time."""
    current = None
    for r in top.orderBy("window_start", "position").toLocalIterator():
        if r.window_start != current:
            current = r.window_start
            print(f"-------- window starting {current.isoformat()} --------")
            print(f"{'word':<32} count")
        print(f"{str(r.word):<32} {r['count']}")


def rolling_top10_topic_totals(spark: SparkSession, data_dir: str, rejected_to: str | None = None) -> DataFrame:
    """Every 5 s of arrival time, the ten topics with the most US mentions over the last 10 s."""
    m = strict_us_mentions(_messages(spark, data_dir), ["timestamp"],
                           rejected_to or run_folder(spark, "rolling-rejected"))
    totals = TR.sliding_counts(m, ts="timestamp", size="10 seconds", slide="5 seconds")
    top = TR.top_k_per_window(totals, 10)
    return top.select("window_start", "position", F.col("urlkey").alias("word"), F.col("n").alias("count"))
