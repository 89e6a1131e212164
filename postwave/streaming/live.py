"""Every live report of the post stream in one table, kept by one stream.

The stream counts posts per language name in panes of 20 seconds, posts in
panes of 5 seconds, and posts of each user of one language.  Spark keeps these
counts and hands on those that a trigger changes.  With them and the rows of
the trigger before, a trigger writes the counts that can still matter: those
of the panes that the newest windows cover, and those of the first users.
They are as many after a year as after a minute.  The reports follow from them.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from postwave.operators.ranking import top_k, union_all
from postwave.streaming.report import REPORT_SCHEMA, report_lines
from postwave.streaming.runner import batch_folder, read_batch, read_latest_batch, run_checkpointed, stream_run

LANGUAGE_PANE, VOLUME_PANE = 20, 5
# Reports over windows: what they count, and the seconds they cover.
WINDOW_REPORTS = {"languages_20s": ("languages", 20), "languages_60s": ("languages", 60), "volume_5s": ("volume", 5), "volume_15s": ("volume", 15)}
PANES = {"languages": LANGUAGE_PANE, "volume": VOLUME_PANE}
COUNTS = StructType([
    StructField("kind", StringType()), StructField("pane", LongType()), StructField("name", StringType()),
    StructField("language", StringType()), StructField("count", LongType())])
KEYS = ["kind", "pane", "name", "language"]
RANKINGS = StructType([
    StructField("report", StringType()), StructField("window_end", TimestampType()), StructField("rank", IntegerType()),
    StructField("name", StringType()), StructField("language", StringType()), StructField("count", LongType())])


def live_counts(stream: DataFrame, lang_map: DataFrame, lang: str) -> DataFrame:
    """The running counts behind all reports: ``kind``, ``pane`` (its first second), ``name``, ``language``, ``count``.

    A code that the lookup lists twice counts twice, as in a join with it.
    """
    names = F.broadcast(lang_map.groupBy(F.col("code").alias("_code")).agg(F.collect_list("language_name").alias("_names")))
    second = F.floor(F.unix_micros("ts") / 1_000_000)
    pane = lambda size: (F.floor(second / size) * size).cast("bigint")
    none = F.lit(None).cast("string")
    key = lambda kind, start, name, language: F.struct(
        F.lit(kind).alias("kind"), start.alias("pane"), name.alias("name"), language.alias("language"))
    languages = F.transform(F.coalesce("_names", F.array().cast("array<string>")), lambda n: key("languages", pane(LANGUAGE_PANE), n, none))
    asked = (F.lower("language") == F.lower(F.lit(lang))) & F.col("user_name").isNotNull() & (F.col("user_name") != "")
    user = F.when(asked, key("users", F.lit(None).cast("bigint"), F.col("user_name"), F.col("language")))
    keys = F.concat(languages, F.array_compact(F.array(key("volume", pane(VOLUME_PANE), none, none), user)))
    return (stream.join(names, F.col("language") == F.col("_code"), "left").select(F.explode(keys).alias("key")).select("key.*")
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count")))


def _covered(counts: DataFrame, latest: int, kind: str, seconds: int) -> tuple[DataFrame, int]:
    """The counts of the panes in the newest window of ``seconds``, and where it ends."""
    end = latest // PANES[kind] * PANES[kind] + PANES[kind]
    return counts.where((F.col("kind") == kind) & (F.col("pane") >= end - seconds)), end


def latest_pane(counts: DataFrame) -> int:
    """The first second of the newest pane with a post."""
    return counts.where("kind = 'volume'").agg(F.max("pane")).first()[0]


def keep_recent(counts: DataFrame, latest: int, users: int) -> DataFrame:
    """The counts that the reports of this and later triggers can need."""
    recent = [_covered(counts, latest, kind, max(s for k, s in WINDOW_REPORTS.values() if k == kind))[0] for kind in PANES]
    first = top_k(counts.where("kind = 'users'"), ["name", "language"], users)
    return union_all(*[df.select(*COUNTS.names) for df in (*recent, first)])


def rank_reports(counts: DataFrame, latest: int, languages: int, users: int) -> DataFrame:
    """The reports as they stand after ``counts``: ``report``, ``window_end``, ``rank``, ``name``, ``language``, ``count``."""
    reports = []
    for report, (kind, seconds) in WINDOW_REPORTS.items():
        rows, end = _covered(counts, latest, kind, seconds)
        sums = rows.groupBy("name", "language").agg(F.sum("count").alias("count"))
        reports.append(top_k(sums, ["name"], languages).withColumns({"report": F.lit(report), "window_end": F.timestamp_seconds(F.lit(end))}))
    best = top_k(counts.where("kind = 'users'"), ["name", "language"], users)
    reports.append(best.withColumns({"report": F.lit("users"), "window_end": F.lit(None).cast("timestamp")}))
    return union_all(*[df.select(*RANKINGS.names) for df in reports])


def run_live_rankings(stream: DataFrame, lang_map: DataFrame, out: str, checkpoint: str, lang: str = "en", languages: int = 15,
                      users: int = 20, shown: int = 10, echo: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Keep the reports in the folder ``out`` and print the first ``shown`` rows of each after every trigger.

    A batch that is replayed after a stop starts from what the batch before it
    wrote, so nothing is lost or counted twice.
    """
    spark = stream.sparkSession

    def update(changed: DataFrame, batch_id: int) -> None:
        folder = lambda part: batch_folder(changed, batch_id, f"{out}/{part}")
        before = read_batch(spark, f"{out}/counts", COUNTS, stream_run(changed), batch_id - 1)
        changed.persist()
        try:
            # Counts only grow, so the larger one is the newer.
            counts = before.unionByName(changed.select(*COUNTS.names)).groupBy(*KEYS).agg(F.max("count").alias("count"))
            latest = latest_pane(counts)
            if latest is None:
                return
            keep_recent(counts, latest, users).coalesce(1).write.mode("overwrite").parquet(folder("counts"))
        finally:
            changed.unpersist()
        kept = spark.read.schema(COUNTS).parquet(folder("counts"))
        rank_reports(kept, latest, languages, users).coalesce(1).write.mode("overwrite").parquet(folder("rankings"))
        # Two rankings of languages, two volumes and the first users.
        rows = spark.read.schema(RANKINGS).parquet(folder("rankings")).orderBy("report", "rank").collect()
        sections = [(f"{report} until {part[0].window_end}" if part[0].window_end else report, part[:shown])
                    for report, part in ((r, list(p)) for r, p in groupby(rows, lambda row: row.report))]
        lines = report_lines([(label, [f"({r.name},{r['count']})" if r.name is not None else f"({r['count']})" for r in part])
                              for label, part in sections])
        if echo:
            print("\n".join(lines), flush=True)
        spark.createDataFrame(list(enumerate(lines, 1)), REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder("printed"))

    writer = live_counts(stream, lang_map, lang).writeStream.outputMode("update").foreachBatch(update)
    return run_checkpointed(writer, checkpoint, trigger)


def read_live_rankings(spark: SparkSession, out: str) -> DataFrame:
    """The reports as the last trigger left them."""
    return read_latest_batch(spark, f"{out}/rankings", RANKINGS)
