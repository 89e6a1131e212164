"""Finding credentials in text and telling live ones from copied examples.

Three patterns find labelled secrets, access keys and long hexadecimal
strings; a fourth finds unlabelled random-looking strings.  The hash of every
value is then counted over the whole corpus by distinct repository and owner:
a value that several owners have is an example copied around, one that a
single owner has looks live.  Unlabelled strings are reported only if live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.spans import match_spans
from postwave.llm.text import stored
from postwave.sources.tables import read_table

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LEAST = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
# A run of 24 or more key characters that holds a digit, a lower-case and an upper-case letter.
UNLABELLED = (r"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])(?=[0-9A-Z+_-]*+[a-z])(?=[0-9a-z+_-]*+[A-Z])"
              r"[A-Za-z0-9+_-]{24,}")
KINDS = ["assign", "access", "hex", "random"]
# A value that so many owners have is a copied example.
COPIED_OWNERS = 3


def secret_spans(text: Column) -> Column:
    """Candidates in ``text``: ``start``, ``kind`` (index in KINDS), ``end`` and ``value``, sorted."""
    assigned = F.filter(match_spans(text, ASSIGNED, 2), lambda s: F.length(s["value"]) >= ASSIGNED_LEAST)
    found = [assigned, *(match_spans(text, p) for p in (ACCESS_KEY, HEXADECIMAL, UNLABELLED))]

    def of_kind(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))

    return F.sort_array(F.concat(*[of_kind(kind, spans) for kind, spans in enumerate(found)]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """The credentials in each document, judged by who else has them.

    Returns a row per row of ``docs``: the id and ``secrets``, an array sorted
    by position of ``start``, ``kind``, ``end``, ``value_sha256``, ``owners``
    and ``repositories`` (how many have the value) and ``live`` (fewer than
    ``copied_owners`` owners).  Unlabelled strings that overlap another find,
    or are not live, are left out.  A null text has none; a null owner or
    repository counts as one of its own.  Other columns are ignored.
    """
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.transform(secret_spans(F.col(text_col)), lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
            F.sha2(s["value"], 256).alias("value_sha256"))).alias("spans"),
    ), "secret_spans")
    candidates = scanned.where(F.size("spans") > 0).select("row", "owner", "repository", F.inline("spans"))
    # Each step aggregates before it shuffles, so a value found everywhere costs a few rows a task.
    owners = (
        candidates.groupBy("value_sha256", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value_sha256", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value_sha256").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = candidates.join(owners, "value_sha256").groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "end", "value_sha256", "owners", "repositories",
        (F.col("owners") < copied_owners).alias("live")))).alias("all"))
    random = KINDS.index("random")
    kept = F.filter("all", lambda s: (s["kind"] != random) | (s["live"] & ~F.exists(
        "all", lambda o: (o["kind"] != random) & (o["start"] < s["end"]) & (s["start"] < o["end"]))))
    secrets = F.coalesce(kept, F.array().cast(
        "array<struct<start:int,kind:int,end:int,value_sha256:string,owners:bigint,repositories:bigint,live:boolean>>"))
    return scanned.join(judged, "row", "left").select(F.col("id").alias(id_col), secrets.alias("secrets"))


def secrets_by_document(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and positions of the credentials in each document, and how many look live."""
    found = find_secrets(read_table(spark, table_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    labelled = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select(
        "doc_id",
        *[counted(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)],
        F.sha2(listed(labelled), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
