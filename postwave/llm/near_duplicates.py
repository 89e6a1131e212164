"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

1. Every text becomes a set of shingle hashes; equal sets count once.
2. One packed shuffle finds out how many shingles of each set occur in another
   set.  A set with too few of them can't be similar to any other.
3. The rest are joined on the rarest shingles of each set, its prefix.  Where
   the shingles of a prefix are common, so that many candidates would follow,
   the prefix is made longer and more of it has to be shared.
4. In large groups, members are first compared with a central one.  Those that
   link to it are connected and aren't compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.components import connected_components
from postwave.llm.shingles import SHINGLE_WORDS, set_key, shingle_sets
from postwave.llm.text import stored
from postwave.sources.tables import read_table

# Similarity in hundredths.
SIMILAR = 85
# Shingles counted in one task.
SHINGLES_PER_TASK = 3_000_000
# Rows of one number each, beyond which they are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 2_000_000
# Mean number of sets a prefix shingle may lead to before the prefix grows; each doubling asks for one more match.
CHEAP_CANDIDATES = 4
# Classes of shingles whose numbers bound the overlap of two sets.
CLASSES = 32


def _sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Size and key of the shingle set of each row, with the text's fingerprint."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_key(s)) for s in shingle_sets(batch["text"], words)]
            sizes, keys = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["fingerprint"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                                             ["id", "fingerprint", "n_shingles", "key"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("fingerprint")).mapInArrow(
        measure, f"id {kind}, fingerprint long, n_shingles long, key long")


def _place(id_: Column, fingerprint: Column) -> Column:
    """A number by which to find a row again: from its id, or from its text if that is null."""
    return F.when(id_.isNotNull(), F.xxhash64(id_)).otherwise(fingerprint)


def _shared_counts(docs: DataFrame, text_col: str, words: int, tasks: int) -> DataFrame:
    """For each set ``key``, about how many of its shingles (``shared``) another set has, never fewer.

    Shingles go to their tasks in packed runs of 32-bit codes.  One that
    several sets of a batch have is known to be shared, and goes there once.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            held = 0
            for found in shingle_sets(batch["text"], words):
                if len(found) and (key := set_key(found)) not in seen:
                    seen[key] = found
                    held += len(found)
                if held > SHINGLES_PER_TASK // 4:
                    yield packed(seen)
                    seen, held = {}, 0
            if seen:
                yield packed(seen)

    def packed(seen: dict[int, np.ndarray]) -> pa.RecordBatch:
        own = np.array(list(seen), "int64")
        keys = np.repeat(own, [len(s) for s in seen.values()])
        shingles = np.concatenate(list(seen.values()))
        order = np.argsort(shingles, kind="stable")
        ranked = shingles[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        alone = np.empty(len(new), bool)
        alone[order] = new & np.append(new[1:], True)
        known = np.unique(keys[~alone], return_counts=True)
        # Key 0 stands for several sets.
        shingles = np.append(shingles[alone], np.unique(shingles[~alone]))
        keys = np.append(keys[alone], np.zeros(len(shingles) - alone.sum(), "int64"))
        task = (shingles >> np.uint64(32)) % np.uint64(tasks)
        order = np.argsort(task, kind="stable")
        ends = np.searchsorted(task[order], np.arange(tasks + 1))
        codes, keys = shingles.astype("uint32")[order], keys[order]
        rows = [(t, codes[a:b].tobytes(), keys[a:b].tobytes()) for t, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
        # What is known already passes through a task of its own choice.
        rows.append((tasks + int(own[0] % tasks), known[1].astype("int64").tobytes(), known[0].tobytes()))
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()),
                                           pa.array(columns[2], pa.binary())], ["task", "codes", "keys"])

    def count(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_py(), "int64") for x in group["keys"]])
        if group["task"][0].as_py() >= tasks:
            return by_key(keys, np.concatenate([np.frombuffer(x.as_py(), "int64") for x in group["codes"]]))
        codes = np.concatenate([np.frombuffer(x.as_py(), "uint32") for x in group["codes"]])
        order = np.argsort(codes, kind="stable")
        codes, keys = codes[order], keys[order]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        several = np.minimum.reduceat(keys, starts) != np.maximum.reduceat(keys, starts)
        own = keys[np.repeat(several, np.diff(np.append(starts, len(keys))))]
        found, counts = np.unique(own[own != 0], return_counts=True)
        return by_key(found, counts.astype("int64"))

    def by_key(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        part = keys % tasks
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(tasks + 1))
        keys, counts = keys[order], counts[order]
        rows = [(t, keys[a:b].tobytes(), counts[a:b].tobytes()) for t, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
        parts, keys, counts = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"part": pa.array(parts, pa.int32()), "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x.as_py(), "int64") for x in group[name]]) for name in ("keys", "counts"))
        found, where = np.unique(keys, return_inverse=True)
        return pa.table({"key": found, "shared": np.bincount(where, counts, len(found)).astype("int64")})

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(pack, "task int, codes binary, keys binary")
    counted = rows.groupBy("task").applyInArrow(count, "part int, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(add, "key long, shared long")


def _least(n: Column, similar: int) -> Column:
    """The smallest overlap that a set of ``n`` shingles can have with a similar one."""
    return F.ceil(n * similar / 100)


def _may_link(a: str, b: str, similar: int) -> Column:
    """Whether two rows' sizes leave room for enough similarity.

    Only shingles that other sets have can be in both, and of each class of
    these no more than the set with fewer has.
    """
    n, lone = (lambda x: F.col(f"{x}.n")), (lambda x: F.col(f"{x}.lone"))
    least = F.least(n(a) - lone(a), n(b) - lone(b))
    of_class = lambda i: F.least(F.get(f"{a}.classes", F.lit(i)), F.get(f"{b}.classes", F.lit(i)))
    overlap = reduce(lambda x, y: x + y, [of_class(i) for i in range(CLASSES)])
    return ((100 * least >= similar * F.greatest(n(a) + lone(b), n(b) + lone(a)))
            & ((100 + similar) * overlap >= similar * (n(a) + n(b))))


def _prefixes(sets: DataFrame, similar: int) -> DataFrame:
    """The shingles to join on, each with its set's ``key`` and ``n``, how many are ``lone`` (in no other set), how many of
    each of the ``classes`` aren't, the ``cost`` (mean number of sets that a prefix shingle leads to) and how many ``matches`` a candidate needs.
    """
    shingles = sets.select("key", "n", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = shingles.join(common, "shingle").groupBy("key", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"),
        F.array(*[F.count_if(F.pmod("shingle", F.lit(CLASSES)) == i).cast("int") for i in range(CLASSES)]).alias("classes"))
    lone = F.col("n") - F.size("shared")
    # The first of the order are the lone shingles, on which nothing joins.
    base = F.col("n") - _least(F.col("n"), similar) + 1 - lone
    cost = F.aggregate(F.slice("shared", F.lit(1), base.cast("int")), F.lit(0).cast("long"), lambda s, x: s + x["sets"]) / base
    sized = ranked.withColumns({"lone": lone, "base": base, "cost": cost}).where("base > 0").withColumn(
        "matches", F.least(1 + F.floor(F.log2(F.greatest(F.col("cost") / CHEAP_CANDIDATES, F.lit(1.0)))), _least(F.col("n"), similar)))
    return sized.select("key", "n", "lone", "classes", "cost", "matches", F.explode(F.slice(
        "shared", F.lit(1), (F.col("base") + F.col("matches") - 1).cast("int"))).alias("x")).select(
        "key", "n", "lone", "classes", "cost", "matches", F.col("x.shingle").alias("shingle"))


def _verified(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar."""
    side = lambda x: sets.select(F.col("key").alias(x), F.col("shingles").alias(f"of_{x}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= similar * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _links(sets: DataFrame, similar: int) -> DataFrame:
    """Links between sets that connect exactly those which a chain of similar sets connects."""
    prefixes = stored(_prefixes(sets, similar), "prefixes")
    # A central set of a shingle has few shingles of its own, common ones otherwise, and a usual size.  No one order
    # finds it in every group, so each of three proposes one.
    usual = prefixes.groupBy("shingle").agg(F.avg("n").alias("usual"))
    part, odd = F.col("lone") / F.col("n"), F.abs(F.col("n") - F.col("usual"))
    orders = [(part, -F.col("cost"), odd), (part, odd, -F.col("cost")), (part, -F.round(F.log2("cost"), 1), odd)]
    chosen = prefixes.join(usual, "shingle").groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min_by(F.struct("key", "n", "lone", "classes"), F.struct(*order, "key")) for order in orders])).alias("centres"))
    centres = chosen.select("shingle", F.inline("centres"))
    spokes = prefixes.alias("p").join(centres.alias("c"), "shingle").where(
        (F.col("p.key") != F.col("c.key")) & _may_link("p", "c", similar)).select(
        F.least("p.key", "c.key").alias("a"), F.greatest("p.key", "c.key").alias("b")).distinct()
    first = stored(_verified(spokes, sets, similar), "links")
    hubs = connected_components(first).select(F.col("node").alias("key"), F.col("component").alias("hub"))
    rows = stored(prefixes.join(hubs, "key", "left").withColumn("hub", F.coalesce("hub", "key")), "prefixes")

    # Of each shingle's sets, those with its most frequent hub are connected: only the others look for partners.
    main = rows.groupBy("shingle", "hub").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "hub")).alias("m"), F.count("*").alias("hubs")).where("hubs > 1").select(
        "shingle", F.col("m.hub").alias("main"))
    open_rows = rows.join(main, "shingle")
    p, q = open_rows.where("hub != main").alias("p"), open_rows.alias("q")
    once = (F.col("q.hub") == F.col("q.main")) | (F.col("p.key") < F.col("q.key"))
    pairs = p.join(q, (F.col("p.shingle") == F.col("q.shingle")) & (F.col("p.hub") != F.col("q.hub")) & once & _may_link("p", "q", similar))
    enough = pairs.groupBy(F.least("p.key", "q.key").alias("a"), F.greatest("p.key", "q.key").alias("b")).agg(
        F.count_distinct("p.shingle").alias("n"), F.min(F.least("p.matches", "q.matches")).alias("matches")).where("n >= matches")
    return first.unionByName(_verified(enough.select("a", "b"), sets, similar))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: int = SIMILAR,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near duplicates of each document.

    Two texts are linked if their sets of ``words``-word shingles have at least
    ``similar`` hundredths of their union in common.  Returns a row per row of
    ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to, its own included.  A text without words is linked with
    nothing.  Rows with equal texts are linked, so repeated rows are too; a
    null id is never the smallest unless a group has no other.  Other columns
    are ignored.
    """
    grouped, smallest = _groups(docs, id_col, text_col, similar, words)
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "id")).otherwise(F.col("id")).alias("component_id"))


def _groups(docs: DataFrame, id_col: str, text_col: str, similar: int, words: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``id``, ``fingerprint``, ``n_shingles`` and ``component``, and the ``smallest`` id of components of several rows."""
    read = stored(_sets(docs, id_col, text_col, words), "shingle_sets")
    total = read.agg(F.sum("n_shingles")).first()[0] or 0
    counts = _shared_counts(docs, text_col, words, 1 + total // SHINGLES_PER_TASK)
    sizes = read.where("n_shingles > 0").groupBy("key").agg(F.first("n_shingles").alias("n"), F.min(_place(F.col("id"), F.col("fingerprint"))).alias("first"))
    chosen = stored(sizes.join(counts, "key").where(F.col("shared") >= _least(F.col("n"), similar)), "shared_sets")

    wanted = chosen.select(F.col("first").alias("_first")).distinct()
    if chosen.count() <= MAX_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], words))
            yield pa.RecordBatch.from_arrays([
                pa.array([set_key(s) for s in found], pa.int64()), pa.array([len(s) for s in found], pa.int64()),
                pa.array([s.view("int64") for s in found], pa.list_(pa.int64()))], ["key", "n", "shingles"])

    texts = docs.join(wanted, _place(docs[id_col], F.xxhash64(docs[text_col])) == F.col("_first"), "left_semi").select(F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(with_shingles, "key long, n long, shingles array<long>").where("n > 0").dropDuplicates(["key"]), "sets")
    groups = connected_components(_links(sets, similar))

    grouped = read.join(groups, F.col("key") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "key"))
    smallest = stored(grouped.where("n_shingles > 0").groupBy("component").agg(
        F.min("id").alias("smallest"), F.count("*").alias("members")).where("members > 1"), "smallest")
    return grouped, smallest


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: int = SIMILAR,
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of every group of near duplicates; columns unchanged.

    That is the row with the smallest id; of different texts with that id, the
    one with the smallest fingerprint; of repeated rows, any.  Null ids come last.
    """
    grouped, smallest = _groups(docs, id_col, text_col, similar, words)
    rows = stored(grouped.where("n_shingles > 0").join(smallest, "component").groupBy("component", "smallest", "id", "fingerprint").agg(
        F.count("*").alias("n")), "duplicates")
    first = rows.where("id <=> smallest").groupBy("component").agg(F.min("fingerprint").alias("chosen"))
    judged = stored(rows.join(first, "component").select(
        F.col("id").alias("_id"), F.col("fingerprint").alias("_fingerprint"), "n",
        F.expr("id <=> smallest and fingerprint = chosen").alias("stays")), "duplicates")
    same = F.col("_id").eqNullSafe(docs[id_col]) & (F.col("_fingerprint") == F.xxhash64(docs[text_col]))
    repeated = judged.where("stays and n > 1")
    if repeated.isEmpty():
        return docs.join(judged.where("not stays"), same, "left_anti")
    once = docs.join(judged.where("not stays or n > 1"), same, "left_anti")
    several = docs.join(repeated, same, "left_semi").withColumn("_fingerprint", F.xxhash64(docs[text_col]))
    return once.unionByName(several.dropDuplicates([id_col, "_fingerprint"]).drop("_fingerprint"))


def duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read_table(spark, table_dir, "documents"))
