"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, repeated as often as the mix may repeat it. A document's
virtual finish time is the number of words its source has sent up to it, divided by the source's target.
Taking documents in the order of finish times serves all sources in proportion to their targets, whatever
their sizes; the mix is that order cut off at the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeforge.llm.common import stored
from lakeforge.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Rows of the global order that one task sums up; small tables are cut into the session's shuffle partitions.
RUN_ROWS = 1_000_000


def source_targets(sizes: list[tuple[str | None, int]], share: float, most: float,
                   weights: tuple[int, ...] = WEIGHTS) -> list[tuple[str | None, int, float]]:
    """(source, size, target) for sources with their sizes. Sources in code-point order, null last, get the
    weights in turn. Targets share ``share`` of all words; one that would pass ``most`` times its source
    stops there, and the rest is shared again by weight until none is above."""
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(order)}
    size = dict(order)
    left, open_sources, target = share * sum(size.values()), list(size), dict.fromkeys(size, 0.0)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most * size[s]]
        if not full:
            target |= {s: unit * weight[s] for s in open_sources}
            break
        target |= {s: float(most * size[s]) for s in full}
        left -= sum(most * size[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return [(s, size[s], target[s]) for s in size]


def _running_total(rows: DataFrame, groups: list[str], run: str, order: list[str], value: str, name: str) -> DataFrame:
    """``name``: the sum of ``value`` up to each row of its group, in order of ``run`` and then ``order``.
    Runs are summed in parallel; only one total per run meets in a group."""
    before = Window.partitionBy(*groups).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(*groups, run).agg(F.sum(value).alias("run_total"))
              .withColumn("offset", F.coalesce(F.sum("run_total").over(before), F.lit(0))).drop("run_total"))
    inside = Window.partitionBy(*groups, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(totals, [*groups, run])
            .withColumn(name, F.col("offset") + F.sum(value).over(inside)).drop("offset"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """One row per document: its id, source, ``size`` in words, ``source_size``, ``target``, ``taken`` (the words that
    the mix takes from it, with repeats) and ``mark``, a hash of its text.

    Documents are taken whole, at most ``most`` times each. A null text has size 0; a null source is a source
    of its own, and documents without an id are mixed like others; an empty table gives an empty plan. The order
    depends only on the seed, ids and texts, so reruns agree. Rows that repeat an id, a source and a text all
    count, and are taken together. The table of sources is small by nature and is the only thing that the driver
    sees. Other columns play no part.
    """
    spark = docs.sparkSession
    key = ["id", "source", "mark", "size"]
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), text_mark(text_col),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).withColumn("words", F.col("size") * F.col("copies")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    targets = source_targets([(r["source"], r["words"]) for r in per_source], share, most, weights)
    rows = {r["source"]: r["n"] for r in per_source}
    total = max(1, sum(rows.values()))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total * most // RUN_ROWS)
    about = spark.createDataFrame(
        [(i, s, n, t, -(-rows[s] * parts // total)) for i, (s, n, t) in enumerate(targets)],
        "queue int, source string, source_size bigint, target double, runs bigint")
    queued = sized.join(F.broadcast(about), sized["source"].eqNullSafe(about["source"])).select(
        "id", sized["source"], "mark", "size", "copies", "words", "queue", "source_size", "target", "runs",
        F.xxhash64(F.lit(seed), "id", "mark").alias("place"))
    # Equal stretches of the hash range keep the shuffled order between runs.
    queued = queued.withColumn("run", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("runs")))
    queued = _running_total(queued, ["queue"], "run", ["place", "id", "mark"], "words", "sent")

    passes = queued.withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).select(
        *key, "copies", "words", "queue", "source_size", "target", "again",
        F.try_divide(F.col("sent") + F.col("again") * F.col("source_size"), "target").alias("finish"))
    order = ["finish", "queue", "id", "mark", "again"]
    # The whole order up to finish time 1 fits the budget, since no source has then sent more than its target.
    # Past it, a source's next document is all it could add, so the cut lies among those few.
    ranged = stored(passes.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "order")
    ranked = _running_total(ranged.withColumn("all", F.lit(0)), ["all"], "part", order, "words", "total")
    budget = sum(t for _, _, t in targets)
    taken = ranked.groupBy(*key, "copies", "source_size", "target").agg(
        F.sum(F.when(F.col("total") <= budget, F.col("size")).otherwise(0)).alias("taken"))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "taken", "mark")


def text_mark(text_col: str) -> Column:
    return F.xxhash64(text_col).alias("mark")


def mixed_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text") -> DataFrame:
    """``docs`` as the plan mixes them: each row as often as it is taken, rows taken never left out.
    Wordless documents are taken never."""
    times = plan.where("taken > 0").select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), "mark", (F.col("taken") / F.col("size")).cast("int").alias("times"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_mark(text_col))
    same = ((rows["mark"] == times["mark"]) & rows[f"row.{id_col}"].eqNullSafe(times["id"])
            & rows[f"row.{source_col}"].eqNullSafe(times["source"]))
    return (rows.join(times.distinct(), same).withColumn("time", F.explode(F.sequence(F.lit(1), "times")))
            .select("row.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes."""
    return mix_plan(read_table(spark, root, "documents"))
