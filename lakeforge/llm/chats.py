"""Collapse logged chat snapshots to maximal conversations and render them for training.

Chat services often log the whole conversation again after each turn, so one dialogue appears as many
conversations, each a prefix of the next. Every turn gets a hash of all turns up to it. A conversation whose
last hash occurs inside a longer one is a prefix of that one and is dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lakeforge.sources.tables import read_table

#: 40-bit parts of a turn hash, so that sums over eight million turns fit a bigint.
PARTS = 3


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.lower(role_col), F.lit("user")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("content"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per distinct turn of each conversation: its position, the hash of all turns up to it, and whether it
    is the last. A prefix hash is the sum of hashes of (position, role, text), so it needs no list of turns."""
    said = turns.select("conv", "turn", F.xxhash64("role", "content").alias("said"))
    order = Window.partitionBy("conv").orderBy("turn", "said")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = F.lag("said").over(order).eqNullSafe(F.col("said")) & F.lag("turn").over(order).eqNullSafe(F.col("turn"))
    placed = said.withColumn("again", same).where("not again").withColumn("length", F.row_number().over(order))
    for i in range(PARTS):
        part = F.shiftrightunsigned(F.xxhash64(F.lit(i), "length", "said"), 24)
        placed = placed.withColumn(f"h{i}", F.sum(part).over(upto))
    return placed.select("conv", "length", *[f"h{i}" for i in range(PARTS)],
                         F.lead("length").over(order).isNull().alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one starts with; of equal ones, that with the smallest id, with
    the number of equal ones in ``copies``."""
    hashes = prefix_hashes(turns)
    key = ["length", *[f"h{i}" for i in range(PARTS)]]
    whole = hashes.where("last").groupBy(*key).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("copies"))
    inner = hashes.where("not last").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv", "length", "copies")


def render_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per maximal conversation: its id, ``n_turns``, ``copies`` and the ``rendered`` chat.

    Each turn becomes ``<|im_start|>role``, the text and ``<|im_end|>``; the mark ``<|`` inside a text or role is
    written ``< |``, and a line break inside a role as a space, so that neither can open or close a turn. Turns without an id belong to no conversation
    and are left out. A null role counts as ``user``, a null text as empty, a null turn number comes first.
    Exact repeats of a turn count once; different turns with one number are ordered by their hashes. Other
    columns play no part. Comparison, collapse and text all stay in Spark's own functions.
    """
    clean = _turns(turns, conv_col, turn_col, role_col, text_col)
    kept = maximal_conversations(clean)
    escaped = lambda part: F.replace(part, F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|im_start|>"), escaped(F.replace("role", F.lit("\n"), F.lit(" "))), F.lit("\n"), escaped("content"),
                    F.lit("<|im_end|>\n"))
    rendered = (
        clean.join(kept, "conv")
        .select("conv", "length", "copies", F.struct("turn", F.xxhash64("role", "content").alias("said"), line.alias("line")).alias("part"))
        .groupBy("conv", "length", "copies").agg(F.sort_array(F.collect_set("part")).alias("parts")))
    return rendered.select(F.col("conv").alias(conv_col), F.col("length").cast("bigint").alias("n_turns"), "copies",
                           F.array_join("parts.line", "").alias("rendered"))


def formatted_conversations(spark, root: str) -> DataFrame:
    """Every maximal logged conversation, rendered for training."""
    return render_chats(read_table(spark, root, "conversations"))
