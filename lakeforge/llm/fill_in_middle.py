"""Rearrange texts so that a model learns to fill in a middle part from what stands before and after it.

A text is cut at two line ends into prefix, middle and suffix. In the form ``psm`` they follow as prefix, suffix,
middle; in ``spm`` as suffix, prefix, middle; each behind its mark. One match of a repeated line pattern keeps the
end of every line, so the line count and both cuts are read from that match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeforge.llm.common import text_slices
from lakeforge.sources.tables import read_table

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
LINES = regex.compile(r"([^\n]*\n|[^\n]+)*+")
SLICE_BYTES = 4_000_000


def rearranged(text: str, key: str, rate: int, spm_rate: int, seed: int, marks: tuple[str, str, str]) -> tuple:
    """(lines, form, prefix characters, middle characters, output) of one text. The draws depend on seed and key only."""
    ends = [0, *LINES.fullmatch(text).ends(1)]
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, other, drawn, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or drawn % 100 >= rate or any(m in text for m in marks):
        return len(ends) - 1, "plain", None, None, text
    start, end = sorted((ends[one % len(ends)], ends[other % len(ends)]))
    before, after, between = (m + part for m, part in zip(marks, (text[:start], text[end:], text[start:end])))
    if order % 100 < spm_rate:
        return len(ends) - 1, "spm", start, end - start, after + before + between
    return len(ends) - 1, "psm", start, end - start, before + after + between


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 100, spm_rate: int = 50,
                   seed: int = 7, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per row of ``docs``: its id, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of those with the suffix first. The others
    are ``plain`` and stay as they are, as do empty texts and texts that hold a mark. A null text counts as
    empty. Rows with the same id draw alike, so repeated rows give repeated results; a null id draws as an empty
    one. Other columns play no part.
    """
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, "
              "middle_chars bigint, output string")
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch["text"]))
            for a, b in text_slices(sizes, SLICE_BYTES):
                part = batch.slice(a, b - a)
                rows = [rearranged(text, key, rate, spm_rate, seed, marks)
                        for text, key in zip(part["text"].to_pylist(), part["key"].to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())], names)

    empty = F.lit("")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), empty).alias("key"),
                       F.coalesce(text_col, empty).alias("text"))
    return rows.mapInArrow(rearrange, schema).withColumnRenamed("id", id_col)


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from. Rearranged texts hold each mark once."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    whole = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(F.col(form) == "psm", whole(1, 3, 2)).when(F.col(form) == "spm", whole(2, 3, 1)).otherwise(F.col(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form and cuts, with digests of the rearranged and of the restored text."""
    return fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))
