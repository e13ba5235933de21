"""Near-duplicate documents by weighted MinHash over word shingles.

A text is a bag of five-word shingles; two texts are near duplicates if the weighted Jaccard similarity
of their bags (sum of smaller counts over sum of larger counts) is at least 0.8. Classes are the connected
components of those links.

1. Every text gets a BagMinHash signature. Each count level of a shingle is a Poisson process whose rate is
   the width of the level, and every arrival falls on a random component. A count that ends inside a level
   takes the arrivals that fall below it, so every count weighs exactly. A component keeps its earliest
   arrival, which two texts share with a probability equal to their weighted Jaccard similarity. First
   arrivals are drawn for all levels, later ones only for processes that can still beat the component
   filled last, so a signature costs little more than one pass over the text.
2. Texts with equal bags form one class at once; only one of them goes on.
3. Signatures are cut into bands. Texts that share a band meet in blocks of bounded size, where their full
   signatures are compared. A first pass picks a spanning tree of each group of texts that look similar
   enough, not all its pairs, and checks the exact overlap of the bags along it.
4. A second pass takes the bands whose texts still belong to different classes and checks every pair across
   classes that can reach the threshold, so that no link which would join two classes is missed. It compares
   signatures of eight times as many components, so texts that share a page template and little else are told
   apart there, and neither listed as pairs nor compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from lakeforge.llm.common import block_pairs, connected_components, stored, text_slices, whole_groups
from lakeforge.llm.shingles import mix, shingle_counts
from lakeforge.sources.tables import read_table

_U = np.uint64
BANDS, BAND_SIZE = 36, 7
COMPONENTS = 256
#: Components of the second pass's signatures, which keep two bits of each.
FINE_COMPONENTS = 2048
#: Text bytes handled at once inside a task.
SLICE_BYTES = 1_000_000
BLOCK_ROWS = 1000


def _levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(position, level, width, part) of each level that a count reaches into. Levels end at 1, 2, 3, 4, 6, 8,
    12, ...; ``part`` is how much of the level's width lies below the count."""
    at = np.arange(len(counts))
    one = np.ones(len(at), np.uint64)
    out = [(at, np.zeros(len(at), np.uint64), one, one)]
    low, high, level = 1, 2, 1
    while len(at := at[counts[at] > low]):
        out.append((at, np.full(len(at), level, np.uint64), np.full(len(at), high - low, np.uint64),
                    (np.minimum(counts[at], high) - low).astype(np.uint64)))
        low, high, level = high, (high * 3 // 2 if high & (high - 1) == 0 else high * 4 // 3), level + 1
    return tuple(np.concatenate(x) for x in zip(*out))


def bag_minhash(row: np.ndarray, element: np.ndarray, count: np.ndarray, rows: int,
                components: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signatures, one line of ``components`` arrival times for each of ``rows`` bags.

    Takes the distinct elements of all bags with their counts. An empty bag keeps infinite times.
    """
    at, level, width, part = _levels(count)
    row = row[at]
    seed = mix(element[at] ^ (level + _U(1)) * _U(0xD1B54A32D192ED03))
    time = np.zeros(len(seed))
    best = np.full((rows, components), np.inf, np.float32)
    drawn, burst = 0, 1
    while len(seed):
        draws = mix(seed[:, None] + (np.arange(drawn, drawn + burst).astype(np.uint64) + _U(1)) * _U(0x9E3779B97F4A7C15))
        gaps = -np.log(((draws >> _U(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[:, None]
        times = np.cumsum(gaps, axis=1) + time[:, None]
        cell = (row * components)[:, None] + (draws & _U(2047)).astype(np.int64) % components
        useful = times < best.max(axis=1)[row][:, None]
        cut = np.flatnonzero(part < width)  # of these levels, only arrivals below the count belong to the bag
        useful[cut] &= mix(draws[cut]) % width[cut, None] < part[cut, None]
        np.minimum.at(best.reshape(-1), cell[useful], times[useful].astype(np.float32))
        time = times[:, -1]
        on = time < best.max(axis=1)[row]
        seed, row, width, part, time = seed[on], row[on], width[on], part[on], time[on]
        drawn, burst = drawn + burst, min(64, 2 * burst if drawn else 1)
    return best


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0))
        for start, end in text_slices(sizes, SLICE_BYTES):
            row, element, count = shingle_counts(batch["text"].slice(start, end - start))
            n = end - start
            words = np.bincount(row, count, n).astype(np.int64)
            bag = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
            for i, total in enumerate(bag):
                np.add.at(total, row, mix(element * _U(2 * i + 3) + count.astype(np.uint64) * _U(0xD1B54A32D192ED03)))
            best = bag_minhash(row, element, count, n).view(np.uint32)
            bands = np.zeros((n, BANDS), np.uint64)
            for j in range(BAND_SIZE):
                bands = mix(bands + best[:, j * BANDS:(j + 1) * BANDS].astype(np.uint64) + _U(1))
            bands = mix(bands + np.arange(BANDS).astype(np.uint64)).view(np.int64)
            short = (mix(best.astype(np.uint64)) & _U(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["id"].slice(start, n), pa.array(words), pa.array(bag[0].view(np.int64)),
                pa.array(bag[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.reshape(-1)),
                pa.array([x.tobytes() for x in short], pa.binary()),
            ], ["id", "shingles", "bag_1", "bag_2", "bands", "signature"])


def fine_signatures(texts: pa.Array) -> np.ndarray:
    """Signatures of ``FINE_COMPONENTS`` components, one line each: the first bit of all, then the second."""
    best = bag_minhash(*shingle_counts(texts), len(texts), FINE_COMPONENTS).view(np.uint32)
    hashed = mix(best.astype(np.uint64))
    return np.concatenate([np.packbits((hashed & _U(bit)) > 0, axis=1) for bit in (1, 2)], axis=1)


def _sign_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(pa.compute.binary_length(batch["text"])) + 4 * FINE_COMPONENTS
        for start, end in text_slices(sizes, SLICE_BYTES):
            signatures = fine_signatures(batch["text"].slice(start, end - start))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(start, end - start), pa.array([x.tobytes() for x in signatures], pa.binary())], ["id", "signature"])


def agreement(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The share of components in which each fine signature equals ``one``."""
    first, second = np.split((signatures ^ one).view(np.uint64), 2, axis=1)
    return 1 - np.bitwise_count(first | second).sum(axis=1, dtype=np.int64) / FINE_COMPONENTS


def least_agreement(threshold: float) -> float:
    """The agreement that all but about 0.1 % of the pairs at ``threshold`` reach. Different arrivals agree in both
    bits one time in four."""
    usual = threshold + (1 - threshold) / 4
    return usual - 3 * (usual * (1 - usual) / FINE_COMPONENTS) ** 0.5


def spanning_trees(alike: np.ndarray) -> list[tuple[int, int]]:
    """A spanning tree of each connected group of rows, given which pairs are alike."""
    open_rows, pairs = np.ones(len(alike), bool), []
    while open_rows.any():
        front = [int(np.argmax(open_rows))]
        open_rows[front] = False
        while front:
            i = front.pop()
            new = np.flatnonzero(alike[i] & open_rows).tolist()
            open_rows[new] = False
            front += new
            pairs += [(i, j) for j in new]
    return pairs


def _candidates(least: float, all_pairs: bool):
    """Find pairs whose signatures agree in a share ``least`` of components: a spanning tree of each group
    or, with ``all_pairs``, every pair of different classes by their fine signatures."""
    agree = agreement if all_pairs else lambda signatures, one: (signatures == one).mean(axis=1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["band", "left", "right"]):
            ids, own, known = (table[c].to_numpy() for c in ("id", "own", "class_id"))
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
            here, bands = table["band"].to_numpy(), np.asarray(table["bands"].combine_chunks().flatten()).reshape(len(ids), -1)
            found = []
            for start, end in zip(bounds, bounds[1:]):
                s, blocks, classes = signatures[start:end], own[start:end], known[start:end]
                alike = np.stack([agree(s, x) >= least for x in s])
                if blocks[0] != blocks[-1] or blocks.min() != blocks.max():
                    alike &= blocks[:, None] != blocks[None, :]
                if all_pairs:
                    i, j = np.nonzero(np.triu(alike & (classes[:, None] != classes[None, :]), 1))
                    # A pair that shares several bands is reported in the first of them only.
                    both = bands[start + i] == bands[start + j]
                    new = bands[start + i, both.argmax(axis=1)] == here[start]
                    pairs = zip(i[new], j[new])
                else:
                    pairs = spanning_trees(alike)
                found += [(start + i, start + j) for i, j in pairs]
            if found:
                i, j = np.array(found).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(ids[i], ids[j])), pa.array(np.maximum(ids[i], ids[j]))], ["a", "b"])
    return find


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(pa.compute.add(pa.compute.binary_length(batch["text_a"]), pa.compute.binary_length(batch["text_b"])))
        for start, end in text_slices(sizes, SLICE_BYTES):
            part = batch.slice(start, end - start)
            bags = [shingle_counts(part[c]) for c in ("text_a", "text_b")]
            total = sum(np.bincount(r, c, part.num_rows) for r, _, c in bags)
            keys = [(r.astype(np.uint64) << _U(48)) | e for r, e, _ in bags]
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            shared = np.bincount(bags[0][0][i], np.minimum(bags[0][2][i], bags[1][2][j]), part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part["a"], part["b"], pa.array(shared / np.maximum(total - shared, 1))], ["a", "b", "similarity"])


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """One row per input row: its id, ``class_id`` (the smallest id in its class of near duplicates),
    ``class_rows`` and ``kept`` (true for the document that stands for its class).

    Null, empty and wordless texts are duplicates of nothing: each is kept as a class of its own. Texts of
    fewer than five words are near duplicates only if they are equal word for word. Repeated input rows are
    each returned. A row without an id is kept as a class of its own, with a null ``class_id``. Other columns play no part. Of pairs at a similarity of exactly 0.8 that nothing else joins,
    about 0.15 % are missed; the share falls steeply above it.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = stored(texts.mapInArrow(
        _sign, "id bigint, shingles bigint, bag_1 bigint, bag_2 bigint, bands array<bigint>, signature binary"),
        "signatures")
    bags = ["shingles", "bag_1", "bag_2"]
    unique = stored(signed.where("shingles > 0").groupBy(*bags).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "bags")

    first = signed.where("shingles > 0").join(unique.select("id", *bags), ["id", *bags], "left_semi").dropDuplicates(["id"])
    banded = first.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = banded.join(shared, "band").join(first.select("id", "signature", "bands"), "id")
    members = stored(members, "members")
    # Only texts that share a band are ever compared; they are fetched once for both passes.
    needed = stored(texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")

    def linked(rows, least, all_pairs):
        pairs = stored(block_pairs(rows, "band", "id", BLOCK_ROWS)
                       .mapInArrow(_candidates(least, all_pairs), "a bigint, b bigint").distinct(), "candidates")
        return (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .mapInArrow(_overlap, "a bigint, b bigint, similarity double")
                .where(F.col("similarity") >= threshold).select("a", "b"))

    likely = stored(linked(members.withColumn("class_id", F.col("id")), threshold, False), "likely_links")
    classes = connected_components(likely)
    known = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("component", "id"))
    split = known.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    known = stored(known.join(split.where("low < high").select("band"), "band").drop("component", "signature"), "split_bands")
    fine = stored(needed.join(known.select("id").distinct(), "id", "left_semi")
                  .mapInArrow(_sign_finely, "id bigint, signature binary"), "fine_signatures")
    rest = stored(linked(known.join(fine, "id"), least_agreement(threshold), True), "other_links")
    classes = connected_components(likely.union(rest))

    of_bag = unique.join(classes, "id", "left").select(
        *bags, "copies", F.coalesce("component", "id").alias("class_id"))
    sizes = of_bag.groupBy("class_id").agg(F.sum("copies").alias("class_rows"))
    out = (signed.select("id", *bags).join(of_bag.join(sizes, "class_id").drop("copies"), bags, "left")
           .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                   F.coalesce("class_rows", F.lit(1)).alias("class_rows")))
    without_id = docs.where(F.col(id_col).isNull()).select(
        F.lit(None).cast("bigint").alias(id_col), F.lit(None).cast("bigint").alias("class_id"),
        F.lit(1).cast("bigint").alias("class_rows"), F.lit(True).alias("kept"))
    return out.withColumn("kept", F.col(id_col) == F.col("class_id")).union(without_id)


def duplicate_documents(spark, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
