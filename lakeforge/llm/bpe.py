"""Encode whole texts with a BPE tokenizer that splits at white space, and decode them again.

Words are encoded once per task and reused. A long run without white space would be one huge unit, so it is
encoded as a tree: its halves are cut down to leaves, all leaves are encoded in one batch, and neighbours are
joined by encoding a growing window around each join until the window's tokens agree with both sides. Every
pair of adjacent tokens then stems from one encoding, which makes the joined sequence the encoding of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm.common import text_slices
from lakeforge.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
#: Characters above which a word is encoded as a tree, and the size of its leaves.
LONG_WORD, LEAF = 2_000, 1_000
CACHED_WORDS = 600_000
SLICE_BYTES = 1_000_000
#: str.split() also cuts at these control characters, which the tokenizer keeps.
KEPT_CONTROLS = re.compile("[\x1c-\x1f]")
WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
MARKS = ".,;:!?"


class WordEncoder:
    """Encodes and decodes texts as the tokenizer in ``spec`` (the content of its JSON file) does with its
    special tokens not added, truncation off and padding off."""

    def __init__(self, spec: str, long_word: int = LONG_WORD, leaf: int = LEAF):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer, self.long_word, self.leaf = Tokenizer.from_str(spec), long_word, leaf
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a\n  b", "a", "b")]
        if probe[0] != probe[1] + probe[2]:
            raise ValueError("the tokenizer does not split at white space")
        self.pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})" if special else "(?!)()")
        self.letters = self._latin_letters()
        self.forget()

    def _latin_letters(self) -> dict[int, str]:
        """Latin letters with their form after the tokenizer's own preparation. Words of these letters, and
        marks after them, skip that preparation; empty if the tokenizer doesn't treat letters one by one."""
        t, out = self.tokenizer, {}
        if not t.normalizer or not t.pre_tokenizer:
            return out
        prepared = lambda text: [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(text))]
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            if len(pieces := prepared(letter)) == 1:
                out[ord(letter)] = pieces[0]
        word = "".join(map(chr, out))
        return out if prepared(word + MARKS) == [word.translate(out), MARKS] else {}

    def _encode_new(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        found: list = [None] * len(words)
        known, other, marks = set(map(chr, self.letters)), [], {}
        for i, word in enumerate(words):
            core = word.rstrip(MARKS)
            if len(word) > self.long_word:
                found[i] = self.encode_long(word)
            elif core and known.issuperset(core):
                found[i] = [t.id for t in self.tokenizer.model.tokenize(core.translate(self.letters))]
                if end := word[len(core):]:
                    if end not in marks:
                        marks[end] = self._batch([end])[0]
                    found[i] = found[i] + marks[end]
            else:
                other.append(i)
        for i, ids in zip(other, self._batch([words[i] for i in other])):
            found[i] = ids
        return found

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        if len(self.index) + len(words) > CACHED_WORDS:
            self.forget()
        new = [w for w in words if w not in self.index]
        found = self._encode_new(new)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has the ids from offsets[i] to offsets[i + 1]."""
        words = [WHITE.split(t) if KEPT_CONTROLS.search(t) else t.split() for t in texts]
        distinct = set(chain.from_iterable(words))
        if not distinct <= self.index.keys():
            self._learn(distinct)
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(words)), np.int64)
        counts = self.counts[at]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[at] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        last = np.cumsum([0, *map(len, words)])
        return np.concatenate(([0], ends))[last], ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included."""
        if self.tokenizer.decoder is None:  # then the pieces are joined as they are
            return " ".join([self.pieces[i] for i in ids])
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def encode_long(self, word: str) -> list[int]:
        """The ids of a word of any length."""
        out: list[int] = []
        for k, part in enumerate(self.special.split(word)):
            if k % 2:
                out.append(self.tokenizer.token_to_id(part))
                continue
            part = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            runs = [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            short = iter(self._batch([r for r in runs if len(r) <= self.long_word]))
            for run in runs:
                out += next(short) if len(run) <= self.long_word else self._tree(run)
        return out

    def _tree(self, run: str) -> list[int]:
        def cuts(start: int, end: int) -> list[tuple[int, int]]:
            middle = (start + end) // 2
            return [(start, end)] if end - start <= self.leaf else cuts(start, middle) + cuts(middle, end)

        leaves = cuts(0, len(run))
        byte_at = np.concatenate(([0], np.cumsum([len(c.encode()) for c in run])))
        encoded = self._batch([run[a:b] for a, b in leaves])
        nodes = [(a, b, self._placed(ids, byte_at[a])) for (a, b), ids in zip(leaves, encoded)]
        while len(nodes) > 1:
            nodes = [self._join(run, byte_at, *nodes[i:i + 2]) if i + 1 < len(nodes) else nodes[i]
                     for i in range(0, len(nodes), 2)]
        return [i for _, i in nodes[0][2]]

    def _placed(self, ids: list[int], start: int) -> list[tuple[int, int]]:
        """Each id with the byte at which its token starts."""
        out = []
        for i in ids:
            out.append((int(start), i))
            start += len(self.pieces[i].removesuffix(END))
        return out

    def _join(self, run, byte_at, left, right):
        (start, middle, a), (_, end, b) = left, right
        size = 16
        while True:
            low, high = max(start, middle - size), min(end, middle + size)
            # The window starts where a token of the left side does, so that both can agree from there.
            tokens = {place for place, _ in a}
            while low > start and byte_at[low] not in tokens:
                low -= 1
            window = self._placed(self._batch([run[low:high]])[0], byte_at[low])
            # The last token of a side ends its word only if the whole run ends there.
            sure_a, sure_b, sure_w = set(a[:-1]), dict.fromkeys(b), window if high == end else window[:-1]
            first = window[0] if window and (low == start or window[0] in sure_a) else None
            last = next((t for t in reversed(sure_w) if t[0] >= byte_at[middle] and t in sure_b), None)
            if low == start and high == end:
                return start, end, window
            if first and (last or high == end):
                head = [t for t in a if t[0] < first[0]]
                if high == end:
                    return start, end, head + window
                return start, end, head + [t for t in window if t[0] < last[0]] + [t for t in b if t[0] >= last[0]]
            size *= 2


@lru_cache(maxsize=1)
def shared_encoder(spec: str) -> WordEncoder:
    """One encoder per worker process, so that tasks that follow each other share its words."""
    return WordEncoder(spec)


def tokenizer_spec(path: str | None = None) -> str:
    """The content of a tokenizer's JSON file; by default the word-level BPE in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, spec: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded``, the text that these ids stand for.

    A null text counts as empty and has no ids. All rows and columns are kept; columns of these two names are
    replaced. The tokenizer travels with the job, so executors need no file.
    """
    columns = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    schema = docs.select(*columns, F.array(F.lit(0)).alias("token_ids"), F.lit("").alias("decoded")).schema
    at = columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(at), "")
            for start, end in text_slices(np.asarray(pc.binary_length(texts)), SLICE_BYTES):
                offsets, ids = encoder.encode(texts.slice(start, end - start).to_pylist())
                decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns, pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                     pa.array(decoded, pa.string())], names=[*columns, "token_ids", "decoded"])

    return docs.select(*columns).mapInArrow(run, schema)


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_and_decode(docs, tokenizer_spec(tokenizer)).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
