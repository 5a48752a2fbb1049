"""Phrases whose words stand together far more often than chance, per language.

1. Tasks hash the phrases in a few megabytes of text at a time, count the
   hashes, and store the counts by hash partition.
2. The counts of each hash partition are merged into a Misra-Gries summary. Its
   capacity exceeds the partition's mass divided by the frequency threshold, so
   every frequent phrase survives. Survivors become a bit table of fixed size.
   Single words go first, then pairs: a phrase is frequent only if its parts
   are, so phrases with a rare word or pair are left out before they are stored.
3. A last pass over the texts counts exactly the phrases whose hash is in the
   table. A false hit there costs one more row and changes no count.
4. Joins among the frequent phrases give each one its weakest cut, and whether a
   longer phrase explains it.

Defined results: a null text has no words, and texts without a language share
the language ``und``. Repeated rows count each time. An empty table gives an
empty result. Columns besides text and language are not read. Within one task,
phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.functions.lookup import checked_broadcast
from taxonomist.llm.shingles import mix, word_codes
from taxonomist.session import scratch_dir, ship_package, work_dir

NO_LANGUAGE = "und"
BUFFER_BYTES, SLICE_BYTES = 4 << 20, 1 << 20
PARTITION_ENTRIES = 1 << 20
FILTER_BITS = 1 << 27
COUNTED_AT_ONCE = 400_000
KEY_BYTES = 6  # phrases are summarised by 48-bit keys; a shared key can only let more of them through

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KIND = np.zeros(256, np.uint8)  # 0: in a word, 1: between words, 2: between pieces
_KIND[[9, 32]] = 1
_KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 2
_WORD_END = re.compile(rb"[\x09-\x0D .,;:!?]")
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: A mark for each word where a frequent phrase starts, and the length of those phrases.
Known = tuple[np.ndarray, int]
SUMMARIES = "part int, mass bigint, keys binary, counts binary"


class Words:
    """Consecutive words of a text: hash, start, end and piece; the first ``seen`` belong to the slice before."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, seen: int):
        self.hashes, self.starts, self.ends, self.pieces, self.seen = hashes, starts, ends, pieces, seen

    def last(self, n: int) -> Words:
        n = min(n, len(self.hashes))
        at = len(self.hashes) - n
        return Words(self.hashes[at:], self.starts[at:], self.ends[at:], self.pieces[at:], n)

    def phrases(self, width: int, language: np.uint64, known: Known | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of each phrase of ``width`` words that ends in this slice, if all its parts are ``known``."""
        n = len(self.hashes) - width + 1
        first = max(self.seen - width + 1, 0)
        if n <= first:
            return self.hashes[:0], np.empty(0, np.int64)
        whole = self.pieces[first:n] == self.pieces[first + width - 1:]
        if known:
            marks, part = known
            for k in range(width - part + 1):
                whole &= marks[first + k:n + k]
        at = np.nonzero(whole)[0] + first
        total = np.full(len(at), language + np.uint64(width))
        for k in range(width):
            total = total * _STEP + self.hashes[at + k]
        return mix(total), at


def word_slices(text: bytes, longest: int) -> Iterator[Words]:
    """The words of a lower-cased text in slices that overlap by ``longest`` - 1 words."""
    at, piece = 0, 0
    kept = Words(np.empty(0, np.uint64), *[np.empty(0, np.int64) for _ in range(3)], 0)
    while at < len(text):
        end = min(at + SLICE_BYTES, len(text))
        if end < len(text):  # a slice ends between words
            stop = _WORD_END.search(text, end)
            end = stop.start() if stop else len(text)
        data = np.frombuffer(text, np.uint8, end - at, at)
        kind = _KIND[data]
        edge = np.diff(np.concatenate([[0], (kind == 0).view(np.int8), [0]]))
        starts, ends = np.nonzero(edge == 1)[0], np.nonzero(edge == -1)[0]
        breaks = np.nonzero(kind == 2)[0]
        pieces = piece + np.searchsorted(breaks, starts)
        words = Words(np.concatenate([kept.hashes, word_codes(data, starts, ends)]), np.concatenate([kept.starts, at + starts]),
                      np.concatenate([kept.ends, at + ends]), np.concatenate([kept.pieces, pieces]), kept.seen)
        yield words
        kept, at, piece = words.last(longest - 1), end, piece + len(breaks)


def _language_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, bytes]]:
    """Lower-cased texts of (lang, text) rows joined by line ends, per language, a few megabytes at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def joined() -> dict[str, bytes]:
        return {language: b"\n".join(texts).translate(_LOWER) for language, texts in held.items()}

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
            text = text.as_py() or b""
            held.setdefault(language, []).append(text)
            size += len(text)
            if size >= BUFFER_BYTES:
                yield joined()
                held, size = {}, 0
    if held:
        yield joined()


def _language_code(language: str) -> np.uint64:
    return np.uint64(int.from_bytes(language.encode()[:64], "little") * 0x9E3779B97F4A7C15 % (1 << 61))


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as planes of their high bytes: the equal leading bytes of neighbours compress well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(KEY_BYTES, -1)
    keys = np.zeros((planes.shape[1], 8), np.uint8)
    keys[:, :KEY_BYTES] = planes.T
    return keys.reshape(-1).view(">u8").astype(np.uint64)


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.nonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[0] if len(keys) else np.empty(0, np.int64)
    if counts is None:
        return keys[starts], np.diff(starts, append=len(keys))
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


class PhraseTable:
    """A bit for each hash that may be frequent, in a table of fixed size cut by hash partition."""

    def __init__(self, parts: int, bits: bytearray | None = None):
        self.parts, self.slots = parts, max(FILTER_BITS // parts // 8, 1) * 8
        self.bits = bits or bytearray(parts * self.slots // 8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = _part(hashes, self.parts).astype(np.int64) * self.slots + _slot(hashes, self.slots)
        return (np.frombuffer(self.bits, np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1

    def known(self, words: Words, language: np.uint64, longest: int) -> list[Known | None]:
        """For each width up to ``longest``, the frequent phrases of one word less, at most pairs."""
        every, out = Words(words.hashes, words.starts, words.ends, words.pieces, 0), [None, None]
        for width in range(1, min(longest, 3)):
            hashes, at = every.phrases(width, language, out[-1])
            marks = np.zeros(len(words.hashes), bool)
            marks[at] = self.holds(hashes)
            out.append((marks, width))
        return out + out[-1:] * (longest - 3)


def _summaries(parts: int, widths: range, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for texts in _language_texts(batches):
            found = [np.empty(0, np.uint64)]
            for language, text in texts.items():
                code = _language_code(language)
                for words in word_slices(text, widths[-1]):
                    known = table.known(words, code, widths[-1]) if table else [None, None]
                    found += [words.phrases(width, code, known[width])[0] for width in widths]
            keys, counts = _counted(np.concatenate(found))
            cuts = np.searchsorted(_part(keys, parts), np.arange(parts + 1))
            rows = [(p, int(counts[a:b].sum()), pack_keys(keys[a:b]), counts[a:b].astype("<u4").tobytes())
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if rows:
                types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["part", "mass", "keys", "counts"])

    return run


class Summary:
    """A Misra-Gries summary: no count is more than ``error`` too low, and ``error`` <= mass / (capacity + 1)."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._n_waiting += len(keys)
        if self._n_waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self._waiting)
        self.keys, self.counts = _counted(np.concatenate(keys), np.concatenate(counts))
        self._waiting, self._n_waiting = [], 0
        over = len(self.keys) - self.capacity
        if over > 0:
            less = int(np.partition(self.counts, over - 1)[over - 1])
            self.error += less
            self.counts = self.counts - less
            left = self.counts > 0
            self.keys, self.counts = self.keys[left], self.counts[left]

    def frequent(self, threshold: int) -> np.ndarray:
        """All keys that may have reached the threshold."""
        self.merge()
        return self.keys[self.counts + self.error >= threshold]


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    short = keys >> np.uint64(64 - 8 * KEY_BYTES)
    return (mix(short) % np.uint64(slots)).astype(np.int64)


def _survivors(threshold: int, slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, mass, keys, counts in zip(*[batch.column(c) for c in ("part", "mass", "keys", "counts")]):
                summary = summaries.setdefault(part.as_py(), Summary(mass.as_py() // threshold + 1))
                summary.add(unpack_keys(keys.as_py()), np.frombuffer(counts.as_py(), "<u4").astype(np.int64))
        for part, summary in summaries.items():
            bits = np.zeros(slots, np.uint8)
            bits[_slot(summary.frequent(threshold), slots)] = 1
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())],
                                             ["part", "bits"])

    return run


def _exact_counts(longest: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = shared.value, defaultdict(Counter)

        for texts in _language_texts(batches):
            for language, text in texts.items():
                code, counts = _language_code(language), found[language]
                for words in word_slices(text, longest):
                    counts[b""] += len(words.hashes) - words.seen
                    known = table.known(words, code, longest)
                    for width in range(1, longest + 1):
                        hashes, first = words.phrases(width, code, known[width])
                        hit = table.holds(hashes)
                        _, where, times = np.unique(hashes[hit], return_index=True, return_counts=True)
                        for i, n in zip(first[hit][where].tolist(), times.tolist()):
                            spans = zip(words.starts[i:i + width].tolist(), words.ends[i:i + width].tolist())
                            counts[b" ".join([text[a:b] for a, b in spans])] += n
            if sum(map(len, found.values())) >= COUNTED_AT_ONCE:
                yield _count_batch(found)
                found.clear()
        yield _count_batch(found)

    return run


def _count_batch(found: dict[str, Counter]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([language for language, counts in found.items() for _ in counts], pa.string()),
        pa.array([phrase for counts in found.values() for phrase in counts], pa.binary()),
        pa.array([n for counts in found.values() for n in counts.values()], pa.int64())], ["lang", "phrase", "f"])


def _add_survivors(table: PhraseTable, texts: DataFrame, min_count: int, widths: range) -> None:
    """Marks all phrases of these widths in ``texts`` (lang, text) that may occur ``min_count`` times."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(PhraseTable(table.parts, bytearray(table.bits)) if widths[0] > 1 else None)
    with scratch_dir(spark, "phrase-summaries") as path:
        texts.mapInArrow(_summaries(table.parts, widths, shared), SUMMARIES).write.parquet(path)
        stored = spark.read.schema(SUMMARIES).parquet(path)
        masses = stored.groupBy("part").agg(F.sum("mass").alias("mass"))  # one row per hash partition
        merged = (stored.drop("mass").join(F.broadcast(masses), "part").select("part", "mass", "keys", "counts")
                  .repartition("part").mapInArrow(_survivors(min_count, table.slots), "part int, bits binary"))
        size = table.slots // 8
        for row in merged.toLocalIterator():  # FILTER_BITS in all, whatever the size of the corpus
            at = slice(row["part"] * size, (row["part"] + 1) * size)
            table.bits[at] = (np.frombuffer(table.bits[at], np.uint8) | np.frombuffer(row["bits"], np.uint8)).tobytes()


def frequent_phrases(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """(lang, phrase, f) of all phrases with f >= ``min_count``; the phrase '' counts all words of a language.

    ``texts`` has the columns lang and text.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select("lang", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A phrase starts at each word, and a word with what follows it takes at least two bytes.
    entries = longest * (size // 2 + 1) // min_count
    table = PhraseTable(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-entries // PARTITION_ENTRIES)))
    for widths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if widths and widths[0] <= longest:
            _add_survivors(table, texts, min_count, widths)
    counted = texts.mapInArrow(_exact_counts(longest, spark.sparkContext.broadcast(table)), "lang string, phrase binary, f bigint")
    return (counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))
            .where((F.col("f") >= min_count) | (F.col("phrase") == "")))


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases of two and more words that no longer one explains.

    The score of a cut is floor(1000 * a * n / (l * r)), in exact arithmetic; the lowest cut counts.
    """
    words = F.split("phrase", " ")
    totals = frequent.where("phrase = ''").select("lang", F.col("f").alias("n"))
    phrases = frequent.where("phrase != ''")
    long = phrases.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).where(F.size("words") > 1)

    part = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    count_of = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = (cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
            .join(checked_broadcast(totals), "lang"))
    exact = lambda column: f"cast({column} as decimal(19, 0))"
    score = F.expr(f"({exact('a')} * {exact('n')} * 1000) div ({exact('l')} * {exact('r')})")
    weakest = (cuts.select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
               .groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut")))

    # A phrase inside a longer one is also inside one with a single word more, which is at least as frequent.
    inner = F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1)))
    explained = (long.where(F.size("words") > 2).select("lang", "a", inner.alias("phrase"))
                 .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = weakest.join(explained, ["lang", "phrase"], "left").where("longer is null or longer < a")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    path = work_dir(docs.sparkSession, "frequent-phrases")
    frequent_phrases(texts, min_count, longest).write.parquet(path)
    scored = scored_phrases(docs.sparkSession.read.parquet(path))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
