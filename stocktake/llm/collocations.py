"""Find phrases whose words occur together more often than apart.

A task counts the phrases of its texts in a trie of word numbers whose branches
end in hash tables, and hands over whole branches as sorted runs when the trie
is full.  Runs are merged by the first word of their phrases.

Most phrases of a corpus occur once or twice.  To keep them out of the tries, a
first pass adds up short hashes of all phrases.  It can take a rare phrase for a
frequent one, never the reverse, and the tries count exactly.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import SHARES, Words, mix, share, slices, words
from stocktake.session import cut_lineage

MOST_WORDS = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
MOST_PHRASES = 2000
NO_LANGUAGE = "und"

# Characters that end a piece of text; phrases don't reach across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Bytes as words are compared: A-Z in lower case, and a space for whatever ends a piece.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[list(PIECE_ENDS)] = 32

WORD_BITS = 21  # three word numbers fit into 63 bits
CHUNK = 1 << 17  # phrases that are counted at a time; they bring three new words each at most
MOST_TRIE_WORDS = (1 << WORD_BITS) - 3 * CHUNK
MOST_ENTRIES = 1_000_000
BURST_ENTRIES = 1 << 14
RUN_ROWS = 1 << 16
BRANCH_BITS = 24
# Hashes that a task adds up at a time, and the part of each that tells phrases of one range apart.
HASHES = 1 << 22
KEY_BITS = 24
# The filter of frequent phrases takes 16 MB at most.  Beyond some ten million of them it lets more of the rare
# ones through, which are then counted for nothing; results stay the same.
MOST_SLOTS = 1 << 21


@dataclass
class PhraseTrie:
    """Counts of phrases, each given as one number of ``WORD_BITS`` for each word.

    A branch is a hash table of the phrases with one first word.  When it
    grows large it bursts into a branch for each second word.
    """

    length: int
    branches: dict[int, dict[int, int]] = field(default_factory=dict)
    burst: set[int] = field(default_factory=set)
    entries: int = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        to_first, to_second = WORD_BITS * (self.length - 1), max(0, WORD_BITS * (self.length - 2))
        for phrase, count in zip(phrases.tolist(), counts.tolist(), strict=True):
            first = phrase >> to_first
            place = (first, phrase >> to_second) if first in self.burst else first
            branch = self.branches.setdefault(place, {})
            if phrase in branch:
                branch[phrase] += count
                continue
            branch[phrase] = count
            self.entries += 1
            if len(branch) > BURST_ENTRIES and self.length > 2 and place == first:
                self.burst.add(first)
                for held, number in self.branches.pop(first).items():
                    self.branches.setdefault((first, held >> to_second), {})[held] = number

    def spill(self, most_left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest branches until ``most_left`` entries stay; yields sorted runs of phrases and counts."""
        run: dict[int, int] = {}
        for place in sorted(self.branches, key=lambda place: -len(self.branches[place])):
            if self.entries <= most_left:
                break
            branch = self.branches.pop(place)
            self.entries -= len(branch)
            run |= branch
            if len(run) >= RUN_ROWS:
                yield _sorted(run)
                run = {}
        if run:
            yield _sorted(run)


def _sorted(run: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    phrases, counts = np.fromiter(run.keys(), np.int64, len(run)), np.fromiter(run.values(), np.int64, len(run))
    order = np.argsort(phrases)
    return phrases[order], counts[order]


@dataclass
class TextWords:
    """Words of some texts in lower case, with a hash that tells languages apart."""

    words: Words
    hashes: np.ndarray
    languages: list[str]  # of each text
    joined: np.ndarray  # whether a word and the next one are in the same piece

    def phrase_hashes(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each word on."""
        found = self.hashes
        for _ in range(length - 1):
            found = mix(found[:-1] * np.uint64(0xD6E8FEB86659FD93) + self.hashes[-len(found) + 1:]) if len(found) else found
        return found

    def phrase_starts(self, length: int) -> np.ndarray:
        """Words from which ``length`` words lie in one piece."""
        inside = np.ones(max(0, len(self.hashes) - length + 1), bool)
        for more in range(length - 1):
            inside &= self.joined[more:more + len(inside)]
        return np.flatnonzero(inside)


def batch_words(batch: pa.RecordBatch) -> Iterator[TextWords]:
    """The words of a batch's texts (``lang``, ``text``), slice by slice."""
    languages = batch.column("lang").to_pylist()
    hashes = {name: xxhash.xxh3_64_intdigest(name) for name in set(languages)}
    for at, data, bounds in slices(batch.column("text")):
        found, own = words(PLAIN[data], bounds), languages[at:at + len(bounds) - 1]
        passed = np.concatenate([[0], np.cumsum(np.isin(data, list(PIECE_ENDS)))])
        text_of = found.text_of
        joined = (text_of[1:] == text_of[:-1]) & (passed[found.starts[1:]] == passed[found.ends[:-1]])
        seeds = np.array([hashes[name] for name in own], np.uint64)
        yield TextWords(found, mix(found.hashes() ^ seeds[text_of]), own, joined)


class TaskCounts:
    """One task's trie and the words that its numbers stand for."""

    def __init__(self, length: int) -> None:
        self.trie = PhraseTrie(length)
        self.numbers: dict[int, int] = {}
        self.spelled: list[bytes] = []
        self.languages: list[str] = []

    def add(self, texts: TextWords, starts: np.ndarray) -> None:
        """Count the phrases that start at the words ``starts``."""
        length = self.trie.length
        used = np.zeros(len(texts.hashes), bool)
        for more in range(length):
            used[starts + more] = True
        places = np.flatnonzero(used)
        hashes, first, inverse = np.unique(texts.hashes[places], return_index=True, return_inverse=True)
        numbers = np.zeros(len(used), np.int64)
        numbers[places] = self._numbers(texts, hashes, places[first])[inverse]
        phrases = np.zeros(len(starts), np.int64)
        for more in range(length):
            phrases = phrases << WORD_BITS | numbers[starts + more]
        self.trie.add(*np.unique(phrases, return_counts=True))

    def _numbers(self, texts: TextWords, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        found = [self.numbers.setdefault(key, len(self.numbers)) for key in hashes.tolist()]
        own, known = texts.words, len(self.spelled)
        for place in places[np.array(found, np.int64) >= known].tolist():
            self.spelled.append(own.data[own.starts[place]:own.ends[place]].tobytes())
            self.languages.append(texts.languages[int(np.searchsorted(own.first, place, "right")) - 1])
        return np.array(found, np.int64)

    def runs(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Branches that must go for the trie to stay small, or all of them."""
        full = last or len(self.spelled) > MOST_TRIE_WORDS
        if not full and self.trie.entries <= MOST_ENTRIES:
            return
        spelled = pa.array(self.spelled, pa.binary()).cast(pa.string())
        languages, hashes = pa.array(self.languages, pa.string()), np.fromiter(self.numbers, np.uint64, len(self.numbers))
        length = self.trie.length
        for phrases, counts in self.trie.spill(0 if full else MOST_ENTRIES // 2):
            own = [phrases >> (WORD_BITS * place) & ((1 << WORD_BITS) - 1) for place in reversed(range(length))]
            # Runs meet by first word; a frequent one has its phrases dealt to several tasks by their last word.
            branches = mix(hashes[own[0]] + hashes[own[-1]] % np.uint64(SHARES)) >> np.uint64(64 - BRANCH_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(branches.astype(np.int32)), languages.take(pa.array(own[0])),
                 pc.binary_join_element_wise(*(spelled.take(pa.array(word)) for word in own), " "), pa.array(counts)],
                ["branch", "lang", "phrase", "count"])
        if full:
            self.__init__(length)


class TaskHashes:
    """One task's hashes of phrases, handed over as sorted runs for each range of hashes."""

    def __init__(self, range_bits: int) -> None:
        self.range_bits = range_bits
        self.waiting: list[np.ndarray] = []

    def add(self, texts: TextWords) -> None:
        for length in range(1, MOST_WORDS + 1):
            self.waiting.append(phrase_keys(texts.phrase_hashes(length)[texts.phrase_starts(length)], self.range_bits))

    def runs(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Runs of (range, keys); see ``_packed``."""
        if not last and sum(map(len, self.waiting)) < HASHES:
            return
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.waiting]), return_counts=True)
        self.waiting = []
        ranges = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
        own, firsts = np.unique(ranges, return_index=True)
        inner = (keys & np.uint64((1 << KEY_BITS) - 1)).astype(np.uint32)
        steps = np.diff(inner, prepend=np.uint32(0))
        steps[firsts] = inner[firsts]
        counts = np.minimum(counts, LEAST_COUNT).astype(np.uint8)
        ends = [*firsts[1:].tolist(), len(keys)]
        spans = list(zip(firsts.tolist(), ends, strict=True)) if len(keys) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(own), pa.array([_packed(steps[at:to], counts[at:to]) for at, to in spans], pa.binary())], ["range", "keys"])


def _packed(steps: np.ndarray, counts: np.ndarray) -> bytes:
    """Steps from key to key and the counts, compressed byte by byte of all steps, as the upper ones are mostly zero."""
    packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return packer.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes() + counts.tobytes()) + packer.flush()


def _unpacked(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a run."""
    columns = np.frombuffer(zlib.decompress(run), np.uint8).reshape(5, -1)
    return np.cumsum(columns[:4].T.copy().view(np.uint32)[:, 0], dtype=np.uint32), columns[4]


def phrase_keys(hashes: np.ndarray, range_bits: int) -> np.ndarray:
    """The upper bits of hashes: those of the range and ``KEY_BITS`` more."""
    return hashes >> np.uint64(64 - KEY_BITS - range_bits)


def _frequent_keys(runs: pd.DataFrame) -> pd.DataFrame:
    """The keys of one range that occur often enough."""
    keys, counts = map(np.concatenate, zip(*map(_unpacked, runs["keys"]), strict=True))
    keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.bincount(inverse, counts)
    found = keys[counts >= LEAST_COUNT].astype(np.int64)
    return pd.DataFrame({"key": (int(runs["range"].iloc[0]) << KEY_BITS) + found})


@dataclass
class PhraseFilter:
    """A Bloom filter of the phrases that may be frequent."""

    slots: np.ndarray
    range_bits: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places, marks = filter_places(phrase_keys(hashes, self.range_bits), len(self.slots))
        return self.slots[places] & marks == marks


def filter_places(keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """One slot for each key and three of its 64 bits."""
    hashes = mix(keys)
    marks = np.zeros(len(keys), np.uint64)
    for shift in (58, 52, 46):
        marks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes % np.uint64(slots)).astype(np.int64), marks


def phrase_filter(texts: DataFrame) -> PhraseFilter:
    """Find phrases of ``texts`` (lang, text) that may be frequent by adding up short hashes of all."""
    # Ranges grow with the texts, so that the hashes of one fit a task.
    range_bits = max(8, (8 * texts.rdd.getNumPartitions()).bit_length())

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TaskHashes(range_bits)
        for batch in batches:
            for found in batch_words(batch):
                hashes.add(found)
                yield from hashes.runs()
        yield from hashes.runs(last=True)

    keys = cut_lineage(texts.mapInArrow(collect, "range long, keys binary")
                       .groupBy("range").applyInPandas(_frequent_keys, "key long"))
    slots = 1 << int(np.clip(keys.count() // 4, 1 << 10, MOST_SLOTS) - 1).bit_length()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, marks = filter_places(batch.column("key").to_numpy().view(np.uint64), slots)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(marks.view(np.int64))], ["slot", "marks"])

    marked = keys.mapInArrow(mark, "slot long, marks long").groupBy("slot").agg(F.bit_or("marks").alias("marks")).toArrow()
    found = np.zeros(slots, np.uint64)
    found[marked["slot"].to_numpy()] = marked["marks"].to_numpy().view(np.uint64)
    return PhraseFilter(found, range_bits)


def count_phrases(texts: DataFrame, likely: PhraseFilter) -> DataFrame:
    """How often the phrases that ``likely`` holds occur in ``texts`` (lang, text): lang, phrase, count.

    An empty phrase stands for all words of a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = [TaskCounts(length) for length in range(1, MOST_WORDS + 1)], Counter()
        for batch in batches:
            for found in batch_words(batch):
                for name, number in zip(found.languages, found.words.counts.tolist(), strict=True):
                    totals[name] += number
                for own in counts:
                    starts = found.phrase_starts(own.trie.length)
                    starts = starts[likely.holds(found.phrase_hashes(own.trie.length)[starts])]
                    for at in range(0, len(starts), CHUNK):
                        own.add(found, starts[at:at + CHUNK])
                        yield from own.runs()
        for own in counts:
            yield from own.runs(last=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([0] * len(totals), pa.int32()), pa.array(list(totals), pa.string()), pa.array([""] * len(totals), pa.string()),
             pa.array(list(totals.values()), pa.int64())], ["branch", "lang", "phrase", "count"])

    runs = texts.mapInArrow(count, "branch int, lang string, phrase string, count long")
    return (runs.repartition("branch").groupBy("branch", "lang", "phrase").agg(F.sum("count").alias("count")).select("lang", "phrase", "count"))


def _joined(spelled: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(spelled, start, length), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a) with the counts and the score of the cut that scores lowest: l, r, score."""
    spelled = F.split("phrase", " ")
    cuts = phrases.withColumn("share", share("phrase")).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(spelled) - 1)))
    parts = cuts.select("*", F.inline(F.array(
        F.struct(F.lit(True).alias("left"), _joined(spelled, 1, F.col("cut")).alias("part")),
        F.struct(F.lit(False).alias("left"), _joined(spelled, F.col("cut") + 1, F.size(spelled)).alias("part")))))
    # One word can be part of most phrases, so it is looked up once for each share of them.
    asked = parts.select("lang", "part", "share").distinct().join(
        counts.select("lang", F.col("phrase").alias("part"), "count"), ["lang", "part"])
    whole = "decimal(15,0)"
    # Dealt by phrase once, for both groupings.
    by_cut = (parts.join(asked, ["lang", "part", "share"]).repartition("lang", "phrase").groupBy("lang", "phrase", "a", "cut")
              .agg(F.max(F.when(F.col("left"), F.col("count"))).alias("l"), F.max(F.when(~F.col("left"), F.col("count"))).alias("r"))
              .withColumn("score", F.expr(f"(cast(1000000 as decimal(7,0)) * cast(a as {whole}) * cast(a as {whole}))"
                                          f" div (cast(l as {whole}) * cast(r as {whole}))")))
    return (by_cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))


def _uncovered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``phrases`` without those inside a ``longer`` one that makes up enough of their occurrences."""
    spelled = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(spelled) - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size(spelled) - length + 1), lambda start: _joined(spelled, start, length))))
    around = (longer.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    return (phrases.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < COVERED_PERCENT * F.col("a"), F.lit(True))).drop("around"))


def collocations(docs: DataFrame, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best phrases of each language of ``docs`` (``lang``, ``text``), by ``rank`` from 1.

    Words are what spaces and tabs separate, A-Z in lower case.  Phrases have 2
    or 3 words, don't reach across ``.,;:!?`` or line ends, and occur at least
    10 times (``a``).  Where a phrase is cut in two, its parts occur ``l`` and
    ``r`` times; the ``score`` is a million times a * a / (l * r), rounded
    down, for the cut that gives the least.  Left out are phrases that half of
    the time are part of one longer phrase.  ``n`` counts all words of the
    language.  Ties go to the more frequent phrase, then the first in byte order.

    A null language is ``und``; null and empty texts have no words; repeated
    rows each count.  Counts may reach 15 digits.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = cut_lineage(count_phrases(texts, phrase_filter(texts)).where((F.col("count") >= LEAST_COUNT) | (F.col("phrase") == "")))
    totals = counted.where("phrase = ''").select("lang", F.col("count").alias("n"))
    phrases = counted.withColumnRenamed("count", "a").withColumn("words", F.size(F.split("phrase", " "))).where("words > 1")
    longest = phrases.where(F.col("words") == MOST_WORDS).drop("words")
    shorter = phrases.where(F.col("words") < MOST_WORDS).drop("words")
    scored = _scored(_uncovered(shorter, longest).unionAll(longest), counted)

    best = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", share("phrase")).orderBy(*best)  # a language can hold most phrases
    return (scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases that mark each language of the documents."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
