"""Phrase collocations, counted with HAT-tries.

Texts are cut at punctuation into pieces.  Every task enters the phrases of its pieces into a trie: a
shallow trie over words whose leaves are hash containers.  Where a container grows too large, words with many
entries burst out of it into nodes of their own.  When the tries hold too many entries, the largest subtrees are
spilled whole as runs sorted by phrase.  Spark brings equal phrases of all runs together and adds them up; partitions
go by the whole phrase, so a common first word burdens none.

Counting takes two passes.  A phrase can't be frequent unless all shorter phrases in it are, so the first pass adds up
hashes of words, pairs and triples, as plain numbers, and the second enters only phrases whose words, pairs and triples
may be frequent into the tries.  Pairs alone would not do: the more texts there are, the more pairs are frequent, and
nearly all phrases made of them are rare.  The second pass knows the frequent ones from a bitmap of fixed size; where two
share a hash or a bit, rare phrases are counted in vain, but no count changes.

A null text has no words; a null language is ``und``.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, saved

LONGEST, MIN_COUNT, LISTED = 5, 100, 2000
UNKNOWN = "und"
#: New entries after which a container bursts, and entries of all tries of a task before they spill.
BURST, ENTRIES = 100_000, 350_000
#: Bits of the bitmap of frequent words, pairs and triples (16 MB), and hashes that a task adds up at once (32 MB).
BITS, HASHES = 1 << 27, 1 << 22
#: Odd factors that spread the hashes of a triple's first, second and third word over 64 bits.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: A-Z become lower case, tabs blanks, and all signs that end a piece become line ends.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def words_of(text: bytes | None) -> list[bytes]:
    """The words between blanks, with a line end wherever a piece ends."""
    return list(filter(None, (text or b"").translate(FOLDED).replace(b"\n", b" \n ").split(b" ")))


class Hashes(dict):
    """The hash of every word of a language, computed once; line ends have 0."""

    def __init__(self, lang: str):
        super().__init__({b"\n": 0})
        self.seed = zlib.crc32(lang.encode())

    def __missing__(self, word: bytes) -> int:
        self[word] = found = zlib.crc32(word, self.seed) | 1 << 32
        return found

    def of(self, words: list[bytes]) -> list[np.ndarray]:
        """Hashes of all words, of all pairs and of all triples of neighbours; 0 where a piece ends."""
        if len(self) > ENTRIES:
            self.clear()
            self[b"\n"] = 0
        plain = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        runs = [plain * FACTORS[0]]
        for length, factor in enumerate(FACTORS[1:], 1):
            before, last = runs[-1][:-1], plain[length:]
            runs.append(np.where((before != 0) & (last != 0), before + last * factor, np.uint64(0)))
        return runs


class PhraseTrie:
    """Counts phrases.  New phrases enter a node's shared hash container; when that has grown by ``burst`` entries,
    words with many entries burst out of it into nodes of their own, and rare ones stay together."""

    def __init__(self, burst: int = BURST):
        self.shared: Counter = Counter()
        self.own: dict[bytes, PhraseTrie] = {}
        self.burst = self.limit = burst

    def add(self, phrases: Iterable[bytes]) -> None:
        self.shared.update(phrases)
        if len(self.shared) > self.limit:
            self.burst_out()

    def burst_out(self) -> None:
        firsts = [phrase.partition(b" ")[0] for phrase in self.shared]
        for word, n in Counter(firsts).items():
            if n * 32 > self.burst and word and word not in self.own:
                self.own[word] = PhraseTrie(self.burst)
        kept = Counter()
        for word, (phrase, times) in zip(firsts, self.shared.items()):
            if (node := self.own.get(word)) is None:
                kept[phrase] = times
            else:
                node.shared[phrase[len(word) + 1:]] += times
        self.shared, self.limit = kept, len(kept) + self.burst
        for node in self.own.values():
            if len(node.shared) > node.limit:
                node.burst_out()

    def entries(self) -> int:
        return len(self.shared) + sum(node.entries() for node in self.own.values())

    def counts(self) -> dict[bytes, int]:
        """All phrases below this node."""
        found = self.shared.copy()
        for word, node in self.own.items():
            for rest, times in node.counts().items():
                found[word + b" " + rest if rest else word] += times
        return found

    def take_largest(self, least: int) -> dict[bytes, int]:
        """Remove whole subtrees, the largest first, until they hold ``least`` entries; the container of rare words goes last."""
        taken = PhraseTrie()
        for size, word in sorted(((node.entries(), word) for word, node in self.own.items()), reverse=True):
            if least <= 0:
                break
            taken.own[word] = self.own.pop(word)
            least -= size
        if least > 0:
            taken.shared, self.shared, self.limit = self.shared, Counter(), self.burst
        return taken.counts()


def sorted_run(counts: dict[bytes, int], lang: str) -> pa.RecordBatch:
    """Phrases and their counts, sorted by phrase."""
    phrases = sorted(counts)
    return pa.record_batch({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                            "n": pa.array(map(counts.__getitem__, phrases), pa.int64())})


def texts_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], list[np.ndarray]]]:
    """Language, words, and hashes of words, pairs and triples of every text."""
    known: dict[str, Hashes] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            if lang not in known:
                known[lang] = Hashes(lang)
            words = words_of(text.as_py())
            yield lang, words, known[lang].of(words)


def count_hashes(batches: Iterator[pa.RecordBatch], most: int = HASHES) -> Iterator[pa.RecordBatch]:
    """How often the hashes of words, pairs and triples occur, added up for about ``most`` at once."""
    def added_up() -> pa.RecordBatch:
        hashes, times = np.unique(np.concatenate(found), return_counts=True)
        return pa.record_batch({"hash": hashes[1:].view(np.int64), "n": times[1:]})

    # Each sum begins with a 0, which stands for the ends of pieces and comes first when sorted.
    found, size = [np.zeros(1, np.uint64)], 0
    for _, _, runs in texts_in(batches):
        found += runs
        if (size := size + sum(map(len, runs))) > most:
            yield added_up()
            found, size = [np.zeros(1, np.uint64)], 0
    yield added_up()


def count_batches(batches: Iterator[pa.RecordBatch], longest: int, bits: np.ndarray,
                  burst: int = BURST, most: int = ENTRIES) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the phrases in batches of texts whose words, pairs and triples may all be frequent, with at most
    about ``most`` trie entries at once."""
    # Words and pairs are few and come again and again; in tries of their own they stay while the many longer phrases spill.
    tries: dict[tuple[str, bool], PhraseTrie] = {}

    def spill() -> Iterator[pa.RecordBatch]:
        sizes = {key: trie.entries() for key, trie in tries.items()}
        while sum(sizes.values()) > most:
            key = max(sizes, key=sizes.__getitem__)
            yield sorted_run(tries[key].take_largest(sizes[key] // 2 + 1), key[0])
            sizes[key] = tries[key].entries()

    def frequent(hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(32)) % np.uint64(8 * len(bits))
        return (hashes != 0) & (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    entered = 0
    for lang, words, runs in texts_in(batches):
        short, long = (tries.setdefault((lang, more), PhraseTrie(burst)) for more in (False, True))
        short.shared[b""] += int(np.count_nonzero(runs[0]))
        short.add(compress(words, frequent(runs[0]).tolist()))
        for length in range(2, longest + 1):
            if length <= len(runs):
                starts = known = frequent(runs[length - 1])
            else:
                starts = starts[:-1] & known[length - len(runs):]
            if not starts.any():
                break
            (short if length == 2 else long).add([b" ".join(words[at:at + length]) for at in np.flatnonzero(starts).tolist()])
        if (entered := entered + len(words)) > most // 8:
            entered = 0
            yield from spill()
    for (lang, _), trie in tries.items():
        yield sorted_run(trie.counts(), lang)


def _frequent_bits(texts: DataFrame, min_count: int) -> np.ndarray:
    """The bitmap of words, pairs and triples that may occur ``min_count`` times or more."""
    frequent = (texts.mapInArrow(count_hashes, "hash long, n long").repartition("hash")
                .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    bit = F.shiftrightunsigned("hash", 32) % BITS
    maps = (frequent.groupBy(F.bitmap_bucket_number(bit + 1).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")))
    whole = np.zeros((BITS >> 15, 4096), np.uint8)  # Spark's bitmaps hold 2 ** 15 bits each, numbered from 1
    for r in maps.collect():
        whole[r.bucket - 1] = np.frombuffer(r.bits, np.uint8)
    return whole.reshape(-1)


def phrase_runs(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase, n of all phrases that may occur ``min_count`` times or more, summed up within every task.

    Nearly every task meets nearly every frequent phrase, and more texts make more phrases frequent.  With a task for every
    split the runs would grow with the square of the texts, so each core takes its share of the splits in one task."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    context = texts.sparkSession.sparkContext
    bits, burst, most = context.broadcast(_frequent_bits(texts, min_count)), BURST, ENTRIES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_batches(batches, longest, bits.value, burst, most)

    return texts.coalesce(context.defaultParallelism).mapInArrow(count, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase, words, n of all phrases of up to ``longest`` words that occur ``min_count`` times or more in a
    language; the phrase of no words has the number of all words."""
    # Runs are summed up already, so they are dealt first: aggregating before the shuffle would only hold memory beside the tries.
    counted = (phrase_runs(docs, longest, min_count).repartition("lang", "phrase")
               .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    words = F.when(F.col("phrase") == "", F.lit(0)).otherwise(F.size(F.split("phrase", " ")))
    return saved(counted.select("lang", "phrase", words.alias("words"), "n"))


def _joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, listed: int = LISTED) -> DataFrame:
    """Each language's ``listed`` phrases whose parts stand together most beyond chance.

    A phrase is cut in two where that explains it best; its score is how often it occurs against the number
    expected if both parts were independent, in thousandths.  Phrases that occur only inside a longer frequent one are left out.
    Returns lang, rank, phrase, a (times it occurs), l and r (the parts' counts), n (words of the language) and score."""
    counted = frequent_phrases(docs, longest, min_count)
    known = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    size = F.col("words")
    inner = (phrases.where("words > 2").select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
             .select("lang", "a", "w", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
             .groupBy("lang", _joined(F.col("w"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("within")))
    own = phrases.join(inner, ["lang", "phrase"], "left").where("within is null or within < a").drop("within")

    cuts = own.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left, right = (known.select("lang", F.col("part").alias(part), F.col("times").alias(name)) for part, name in (("head", "l"), ("tail", "r")))
    whole = known.where("part = ''").select("lang", F.col("times").alias("n"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", 1000 * exact["a"] * exact["n"], exact["l"] * exact["r"])
    scored = (cuts.select("lang", "phrase", "a", "k", _joined(F.col("w"), 1, F.col("k")).alias("head"),
                          _joined(F.col("w"), F.col("k") + 1, size).alias("tail"))
              .join(left, ["lang", "head"]).join(right, ["lang", "tail"]).join(whole, "lang")
              .select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min("cut").alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")))


def run_mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language among all documents."""
    return collocations(documents(spark, folder))
