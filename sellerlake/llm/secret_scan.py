"""Finds secrets in documents, and estimates how hard credential values are to guess.

Three fixed patterns find key assignments, access keys and long hexadecimal runs.  Values
that stand where a credential is expected ("the pin is ...", "DB_PASSWORD=...", "Bearer ...") are
weighed by the cheapest way to guess them: dynamic programming splits the value into common
or natural words, dates, repeats, keyboard walks and brute-force stretches so that the product of the
guesses is least.  Values beyond ``MIN_GUESSES`` are secrets too; prose and placeholders are not.

A null text counts as empty and has no spans.  Spans are in code points, the end exclusive.
Repeated rows are scanned like any others.
"""

from __future__ import annotations

import bisect
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Runs are maximal, so asking for 16 at once finds the same ones as filtering all runs.
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words that announce a credential, also inside identifiers such as DB_PASSWORD or accessToken.
CONTEXT = re.compile(r"""(?ai)(?:pass(?:word|wd|phrase)|secret|token|credential|(?:api|access|private)[_\x20-]?key
                     |(?<![a-z0-9])(?:pass|pwd|login|pin|auth(?:orization)?|bearer))s?(?-i:(?![a-z]))[\w-]*+""", re.X)
#: What may stand between such a word and its value.
LINK = re.compile(r"""(?ai)["')\]]{0,2}(?:\s*+(?:[:=]+>?|(?:is|are|was)\b)\s*+|\s{1,3}|>)(?:(?:bearer|basic|digest|token)\s++)?""")
#: A value in quotes, or one that ends at a blank, at a mark that no word follows, at the next setting or at a tag.
VALUE = re.compile(r"""(?a)(["'])((?:(?!\1)\S){8,}+)\1|["']?((?:[^\s"'<>,;]|[,;"'>](?=\w)(?![\w.-]++["']?[=:])|<(?!/|!|[A-Za-z][\w-]*+[\s/>]))++)""")
#: Names joined as in code, addresses and paths; without digits and odd words they point to a value and are none.
REFERENCE = re.compile(r"[^\W\d]\)?(?:[./:@(\[{$]|->)+[^\W\d]")
KINDS = ("assign", "access", "hex", "guess")

#: log10 of the guesses from which a credential value counts as a secret.
MIN_GUESSES = 10.0
#: Words that password lists start with; the place in the list is the number of guesses.
COMMON = """password qwerty admin letmein welcome login monkey dragon master secret token user test guest root
changeme default example sunshine princess football baseball iloveyou shadow superman trustno love hello
freedom whatever summer winter spring autumn monday friday january december access server database system""".split()
RANK = {word: rank for rank, word in enumerate(COMMON, 2)}
KEYBOARD = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
WALKS = tuple(row + "\n" + row[::-1] for row in KEYBOARD)
DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])"
                  r"|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)\Z")
LONGEST_PART = 16
#: The letters that often follow a, b, c ... in European languages.
FOLLOWING = dict(zip("abcdefghijklmnopqrstuvwxyz", """bcdfghiklmnprstuvwxyz abeilorsuy acehiklorstuy adegilmorsuvy abcdefghiklmnopqrstuvwxyz aefilortu aeghilnorsu aeilmortuy abcdefgklmnoprstvxz
aeou aeilnosu adefgiklmostuvy abeimopsuy acdefghiklnostuvy abcdefghiklmnoprstuvwxy aehiloprstu u abcdefgiklmnoprstuvwy
acehiklmnopqstuwy acehilmorstuwy abcdefgilmnprst aeio aehinors ceipt aceilmnops aei""".split()))
#: A natural word's place in a large dictionary.
DICTIONARY = 20_000


def is_natural(word: str) -> bool:
    """Whether letters follow each other as in a word; one pair in six letters may be rare."""
    low = word.lower()
    rare = sum(a in FOLLOWING and b.isascii() and b not in FOLLOWING[a] for a, b in zip(low, low[1:]))
    return word.isalpha() and rare <= len(word) // 6


def _part_cost(part: str) -> float | None:
    """log10 of the guesses for a word, date, repeat or keyboard walk; None for anything else."""
    low = part.lower().translate(str.maketrans("0134578@$!", "oleastbasi"))
    costs = [math.log10(RANK[word]) + (0.0 if word == part else 0.5)
             for word in (part.lower(), low) if word in RANK]
    if len(part) >= 3 and len(set(part)) == 1:
        costs.append(math.log10(len(part) * 36))
    if len(part) >= 3 and any(part.lower() in walk for walk in WALKS):
        costs.append(math.log10(len(part) * 40))
    if len(part) >= 4 and DATE.match(part):
        costs.append(math.log10(366 * 120))
    if len(part) >= 4 and is_natural(part):
        costs.append(math.log10(DICTIONARY) + (0.0 if part[1:].islower() or part.isupper() else 0.5))
    return min(costs, default=None)


def guess_cost(value: str, enough: float = math.inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    Stops with a lower bound once that reaches ``enough``, so long values take no longer."""
    kinds = ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^a-zA-Z0-9]", 33))
    single = math.log10(max(10, sum(n for pattern, n in kinds if re.search(pattern, value))))
    best, run = [0.0], 0
    for end in range(1, len(value) + 1):
        if value[end - 1] != value[run]:
            run = end - 1
        cost = best[end - 1] + single
        for start in range(max(0, end - LONGEST_PART), end - 2):
            if (part := _part_cost(value[start:end])) is not None:
                cost = min(cost, best[start] + part)
        if end - run > LONGEST_PART:  # a repeated sign is one part, however long
            cost = min(cost, best[run] + math.log10((end - run) * 36))
        best.append(cost)
        # Every longer segmentation passes through one of these places.
        if (least := min(best[run], *best[-LONGEST_PART:])) >= enough:
            return least
    return best[-1]


def is_reference(value: str) -> bool:
    """Whether the value is a name, call, address or path: two thirds of its letters in natural words, no digit."""
    words = re.findall(r"[^\W\d_]+", value)
    return (REFERENCE.search(value) is not None and not re.search("[0-9]", value)
            and 3 * sum(len(word) for word in words if len(word) >= 4 and is_natural(word)) >= 2 * sum(map(len, words)))


def merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The stretches (start, end) that the spans cover together, sorted."""
    stretches: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if stretches and start <= stretches[-1][1]:
            start, last = stretches.pop()
            end = max(end, last)
        stretches.append((start, end))
    return stretches


def find_secrets(text: str | None, min_guesses: float = MIN_GUESSES) -> list[tuple[int, int, int]]:
    """Spans (start, place of the kind in KINDS, end), sorted.  A value in a credential context adds
    a span unless a pattern found all of it; where one found a part, the whole value is secret."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken, done = merged(spans), 0
    for m in CONTEXT.finditer(text):
        if m.start() < done or not (link := LINK.match(text, m.end())) or not (found := VALUE.match(text, link.end())):
            continue
        start, value = found.start(found.lastindex), found[found.lastindex]
        if found.lastindex == 3:
            value = value.rstrip(".!?)")
        end = start + len(value)
        at = bisect.bisect_right(taken, start, key=lambda span: span[1])  # the first span that ends later
        if at < len(taken) and taken[at][0] < end:
            done = end
            if start < taken[at][0] or taken[at][1] < end:
                spans.append((start, 3, end))
        elif len(value) >= 8 and guess_cost(value, min_guesses) >= min_guesses:
            done = end
            if not is_reference(value):
                spans.append((start, 3, end))
    return sorted(spans)


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping spans become one."""
    parts, done = [], 0
    for start, _, end in find_secrets(text):
        if end > done:
            if start >= done:
                parts += [text[done:start], mark]
            done = end
    return "".join([*parts, text[done:]])


def secrets_in(text: Column) -> Column:
    """An array of (kind, start, end) for every secret of a text, sorted by start and kind."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text.as_py())]
                            for text in batch], kind)

    return scan(text)


def redacted(text: Column) -> Column:
    """The text with its secrets replaced; null stays null."""

    @F.arrow_udf("string")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text.as_py() and redact(text.as_py()) for text in batch], pa.string())

    return replace(text)


def run_scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets each pattern found, a digest of their spans, and all spans as text."""
    found = documents(spark, folder).select("doc_id", secrets_in(F.col("text")).alias("s"))

    def number(kind: str) -> Column:
        return F.size(F.filter("s", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select("doc_id", *map(number, KINDS[:3]),
                        F.sha2(listed(F.filter("s", lambda x: x.kind != "guess")), 256).alias("base_sha256"),
                        listed(F.col("s")).alias("spans"))
