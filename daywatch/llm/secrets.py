"""Find credentials in texts, by format and by how hard a value would be to guess.

Three formats are found by pattern: values assigned to a credential name,
access key ids and long hexadecimal strings. Further values that stand in a
credential context count as secrets when guessing them is costly: the value is
split into dictionary words, dates, repeats, keyboard walks and brute-force
characters so that the sum of the parts' costs is smallest. The dictionary is
learnt from the texts themselves, so that ordinary words after "the token is"
are no secrets.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.sources.paths import materialize

# A credential name and its value. Matches are taken first and short values dropped after, so a short value still
# uses up its characters.
ASSIGNED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGNED_LENGTH = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}", re.ASCII)
HEX = re.compile(r"[0-9a-f]{32,}", re.ASCII)

# Wider credential contexts, whose values are judged by guess cost.
CONTEXT = re.compile(
    r"""(?ai:pwd|pass(?:word|wd|phrase|code)?|secret|token|api[_-]?key|credentials?|bearer|authorization|(?:private|access|signing)[_-]?key)"""
    r"""["']?[\x20\t]*(?:[:=]|\x20is\x20)[\x20\t]*["']?([^\s"'<>,;|]{6,})""",
    re.ASCII,
)
# Lower-case pieces of which every text with a match of ASSIGNED or CONTEXT has one.
CUES = ("pass", "pwd", "secret", "token", "api", "credential", "bearer", "authorization", "key")

KINDS = ("assign", "access", "hex", "guess")

# Guesses, as a power of ten, from which a value in a credential context is a secret.
GUESS_COST = 10.0

# Parts that people build passwords from, most used first.
COMMON_WORDS = (
    "password", "admin", "welcome", "qwerty", "letmein", "login", "monkey", "dragon", "master", "secret",
    "hello", "love", "test", "user", "root", "guest", "default", "changeme", "example", "sample",
    "token", "key", "pass", "access", "public", "private", "server", "system", "summer", "winter",
    "spring", "autumn", "sunshine", "princess", "football", "baseball", "shadow", "super", "magic", "freedom",
    "your", "my", "the", "none", "null", "true", "false", "here", "required", "string",
)
# Words learnt from the texts: each in at least so many texts and of so many letters.
LEARNT_FROM = 3
LEARNT_LETTERS = (3, 30)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
_NEIGHBOURS = {pair for row in KEY_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}

# A web address without a login in it.
_ADDRESS = re.compile(r"[a-z][a-z0-9+.-]*://[^@]*$", re.ASCII | re.IGNORECASE)

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


class Dictionary:
    """The rank of each word by use: ``words`` in that order, and others with the ranks that they have."""

    def __init__(self, words: Sequence[str], others: Mapping[str, int] | None = None):
        self.ranks = {**(others or {}), **{word: rank for rank, word in reversed(list(enumerate(words, 1)))}}
        self.longest = max(map(len, self.ranks), default=0)


_COMMON = Dictionary(COMMON_WORDS)


def _brute_force(char: str) -> float:
    """Guesses for one character of its class, as a power of ten."""
    return math.log10(10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 100)


def guess_cost(value: str, words: Dictionary = _COMMON) -> float:
    """Power of ten of the guesses that the cheapest split of ``value`` needs; 0 for an empty value.

    A word of the dictionary costs its rank, once more the choice of capitals. Time grows with the length of the value, not with
    its square, for words and repeated blocks of bounded length.
    """
    ranks, longest = words.ranks, words.longest
    lower = value.lower() if len(value.lower()) == len(value) else value
    best = [0.0] + [math.inf] * len(value)
    run_until = 0
    for i, char in enumerate(value):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + _brute_force(char))
        for size in range(2, min(longest, len(value) - i) + 1):
            if rank := ranks.get(lower[i : i + size]):
                capitals = 0 if value[i : i + size].islower() else math.log10(2 if value[i].isupper() else size + 1)
                best[i + size] = min(best[i + size], here + math.log10(rank + 1) + capitals)
        if date := _DATE.match(value, i):
            for end in {date.end(), i + 4 if value[i : i + 4].isdigit() else date.end()}:
                best[end] = min(best[end], here + math.log10(200 if end - i <= 4 else 200 * 365))
        walk = i + 1
        while walk < len(value) and lower[walk - 1 : walk + 1] in _NEIGHBOURS and walk - i < 12:
            walk += 1
        if walk - i >= 3:
            best[walk] = min(best[walk], here + math.log10(40 * (walk - i)))
        if i >= run_until and (repeat := _REPEAT.match(value, i)) and repeat.end() - i >= 3:
            block = sum(map(_brute_force, repeat[1]))
            count = (repeat.end() - i) // len(repeat[1])
            best[repeat.end()] = min(best[repeat.end()], here + block + math.log10(count))
            run_until = repeat.end()
    return best[-1]


def find_spans(text: str, words: Dictionary = _COMMON, min_cost: float = GUESS_COST) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret of one text, in code points, by start and then kind.

    The pattern kinds cover the whole match, credential name included. A
    ``guess`` span covers the value alone and is left out where a pattern
    span already covers it.
    """
    spans = [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(cue in lower for cue in CUES):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= ASSIGNED_LENGTH]
        starts, reach = [], [0]
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            starts.append(start)
            reach.append(max(reach[-1], end))
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            if _ADDRESS.match(m[1]):
                continue
            if end > reach[bisect_right(starts, start)] and guess_cost(m[1], words) >= min_cost:
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def secret_spans(text: Column, known: Dictionary = _COMMON, min_cost: float = GUESS_COST) -> Column:
    """Secrets of a text column as an array of ``(kind, start, end)``; none for a null or empty text."""

    @F.arrow_udf(SPANS_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for value in batch:
                text = value.as_py() or ""
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text, known, min_cost)])
            yield pa.array(found, type=pa.list_(_SPAN))

    return spans(text)


def _pieces(value: str) -> set[str]:
    """All parts of a value that may be words."""
    shortest, longest = LEARNT_LETTERS
    found = set()
    for run in re.findall(r"[^\W\d_]+", value.lower()):
        for start in range(len(run) - shortest + 1):
            found.update(run[start:end] for end in range(start + shortest, min(start + longest, len(run)) + 1))
    return found


def words_in_values(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """The words that stand inside values in credential contexts, with their rank among all words of the texts by use.

    A word's use is the number of texts that have it outside such values. Only
    the words that some value needs come to the driver, whatever their rank.
    """
    shortest, longest = LEARNT_LETTERS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            needed: set[str] = set()
            for value in batch.column(0):
                lower = (value.as_py() or "").lower()
                if any(cue in lower for cue in CUES):
                    for m in CONTEXT.finditer(lower):
                        needed |= _pieces(m[1])
                    lower = CONTEXT.sub(" ", lower)
                words = {word.strip(".,;:!?()\"'") for word in set(lower.split())}
                found.update(word for word in words if shortest <= len(word) <= longest and word.isalpha())
            # A piece that is no word of this batch may be one of another.
            found.update(dict.fromkeys(needed - found.keys(), 0))
            columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64()), pa.array([w in needed for w in found])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "needed"])

    words = docs.select(text).mapInArrow(count, "word string, n bigint, needed boolean")
    words = words.groupBy("word").agg(F.sum("n").alias("n"), F.max("needed").alias("needed")).where(F.col("n") >= LEARNT_FROM)
    words = materialize(words, "word-use")
    # One row for each number of uses: far fewer than words, as most words are rare.
    more = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = words.groupBy("n").agg(F.count("*").alias("words")).select("n", (F.coalesce(F.sum("words").over(more), F.lit(0)) + 1).alias("rank"))
    return {r.word: r["rank"] for r in words.where("needed").join(ranks, "n").select("word", "rank").collect()}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``spans`` of secrets (an own column of that name is replaced).

    The texts are read twice: first to learn which words are in common use.
    """
    return docs.withColumn("spans", secret_spans(F.col(text), Dictionary(COMMON_WORDS, words_in_values(docs, text))))
