"""Find credentials in texts, in Spark SQL expressions only.

Keys and passwords with a known form are found by patterns. Others look random:
two models of neighbouring characters, one of random strings and one of ordinary
identifiers, say which of them a string resembles more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
RANDOM = "random"

VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGN = rf"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({VALUE})"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6

# Strings that the models judge: long runs with a letter in them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
# Ordinary words, identifiers and paths: runs of letters, dashes, underscores and slashes.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z/_-]{4,}(?![A-Za-z0-9+/_=-])"

# Printable ASCII characters, from "!" to "~".
FIRST, SYMBOLS = 33, 94
# Transitions' worth of trust in the second character's own frequency.
PRIOR = 50


def spans(text: Column, pattern: str, kind: str, holds=None) -> Column:
    """All matches of a pattern as an array of (start, end, kind, match), leftmost first and without overlap.

    ``holds`` may drop matches. Positions count characters; they come from the
    lengths of the matches and of the pieces between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,match:string>>").alias("out"))

    def step(total: Column, x: Column) -> Column:
        start = total["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(total["out"], F.array(span)).alias("out"))

    # The last piece has no match behind it.
    located = F.aggregate(F.slice(steps, 1, F.size(found)), begin, step, lambda total: total["out"])
    kept = F.filter(located, lambda s: holds(s["match"])) if holds else located
    return F.when(F.size(found) > 0, kept).otherwise(begin["out"])


def pattern_spans(text: Column) -> Column:
    """Matches of the three known forms, one kind after the other.

    A short value after ``password=`` is no secret; the search goes on behind it.
    """
    return F.concat(
        spans(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= MIN_VALUE),
        spans(text, ACCESS, "access"),
        spans(text, HEX, "hex"),
    )


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Strings to train on: ``value`` and ``secret``, true for what the known forms found, false for ordinary words.

    Only what occurs more than once is ordinary, and each such string counts once.
    A key of letters alone looks like an identifier, but hardly ever occurs again.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def value(span: Column) -> Column:
        return F.when(span["kind"] == "assign", F.regexp_extract(span["match"], ASSIGN, 2)).otherwise(span["match"])

    secret = F.transform(pattern_spans(body), lambda s: F.struct(value(s).alias("value"), F.lit(True).alias("secret")))
    words = docs.select(F.explode(F.regexp_extract_all(body, F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    ordinary = words.groupBy("value").count().filter("count > 1").select("value", F.lit(False).alias("secret"))
    return docs.select(F.inline(secret)).union(ordinary)


def character_ratios(samples: DataFrame) -> list[float]:
    """Train both models; for each pair of characters, the log-ratio of its two transition probabilities.

    ``samples`` has ``value`` and ``secret``. The list has an entry for every pair
    of the 94 printable characters, row by row of the first one. Without samples
    all ratios are 0.
    """
    characters = F.transform(F.split("value", ""), lambda c: F.ascii(c) - FIRST)
    pairs = F.arrays_zip(characters.alias("a"), F.slice(characters, 2, F.length("value")).alias("b"))
    counts = (
        samples.select("secret", F.inline(pairs))
        .filter(F.col("a").between(0, SYMBOLS - 1) & F.col("b").between(0, SYMBOLS - 1))
        .groupBy("secret", "a", "b")
        .count()
    )
    # At most 2 * 94 * 94 rows, whatever the samples.
    seen = {(s, a, b): n for s, a, b, n in counts.collect()}
    return [random - ordinary for random, ordinary in zip(*(_log_transitions(seen, secret) for secret in (True, False)))]


def _log_transitions(seen: dict[tuple[bool, int, int], int], secret: bool) -> list[float]:
    """Log-probability of each character after each other; rare transitions lean on how common the second one is."""
    symbols = range(SYMBOLS)
    after = [sum(seen.get((secret, a, b), 0) for a in symbols) + 1 for b in symbols]
    common = [n / sum(after) for n in after]
    out = []
    for a in symbols:
        row = [seen.get((secret, a, b), 0) for b in symbols]
        out += [math.log((n + PRIOR * p) / (sum(row) + PRIOR)) for n, p in zip(row, common)]
    return out


def randomness(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string: above 0 if it resembles random strings more than identifiers."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(total: Column, char: Column) -> Column:
        code = F.ascii(char) - FIRST
        gain = F.when(total["last"] < 0, 0.0).otherwise(F.get(table, total["last"] * SYMBOLS + code))
        return F.struct(code.alias("last"), (total["sum"] + gain).alias("sum"))

    return F.aggregate(F.split(value, ""), start, step, lambda total: total["sum"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_ratio: float = 10.0) -> DataFrame:
    """Find credentials in every text; returns the id and ``spans`` (start, end, kind), by start.

    Positions count characters, and ends are exclusive. Besides the kinds in
    ``KINDS`` there is ``random``: a long string with letters whose
    log-likelihood ratio is at least ``min_ratio`` and that no known form covers.
    The models are trained on the strings of all ``docs``.

    Missing texts are empty and have no spans. Repeated rows count in the
    training and get the same spans. An empty table gives an empty result, and
    other columns are not read.
    """
    ratios = character_ratios(labelled_samples(docs, text))
    body = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    found = body.select(
        "doc_id",
        pattern_spans(F.col("body")).alias("known"),
        spans(F.col("body"), CANDIDATE, RANDOM).alias("candidates"),
    )
    random = F.filter(
        "candidates",
        lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
        & (randomness(c["match"], ratios) >= min_ratio),
    )
    order = F.array(*(F.lit(k) for k in (*KINDS, RANDOM)))
    keyed = F.transform(
        F.concat("known", random),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    listed = F.transform(F.sort_array(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return found.select(F.col("doc_id").alias(doc_id), listed.cast("array<struct<start:int,end:int,kind:string>>").alias("spans"))


def redacted(text: Column, found: Column) -> Column:
    """The text with a mark like ``[hex]`` in place of each span; where spans overlap, the first one counts."""
    body = F.coalesce(text, F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(total: Column, s: Column) -> Column:
        before = F.substring(body, total["at"] + 1, s["start"] - total["at"])
        after = F.struct(s["end"].alias("at"), F.concat(total["out"], before, F.lit("["), s["kind"], F.lit("]")).alias("out"))
        return F.when(s["start"] >= total["at"], after).otherwise(total)

    return F.aggregate(found, start, step, lambda total: F.concat(total["out"], F.substring(body, total["at"] + 1, F.length(body))))
