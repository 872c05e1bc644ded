"""Finding leaked credentials in documents through a trigram index.

Every rule is a regular expression.  From it follow sets of three-character
pieces (trigrams) of which any matching text must hold at least one set in
full.  An inverted index lists the documents of each such trigram; only
documents on all lists of a set are then searched with the rule itself.  A rule
that demands no trigram searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern, and how long which of its groups must be."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of credentials with a fixed beginning.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_MOST_STRINGS = 64


def trigram_sets(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match of ``pattern`` holds all of at least one of them.

    An empty list means that the pattern demands no trigram.
    """
    choices: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        """The text holds one of ``strings``: note what that demands."""
        choices.append({frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings})

    def strings_of(items) -> set[str] | None:
        """All strings that a part can match, or None if they are not few."""
        found = {""}
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                more = {chr(value)}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                more = {chr(v) for _, v in value}
            elif name == "SUBPATTERN":
                more = strings_of(value[3])
            elif name == "BRANCH":
                parts = [strings_of(p) for p in value[1]]
                more = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                more = strings_of(value[2])
                more = more and more | {""}
            else:
                more = None
            if more is None or len(found) * len(more) > _MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    run = {""}
    for item in re._parser.parse(pattern):
        more = strings_of([item])
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
        else:
            close(run)
            run = {""}
    close(run)
    # Any of the demands may serve; the one whose weakest alternative asks for most is the sharpest.
    best = max(choices, key=lambda sets: min(map(len, sets)))
    return sorted((s for s in best if s and not any(o < s for o in best)), key=sorted) if all(best) else []


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and the kinds whose rule may match, by the trigram index over ``docs``."""
    wanted = [(r.kind, i, len(s), t) for r in rules for i, s in enumerate(trigram_sets(r.pattern)) for t in sorted(s)]
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in sorted({w[3] for w in wanted})]))
    postings = docs.select(F.explode(held).alias("trigram"), "doc_id")
    asked = docs.sparkSession.createDataFrame(wanted, "kind string, choice int, demanded int, trigram string")
    # Intersecting the lists of a set: the documents that are on as many of them as it has trigrams.
    together = (postings.join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "choice", "demanded")
                .agg(F.size(F.collect_set("trigram")).alias("held")).where("held = demanded"))
    return together.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


_SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Matches of a rule, leftmost first and without overlap, with code-point offsets."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    # The text is gap, match, gap, ..., match, gap; the last gap is not followed by a match.
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), measured.alias("measured"))
    none = F.array().cast(_SPANS)

    def walk(done: Column, step: Column) -> Column:
        start = done["at"] + F.char_length(step["gap"])
        end = start + F.coalesce(F.char_length(step["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.char_length(step["measured"]) >= max(rule.least, 1)
        return F.struct(end.alias("at"), F.when(counts, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(steps, start, walk, lambda done: done["found"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """All secrets of every document: doc_id and spans, ordered by start and then by rule.

    A span is a struct of start, end (code points, end exclusive) and kind.
    Each rule matches from left to right without overlap; spans of different
    rules may overlap.  Missing and empty texts have no spans.  Rows that
    repeat a doc_id are searched each; further columns are ignored.
    """
    indexed = tuple(r for r in rules if trigram_sets(r.pattern))
    # Stored, so that its true size decides whether it is broadcast or both sides are shuffled.
    hits = stored(candidates(docs, indexed), "secret-candidates")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).alias("d").join(
        hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")), "left")
    found = []
    for place, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, place)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans).otherwise(F.array().cast(_SPANS)) if rule in indexed else spans)
    ordered = F.array_sort(F.concat(*found))
    return rows.select("d.doc_id", F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))
