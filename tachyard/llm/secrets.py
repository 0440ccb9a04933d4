"""Secrets in texts: credentials assigned to a name, access keys, long hex runs.

Rules are regular expressions. From each the trigrams that any match must hold
are derived, as alternatives of which one must be complete. An inverted index
from trigrams to documents then gives the documents worth scanning for the
rule. Rules without such trigrams scan every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.tables import read


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int
    min_chars: int


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")

_GAP = "\0"


def _literals(parsed) -> set[str]:
    """The texts that a parsed pattern can match, with a gap where it is not literal."""
    out = {""}
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "SUBPATTERN":
            more = _literals(value[3])
        elif name == "BRANCH":
            more = set().union(*map(_literals, value[1]))
        elif name == "MAX_REPEAT" and value[0] >= 1:
            more = {x + _GAP for x in _literals(value[2])} if value[1] > 1 else _literals(value[2])
        elif name == "MAX_REPEAT" and value[1] == 1:
            more = {"", *_literals(value[2])}
        else:
            more = {_GAP}
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all of at least one set.

    Empty if the pattern can match without any certain trigram.
    """
    options = {frozenset(run[i:i + 3] for run in text.split(_GAP) for i in range(len(run) - 2))
               for text in _literals(re._parser.parse(pattern))}
    if frozenset() in options:
        return []
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row for each of the ``trigrams`` and document that
    holds it, in any case."""
    low = F.lower("text")
    found = F.array_compact(F.array(*(F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the ``kinds`` of secret whose trigram queries it satisfies."""
    clauses = [(rule.kind, trigrams) for rule in rules for trigrams in trigram_query(rule.pattern)]
    used = sorted(set().union(*(trigrams for _, trigrams in clauses)))
    complete = F.array_compact(F.array(*(
        F.when(F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), "held")) == 0, F.lit(kind))
        for kind, trigrams in clauses)))
    return (trigram_index(docs, used).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
            .select("doc_id", F.array_distinct(complete).alias("kinds")).filter(F.size("kinds") > 0))


def _matches(rule: Rule, order: int) -> Column:
    """The rule's matches in ``text`` as structs of start, order, end and kind.

    The texts between the matches and the matches themselves add up to the
    places, counted in characters.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    part = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else whole
    pieces = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long_enough = F.coalesce(F.length(piece["part"]) >= rule.min_chars, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    spans = F.aggregate(pieces, first, step, lambda state: state["spans"])
    return F.when(F.regexp_like("text", F.lit(rule.pattern)), spans).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of every document, as ``secrets``: structs of start, rank,
    end (exclusive) and kind, by start and then in the order of the rules.

    Matches of one rule do not overlap, and places count characters. Null
    texts are empty; documents without secrets have an empty array; an empty
    table gives no rows; other columns than ``doc_id`` and ``text`` are ignored.
    Rows that repeat a ``doc_id`` or have none are scanned like all others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = [_matches(rule, i) if not trigram_query(rule.pattern)
             else F.when(F.array_contains("kinds", rule.kind), _matches(rule, i)).otherwise(none)
             for i, rule in enumerate(rules)]
    worth = candidates(texts, rules).withColumnRenamed("doc_id", "candidate")
    return (texts.join(worth, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
            .select("doc_id", F.array_sort(F.concat(*found)).alias("secrets")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of secrets by kind and their places."""
    found = find_secrets(read(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
