"""Find secrets in texts: a trigram index picks the candidates of each rule, and its regular expression verifies them."""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.shared_tables import free_name


class Rule(NamedTuple):
    """A kind of secret. If `group` is given, matches with fewer than `least` characters in it are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
#: Strings that one part of a pattern may expand to.
MOST_STRINGS = 8
SPANS = "array<struct<start: int, place: int, kind: string, end: int>>"
#: Documents whose postings share a row of the index, on average.
SEGMENT = 4096


def _strings(parts) -> list[str] | None:
    """Every string that a part of a regular expression matches, lower-cased; None if there are too many."""
    found = [""]
    for kind, value in parts:
        if kind is op.LITERAL:
            options = [chr(value).lower()]
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            options = sorted({chr(c).lower() for _, c in value})
        elif kind is op.SUBPATTERN:
            options = _strings(value[3])
        elif kind is op.BRANCH:
            branches = [_strings(branch) for branch in value[1]]
            options = None if None in branches else [x for branch in branches for x in branch]
        elif kind is op.MAX_REPEAT and value[1] in (1, value[0]) and (once := _strings(value[2])):
            options = ([""] if not value[0] else []) + ["".join(x) for x in product(once, repeat=min(int(value[1]), 8))]
            options = options if value[1] <= 8 else None
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = [a + b for a in found for b in options]
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a match must contain: of each list at least one set, of that set all trigrams. Empty: nothing is known."""
    query = []
    run: list = []
    for part in [*_parser.parse(pattern), None]:
        if part is not None and _strings([*run, part]) is not None:
            run.append(part)
            continue
        strings = _strings(run) or [""]
        if min(map(len, strings)) >= 3:
            query.append([{x[i : i + 3] for i in range(len(x) - 2)} for x in strings])
        run = [part] if part is not None and _strings([part]) is not None else []
    return query


def _candidates(docs: DataFrame, rules: dict[str, list[list[set[str]]]]) -> DataFrame:
    """`doc_id` and the `kinds` of rules whose trigrams its text contains, from an inverted index of those trigrams."""
    trigrams = sorted({x for query in rules.values() for clause in query for option in clause for x in option})
    n_segments = -(-docs.count() // SEGMENT) or 1
    text = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(x)), F.lit(x)) for x in trigrams)))
    postings = text.select("doc_id", F.explode(present).alias("trigram")).groupBy(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_segments)).alias("segment"), "trigram"
    )
    index = (
        postings.agg(F.collect_set("doc_id").alias("docs"))
        .groupBy("segment")
        .agg(F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias("postings"))
    )

    def having(option: set[str]) -> Column:
        lists = [F.coalesce(F.try_element_at("postings", F.lit(x)), F.array().cast("array<long>")) for x in sorted(option)]
        return reduce(F.array_intersect, lists)

    hits = [
        F.struct(F.lit(kind).alias("kind"), reduce(F.array_intersect, [reduce(F.array_union, map(having, clause)) for clause in query]).alias("docs"))
        for kind, query in rules.items()
    ]
    found = index.select(F.explode(F.array(*hits)).alias("hit")).select("hit.kind", F.explode("hit.docs").alias("doc_id"))
    return found.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _matches(rule: Rule, place: int) -> Column:
    """The spans of a rule's matches in `text`, in code points: text between matches and matches take turns."""
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("before"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.length(part["found"])
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(part["value"]) >= rule.least, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    return F.aggregate(F.filter(parts, lambda part: part["found"].isNotNull()), start, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add `secrets`: the spans (start, place, kind, end) of all rules' matches, by start and then by place of the rule.

    Spans count code points and exclude their end. The matches of one rule are the leftmost ones that don't overlap;
    those of different rules may. Rules from whose pattern no trigrams follow scan every text, the others only the
    texts in which the index finds their trigrams and those without an id. A null text has no secrets. Rows with equal ids are searched one by
    one. A column `secrets` is replaced.
    """
    docs = docs.drop("secrets")
    kinds = free_name(docs, "kinds")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        candidates = _candidates(docs.select("doc_id", "text"), indexed).withColumnRenamed("kinds", kinds)
        docs = docs.join(candidates, "doc_id", "left")
    found = []
    for place, rule in enumerate(rules):
        if rule.kind in indexed:
            candidate = F.col("doc_id").isNull() & F.col("text").isNotNull() | F.array_contains(kinds, rule.kind)
        else:
            candidate = F.col("text").rlike(rule.pattern)
        found.append(F.when(candidate, _matches(rule, place)).otherwise(F.array().cast(SPANS)))
    return docs.withColumn("secrets", F.array_sort(F.concat(*found))).drop(kinds)
