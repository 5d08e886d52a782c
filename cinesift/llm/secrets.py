"""Find secrets in whole texts: passwords, access keys and tokens, with their places.

Each rule is a regular expression. From its literal parts follow the trigrams that every match must contain,
as a Boolean query: all of some alternative, for each part. An inverted index lists the documents of every
such trigram, in lower case. Intersecting these lists leaves the few documents that a rule has to read;
only there the expression itself is run. A rule without mandatory trigrams reads all documents.

Places count code points, the end exclusive. The matches of a rule do not overlap; the leftmost is taken
first. Matches that are too short to be a secret are passed over. Null texts count as empty and have no secrets.
Repeated rows each get their spans. Everything runs on built-in functions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Trigrams = frozenset[str]


class Rule(NamedTuple):
    """Matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 1

    @property
    def expression(self) -> str:
        return f"(?i){self.pattern}" if self.any_case else self.pattern


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", any_case=True, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published token formats of common services.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"(xoxa|xoxb|xoxp|xoxr|xoxs)-[A-Za-z0-9-]{10,}"),
    Rule("map_service", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"(sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
_MOST_STRINGS = 64  # alternatives spelled out before a part counts as open


def trigram_query(pattern: str) -> list[list[Trigrams]]:
    """What every match contains: for each entry, all trigrams of one of its sets. Empty if nothing is certain."""
    exact, parts = _read(parser.parse(pattern))
    queries = []
    for strings in [*parts, exact or {""}]:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            queries.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
    return queries


def _read(tree) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that a parsed expression matches, if few, and sets of strings one of which lies in every match."""
    run, parts, whole = {""}, [], True
    for kind, value in tree:
        exact, inner = _read_part(kind, value)
        parts += inner
        if exact is not None and len(run) * len(exact) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, exact)}
        else:
            parts.append(run)
            run, whole = exact or {""}, False
    return (run, parts) if whole else (None, [*parts, run])


def _read_part(kind, value) -> tuple[set[str] | None, list[set[str]]]:
    if kind is op.LITERAL:
        return {chr(value).lower()}, []
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(c).lower() for _, c in value}, []
    if kind is op.AT:
        return {""}, []
    if kind is op.SUBPATTERN:
        return _read(value[-1])
    if kind is op.BRANCH:
        read = [_read(t)[0] for t in value[1]]
        return (None, []) if None in read else (set().union(*read), [])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, tree = value
        exact, inner = _read(tree)
        if exact is not None and (least, most) == (0, 1):
            return exact | {""}, []
        return None, [*inner, exact or {""}] if least else []
    return None, []


def index_trigrams(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: `trigram`, and `id` and `text_hash` of each document that has it.

    It lists the trigrams that the rules ask for. Save it to search the same documents again.
    """
    wanted = sorted({t for r in rules for query in trigram_query(r.pattern) for s in query for t in s})
    low = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.lower(text_col).alias("low"))
    found = [F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in wanted] or [F.lit(None).cast("string")]
    return low.select("id", "text_hash", F.explode(F.array_compact(F.array(*found))).alias("trigram"))


def find_candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Intersect the index's lists: `id`, `text_hash` and `kinds`, the rules that may match there."""
    has = lambda t: F.array_contains("trigrams", F.lit(t))
    all_of = lambda items: reduce(Column.__and__, items)
    kinds = []
    for rule in rules:
        if query := trigram_query(rule.pattern):
            holds = all_of([reduce(Column.__or__, [all_of([has(t) for t in sorted(s)]) for s in sets]) for sets in query])
            kinds.append(F.when(holds, F.lit(rule.kind)))
    documents = index.groupBy("id", "text_hash").agg(F.collect_set("trigram").alias("trigrams"))
    named = documents.select("id", "text_hash", F.array_compact(F.array(*kinds or [F.lit(None).cast("string")])).alias("kinds"))
    return named.where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Places of a rule's matches: what lies between them, and their own lengths, add up to where they are."""
    pattern = F.lit(rule.expression)
    pairs = F.arrays_zip(F.split(text, rule.expression, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long_enough = F.length(F.regexp_extract(pair["hit"], rule.expression, rule.group)) >= rule.least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    # The text after the last match is a gap without a match: its length is null and adds no span.
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.expression), found).otherwise(none)


def find_secrets(
    docs: DataFrame,
    keep: dict[str, Column] | None = None,
    rules: tuple[Rule, ...] = RULES,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The columns `keep` of every document (or all, as `row`) and `spans`, its secrets by start, then rule.

    A span has `start`, `end`, `kind` and `place`, the number of its rule. `index` is a saved index of the same
    documents and rules.
    """
    candidates = find_candidates(index_trigrams(docs, rules, id_col, text_col) if index is None else index, rules)
    kept = F.struct(*[c.alias(n) for n, c in (keep or {"row": F.struct("*")}).items()]).alias("_kept")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(kept, F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), text.alias("_text"))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash"))
    found = []
    for place, rule in enumerate(rules):
        spans = _spans(F.col("_text"), rule, place)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("kinds", F.lit(rule.kind)), spans)
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")))
    return rows.join(candidates, same, "left").select("_kept.*", F.array_sort(F.concat(*found)).alias("spans"))


def summarize(found: DataFrame, *columns: str) -> DataFrame:
    """Counts of the base rules' secrets, a digest of their places, and all places written as `kind:start:end`."""
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        *columns,
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(write(base), 256).alias("base_sha256"),
        write(F.col("spans")).alias("spans"),
    )
