"""Secret scan with a trigram index, in DataFrame operations only.

From each rule's pattern follows a Boolean query of trigrams: any text that the
pattern matches holds all trigrams of at least one alternative. The index holds
for every trigram that a rule asks for the documents with it. Documents that
satisfy a rule's query are its candidates, and only they are searched with the
pattern. A rule without a mandatory trigram searches every document.

Matches are leftmost and do not overlap within a kind; positions count code
points, the end excluded. Null and empty texts have no spans. Documents with
equal ids share index entries and are searched each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import materialise, read_table, small


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The first three are the base rules.
RULES = [
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
]
BASE_KINDS = [r.kind for r in RULES[:3]]


def _literals(parsed) -> list[list[str]]:
    """Alternatives of a parsed pattern, each the literal runs that it requires; runs split where anything may stand."""
    found = [[""]]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            found = [[*runs[:-1], runs[-1] + chr(value).lower()] for runs in found]
        elif name in ("SUBPATTERN", "BRANCH") or name == "MAX_REPEAT" and value[0] > 0:
            parts = value[1] if name == "BRANCH" else [value[-1]]
            inner = [runs for part in parts for runs in _literals(part)]
            if name == "MAX_REPEAT":
                inner = [[*runs, ""] for runs in inner]
            found = [[*runs[:-1], runs[-1] + more[0], *more[1:]] for runs in found for more in inner]
        else:
            found = [[*runs, ""] for runs in found]
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of which one must hold in full: sets of lower-case trigrams. Empty if the pattern requires none."""
    found = [{run[i:i + 3] for run in runs for i in range(len(run) - 2)} for runs in _literals(re._parser.parse(pattern))]
    return found if all(found) else []


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams."""
    wanted = F.array(*[F.lit(t) for t in trigrams]) if trigrams else F.array().cast("array<string>")
    return (docs.select("doc_id", F.lower("text").alias("lowered"))
            .select("doc_id", F.explode(F.filter(wanted, lambda t: F.contains(F.col("lowered"), t))).alias("trigram")))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, rules): for each document with a satisfied query the kinds to search for."""
    has = F.collect_set("trigram")
    kinds = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        if query:
            holds = [F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(all_of)]), F.col("has"))) == 0
                     for all_of in query]
            some = holds[0]
            for one in holds[1:]:
                some = some | one
            kinds.append(F.when(some, F.lit(rule.kind)))
    return (index.groupBy("doc_id").agg(has.alias("has"))
            .select("doc_id", F.array_compact(F.array(*kinds)).alias("rules")).filter(F.size("rules") > 0))


#: Matches of a text that are placed together.
BLOCK_MATCHES = 200
SPANS = "array<struct<start: int, number: int, kind: string, end: int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, rule: Rule, number: int) -> Column:
    """All matches of a rule: the text between matches and the matches themselves give their places.

    The matches are placed in blocks, each from its own start, since a list that grows match by match is copied each time.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

    def size(row: Column) -> Column:
        return F.length(row["gap"]) + F.coalesce(F.length(row["match"]), F.lit(0))

    def add(done: Column, row: Column) -> Column:
        start, end = done["end"] + F.length(row["gap"]), done["end"] + size(row)
        counts = F.length(row["part"]) >= max(rule.least, 1)
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(counts, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def blocks(rows: Column) -> Column:
        last = F.floor((F.size(rows) - 1) / BLOCK_MATCHES).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(rows, k * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)))

    def starts(parts: Column) -> Column:
        return F.aggregate(parts, F.array(F.lit(0)), lambda at, part: F.concat(at, F.array(
            F.aggregate(part, F.element_at(at, -1), lambda end, row: end + size(row)))))

    def place(parts: Column) -> Column:
        def own(at: Column) -> Column:
            return F.transform(parts, lambda part, k: F.aggregate(
                part, F.struct(at[k].alias("end"), F.array().cast(SPANS).alias("spans")), add, lambda done: done["spans"]))

        return F.flatten(_once(starts(parts), own))

    return _once(found, lambda rows: _once(blocks(rows), place))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """(doc_id, found): for every document the spans of all rules, by start and then in the order of the rules."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    queries = [trigram_query(r.pattern) for r in rules]
    index = materialise(trigram_index(docs, sorted({t for q in queries for all_of in q for t in all_of})), "trigram-index")
    wanted = materialise(candidates(index, rules), "secret-candidates")
    none = F.array().cast(SPANS)
    each = [F.when(F.array_contains("rules", rule.kind) if query else F.col("text").rlike(rule.pattern),
                   spans(F.col("text"), rule, k)).otherwise(none)
            for k, (rule, query) in enumerate(zip(rules, queries))]
    wanted = wanted.withColumnRenamed("doc_id", "wanted_id")  # rows without an id share one entry
    found = docs.join(small(wanted), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left").select("doc_id", F.array_sort(F.concat(*each)).alias("found"))
    return materialise(found, "secret-spans")  # so that no later use of the spans searches the texts again


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the base kinds, the digest of their spans and the list of all spans, for every document."""
    found = F.col("found")
    kinds = F.transform(found, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter(found, lambda s: s["number"] < len(BASE_KINDS))
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(found).alias("spans"))
