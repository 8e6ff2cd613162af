r"""Finding secrets with a trigram index.

Every rule is a regular expression.  ``trigram_query`` reads from it which
three-letter pieces a match must contain, as alternatives that must each hold
(``api_?key`` needs the pieces of ``apikey`` or those of ``api_key``).  The index
lists, for each such piece, the documents that hold it; intersecting the lists
leaves a few candidates per rule, and only those are searched with the
expression.  A rule without a certain piece, such as a run of hex digits, is
searched for in every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept, small_side


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``least`` characters are needed in ``group`` of a match for it to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
)
_GAP = r"""(?:[\x20\t\r\n"'+>#*,]|\\[nrt])"""  # between the lines of a key, also of one quoted in code or mail
#: A key up to its END line, with no other such line between; without one, its headers and lines of base64.
#: The last piece may be short if it looks unlike a word or nothing else stands on its line.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}++(?:Proc-Type|DEK-Info):\x20?[^\x20\t\r\n\\]++)*+(?:{_GAP}++[A-Za-z0-9+/=]{{40,}}+)*+"
    rf"(?:{_GAP}++(?:(?=[A-Za-z]*+[0-9+/=]|[A-Za-z]+?[A-Z])[A-Za-z0-9+/=]++"
    r"""|[A-Za-z]++(?![\x20\t]*+[^\x20\t\r\n"'\\])))?+)"""
)
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)
RULES = BASE_RULES + MORE_RULES
_MOST_ALTERNATIVES = 64


def _literals(node) -> list[set[str] | None]:
    """The parts of an expression in order: the strings a part can be, or None where it can be much."""
    parts: list[set[str] | None] = []
    for kind, value in node:
        name = str(kind)
        if name == "LITERAL":
            parts.append({chr(value)})
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            parts.append({chr(v) for _, v in value})
        elif name == "IN" and [str(k) for k, _ in value] == ["RANGE"] and value[0][1][1] - value[0][1][0] < 8:
            parts.append({chr(v) for v in range(value[0][1][0], value[0][1][1] + 1)})
        elif name == "SUBPATTERN":
            parts += _literals(value[-1])
        elif name == "BRANCH":
            branches = [_joined(_literals(branch)) for branch in value[1]]
            whole = all(len(b) == 1 and b[0] is not None for b in branches)
            parts.append(set().union(*(b[0] for b in branches)) if whole else None)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _joined(_literals(value[2]))
            parts.append({"", *inner[0]} if len(inner) == 1 and inner[0] is not None else None)
        elif name == "MAX_REPEAT" and value[0] == value[1]:
            parts += _literals(value[2]) * value[0]
        else:
            parts.append(None)
    return parts


def _joined(parts: list[set[str] | None]) -> list[set[str] | None]:
    """Neighbouring parts with few strings become one part with all their combinations."""
    out: list[set[str] | None] = []
    for part in parts:
        last = out[-1] if out else None
        if part is not None and last is not None and len(part) * len(last) <= _MOST_ALTERNATIVES:
            out[-1] = {a + b for a, b in product(last, part)}
        else:
            out.append(part)
    return out


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a text must hold to match: for every entry, all trigrams of one of its alternatives.

    Trigrams are in lower case, as in the index.  An empty list means that any text may match.
    """
    parsed = re._parser.parse(pattern)
    query = []
    for strings in _joined(_literals(parsed)):
        if strings and min(map(len, strings)) >= 3:
            pieces = [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted({s.lower() for s in strings})]
            query.append([one for one in pieces if not any(other < one for other in pieces)])
    return query


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (``trigram``, ``doc_id``) for the given trigrams, over whole texts in lower case."""
    lowered = docs.select("doc_id", F.lower("text").alias("_text"))
    held = F.array_compact(F.array(*[F.when(F.contains("_text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document id, the kinds of secret (``_kinds``) whose trigram query it meets."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for part in query for one in part for t in one})
    if not trigrams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("_kinds")).limit(0)
    bit = {t: F.bit_or(F.when(F.col("trigram") == t, 1).otherwise(0)) == 1 for t in trigrams}
    found = trigram_index(docs, trigrams).groupBy("doc_id").agg(*[has.alias(f"_{i}") for i, has in enumerate(bit.values())])
    flag = {t: F.col(f"_{i}") for i, t in enumerate(trigrams)}
    meets = {
        kind: reduce(and_, [reduce(or_, [reduce(and_, [flag[t] for t in sorted(one)]) for one in part]) for part in query])
        for kind, query in queries.items()
    }
    kinds = F.array_compact(F.array(*[F.when(met, F.lit(kind)) for kind, met in meets.items()]))
    return found.select("doc_id", kinds.alias("_kinds")).where(F.size("_kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches, from the lengths of the matches and of the pieces between them."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.split(text, rule.pattern, -1)
    sized = F.zip_with(
        F.zip_with(matches, judged, lambda m, j: F.struct(F.length(m).alias("n"), F.length(j).alias("j"))),
        F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda m, gap: F.struct(F.length(gap).alias("gap"), m["n"].alias("n"), m["j"].alias("j")),
    )
    kind = "struct<start:int,place:int,end:int,kind:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        span = F.struct(
            begin.alias("start"), F.lit(order).alias("place"), (begin + m["n"]).alias("end"), F.lit(rule.kind).alias("kind")
        ).cast(kind)
        longer = F.when(m["j"] >= rule.least, F.concat(acc["out"], F.array(span))).otherwise(acc["out"])
        return F.struct((begin + m["n"]).alias("at"), longer.alias("out"))

    return F.aggregate(sized, start, step, lambda acc: acc["out"])


def _worth_a_look(rule: Rule) -> str:
    """A quick test that every counting match passes: the last class of the rule, long enough."""
    return re.sub(r"\+$", "{%d,}" % rule.least, rule.pattern) if rule.pattern.count("[") == 1 and rule.group == 0 and rule.pattern[0] == "[" else rule.pattern


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: spans (start, place, end, kind) in code points, by start and then rule order.

    A null or empty text has none.  Repeated rows and ids are each searched in full.
    """
    found = small_side(kept(candidates(docs, rules)).withColumnRenamed("doc_id", "_doc_id"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    lists = []
    for order, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            candidate = F.array_contains("_kinds", rule.kind)
        else:
            candidate = F.col("text").rlike(_worth_a_look(rule))
        lists.append(F.when(candidate, _spans(F.col("text"), rule, order)).otherwise(none))
    return joined.withColumn("secrets", F.array_sort(F.concat(*lists))).drop("_doc_id", "_kinds")


def redacted(docs: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents with every secret replaced by ``mask``; overlapping secrets share one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])
        fresh = s["start"] >= acc["at"]
        return F.struct(
            F.when(fresh, F.concat(acc["out"], between, F.lit(mask))).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        )

    rebuilt = F.aggregate(
        "secrets", start, step, lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text")))
    )
    found = with_secrets(docs, rules)
    return found.withColumn("text", F.when(F.size("secrets") > 0, rebuilt).otherwise(F.col("text"))).drop("secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds and the spans of all kinds."""
    docs = with_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(rule.kind) for rule in BASE_RULES]
    return docs.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
