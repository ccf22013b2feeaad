"""Find secrets in documents through a trigram index over the rules' mandatory trigrams.

Each rule is a regular expression, from which a Boolean query over trigrams is derived (see `trigrams`).
An inverted index lists the documents of each such trigram; intersecting the lists gives the candidates of
each rule, and only these are searched.  Rules without a mandatory trigram are searched in every document.

Everything is built from DataFrame functions.  A null text counts as empty.  Positions count code
points.  Rows that share a doc_id, or have none, share their candidates, and each is searched for them all.
Columns with other names are carried but not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.trigrams import required_trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    least: the shortest secret worth reporting, in characters.
    group: which part of a match is the secret; 0 is all of it.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    @property
    def queries(self) -> list[list[list[str]]]:
        """What a document must hold: of each list, all trigrams of one entry; none: the rule needs a full scan."""
        return required_trigrams(self.pattern)


#: In order of precedence among secrets that start at the same place.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("bearer", r"(?i)bearer\x20+[a-z0-9._~+/-]{20,}+=*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
)

SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(trigram, doc_id) for each trigram that some rule's query needs."""
    needed = sorted({t for rule in rules for query in rule.queries for entry in query for t in entry})
    # inside transform, the folded text is made once a document, however often the optimizer repeats the list
    held = F.transform(F.array(F.lower("text")), lambda folded: F.filter(F.array(*map(F.lit, needed)), lambda t: F.contains(folded, t)))
    return docs.filter("text is not null").select("doc_id", F.explode(held[0]).alias("trigram")).select("trigram", "doc_id")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and the kinds whose trigram query the document meets."""

    def meets_all(queries: list[list[list[str]]]) -> Column:
        entries = [[reduce(and_, (F.array_contains("held", t) for t in entry)) for entry in query] for query in queries]
        return reduce(and_, (reduce(or_, query) for query in entries))

    meets = [F.when(meets_all(rule.queries), F.lit(rule.kind)) for rule in rules if rule.queries]
    if not meets:
        return index.select("doc_id", F.array(F.lit("")).alias("kinds")).limit(0)
    return index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held")).select("doc_id", F.array_compact(F.array(*meets)).alias("kinds")).filter("size(kinds) > 0")


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches in the column text, left to right without overlap; short secrets dropped."""
    pattern = F.lit(rule.pattern)
    hits, secrets = F.regexp_extract_all("text", pattern, F.lit(0)), F.regexp_extract_all("text", pattern, F.lit(rule.group))
    gaps = F.split("text", rule.pattern, -1)
    lengths = F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"), F.transform(hits, F.char_length).alias("hit"), F.transform(secrets, F.char_length).alias("secret"))
    start = F.lit(0).cast("int")
    empty = F.array().cast(SPANS)

    def step(done: Column, part: Column) -> Column:
        first = done["at"] + part["gap"]
        end = first + F.coalesce(part["hit"], F.lit(0))
        span = F.struct(first.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["secret"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(lengths, F.struct(start.alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(F.regexp_like("text", pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with a column `secrets`: (start, order, kind, end) by start, then by the order of rules."""
    keyed = docs.select(F.col("doc_id").alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = candidates(trigram_index(docs, rules), rules).withColumnRenamed("doc_id", "candidate")
    joined = keyed.join(kinds, F.col("key").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast(SPANS)
    spans = [F.when(F.array_contains("kinds", rule.kind), _spans(rule, i)).otherwise(none) if rule.queries else _spans(rule, i) for i, rule in enumerate(rules)]
    return joined.select("row.*", F.array_sort(F.concat(*spans)).alias("secrets"))


def masked(text: str, secrets: str, mask: str) -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by the mask."""
    step = (f"(a, s) -> named_struct('at', greatest(a.at, s.end), 'out', concat(a.out, if(s.start < a.at, '', "
            f"concat(substring({text}, a.at + 1, s.start - a.at), '{mask}'))))")
    return F.expr(f"if(size({secrets}) = 0, {text}, aggregate({secrets}, named_struct('at', 0, 'out', ''), {step}, a -> concat(a.out, substring({text}, a.at + 1))))")


def listed(secrets: str) -> Column:
    """kind:start:end of each secret, comma-joined."""
    return F.expr(f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of the three basic kinds, their digest, and all secrets."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets", F.expr("filter(secrets, s -> s.order < 3)").alias("base"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
