"""Clean documents line by line, then drop documents that lose too much text or repeat themselves.

A line goes if it is navigation (several short entries between separators), boilerplate (a stock
phrase of web pages) or mostly symbols.  A document stays if enough of its words remain and neither
its length nor its repeated word windows fail it.  A missing full stop, in any script, only fails entries
of which three or more follow one another, as in menus; a heading or two stay.  An entry is a short line of at
most ENTRY_WORDS words, or ENTRY_SIGNS signs where words are written together; list items and code are none.

Everything is built from DataFrame functions.  A null text has no words and is not kept.  Columns
of the input are carried; the added ones are n_words and those of `line_report`.  Rows are judged one by one,
so missing and repeated doc_ids make no difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_KEPT_PERCENT = 60

SHORT_LINE = 30  # characters
ENTRY_WORDS = 3
ENTRY_SIGNS = 13

#: Scripts without spaces between words.
JOINED_WORDS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: Closing punctuation of any script at the end of a line: full stops, question marks, dandas, quotes, brackets.
LINE_END = r"[\p{Po}\p{Pe}\p{Pf}\"&&[^,،、/#%&*@\\·]]\s*$"

#: What starts a list item or stands in code, but not in the entries of a menu.
LIST_OR_CODE = r"^\s*([-*•‣–]|\p{Nd}+[.)])\s|[=(){}\[\];_<>$]"

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

#: Stock phrases of web pages that are not part of the page's text.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "privacy policy", "share on", "sign up for our newsletter", "skip to content", "subscribe to", "terms of service", "terms of use",
)


def _words(text: str) -> str:
    return f"filter(split(translate({text}, '\\t\\n\\u000B\\u000C\\r', '     '), ' '), w -> w != '')"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ended(line: str) -> str:
    return f"{line} rlike {_quoted(LINE_END)}"


def _entry(line: str) -> str:
    """SQL: whether a line could be an entry of a menu."""
    few = f"size(split(trim({line}), ' +')) <= {ENTRY_WORDS} and (length(trim({line})) <= {ENTRY_SIGNS} or not {line} rlike {_quoted(JOINED_WORDS)})"
    return f"length({line}) < {SHORT_LINE} and not {_ended(line)} and {few} and not {line} rlike {_quoted(LIST_OR_CODE)}"


def lines_outside_menus(lines: str, failed: Callable[[str], str]) -> str:
    """SQL: the lines that neither fail by themselves nor lie in a run of three entries of a menu."""
    short = f"transform({lines}, l -> {_entry('l')})"
    near = {k: f"coalesce(get(s, i + {k}), false)" for k in (-2, -1, 1, 2)}
    menu = f"s[i] and ({near[-1]} and ({near[-2]} or {near[1]}) or {near[1]} and {near[2]})"
    return f"transform(array({short}), s -> filter({lines}, (l, i) -> not ({menu}) and not ({failed('l')})))[0]"


def failed_line(line: str) -> str:
    """SQL: whether a line fails a rule, given its text."""
    phrases = " or ".join(f"contains(lower({line}), '{p}')" for p in BOILERPLATE)
    separators = f"length({line}) - length(translate({line}, '|»·', ''))"
    symbols = f"length({line}) - length(translate({line}, '{SYMBOLS}', ''))"
    return f"(({phrases}) and length({line}) < 200) or (({separators}) >= 3 and not {_ended(line)}) or 2 * ({symbols}) > length({line})"


def repeated_words(words: str, window: int = 3) -> str:
    """SQL: how many words lie in word windows that occur twice or more in the array."""
    keys = ", ".join(f"w[i + {k}]" for k in range(window))
    numbered = f"if(size({words}) < {window}, cast(array() as array<struct<h:bigint,i:int>>), transform(array({words}), w -> transform(sequence(0, size(w) - {window}), i -> struct(xxhash64({keys}) as h, i as i)))[0])"
    places = f"transform(array(array_sort({numbered})), s -> array_sort(transform(filter(transform(s, (x, k) -> struct(x.i as i, get(s, k - 1).h <=> x.h or get(s, k + 1).h <=> x.h as twice)), x -> x.twice), x -> x.i)))[0]"
    return f"cast(aggregate({places}, struct(0 as n, 0 as end), (a, i) -> struct(a.n + i + {window} - greatest(i, a.end) as n, i + {window} as end), a -> a.n) as long)"


def line_report(docs: DataFrame) -> DataFrame:
    """The documents with counts of words, symbols, repeated lines and words, and whether each is kept."""
    carried = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    text = docs.select(carried, F.coalesce("text", F.lit("")).alias("text"))
    split = text.select("row", "text", F.expr(_words("text")).alias("words"), F.expr(f"filter(split(text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')").alias("lines"))
    kept_lines = F.expr(lines_outside_menus("lines", failed_line))
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(repeated_words("words")).alias("n_repeat_words"),
        F.array_join(kept_lines, "\n").alias("clean_text"),
    )
    kept_chars = F.length(F.translate("clean_text", " \t\n\x0b\f\r", ""))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.select("row.*", *counted.columns[1:], failed.alias("base_failed"), (~failed & (100 * kept_chars >= LEAST_KEPT_PERCENT * F.col("word_chars"))).alias("kept"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts that its quality is judged by, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return line_report(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
