"""Dump ingestion: raw lines to typed tables and a quarantine.

The parse is one pass of built-in expressions per line:

1. drop envelope lines (declarations, root tags, blanks) - a cheap filter that
   runs before any lexing;
2. split a line into attribute names and values once, test well-formedness, then
   decode the spec's attributes and convert them to their kinds;
3. attach a rejection reason: ``malformed`` for a line that is not one
   well-formed empty element, else ``bad_date`` when a required date is
   absent or invalid or an optional date is present but invalid.

Accepted and rejected rows come from the same parsed frame.  The optimizer
would otherwise copy the lexing expressions into every attribute that uses
them and into a filter on the reason pushed below the projection; a one-row
``inline`` between the steps keeps each step's results as plain columns, so
every line is lexed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaclust.functions.casts import epoch_days, int_or_sentinel, missing_to_empty, strict_int
from qaclust.functions.xml import (
    attribute_names,
    attribute_names_lower,
    attribute_raw,
    attribute_values,
    clean_line,
    decode_columns,
    is_envelope,
    is_plain_well_formed,
    is_well_formed,
    plain_attributes,
    plain_names,
    plain_values,
)
from qaclust.sources.specs import DATE, INT, STRING, TableSpec

MALFORMED = "malformed"
BAD_DATE = "bad_date"


def _raw_name(name: str) -> str:
    return f"_raw_{name}"


def scan(lines: DataFrame) -> DataFrame:
    """``line_id, file, value``: lines without one leading BOM and one trailing CR."""
    return lines.selectExpr("line_id", "file", f"{clean_line('line')} AS value")


def row_lines(lines: DataFrame, root: str) -> DataFrame:
    """Lines that can hold a record: everything but blanks, declarations and root tags.

    The envelope test reads the raw line, so it runs before the cleaning
    projection instead of being pushed below it with a copy of the cleaning.
    """
    return scan(lines.where(f"NOT {is_envelope('line', root)}"))


def _materialize(df: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    """Compute ``fields`` (SQL) in one projection and expose them through a one-row inline.

    Filters on the new columns then stay above the projection instead of
    being pushed below it with the expressions copied in.
    """
    packed = df.selectExpr(*keep, f"named_struct({', '.join(_struct_args(fields))}) AS _p")
    return packed.selectExpr(*keep, "inline(array(_p))")


def _struct_args(fields: list[str]) -> list[str]:
    out = []
    for f in fields:
        body, name = f.rsplit(" AS ", 1)
        out += [f"'{name.strip('`')}'", body]
    return out


def lex(lines: DataFrame, root: str) -> DataFrame:
    """Row lines with their attributes lexed once.

    Columns: ``line_id, file, value, names, texts, names_lower`` (names as
    written, undecoded values and ASCII-lower-cased names, aligned) and
    ``well_formed``.  Later projections refer to these columns instead of
    repeating the regular expressions for every attribute.  Plainly written
    lines are split at their quotes; only others are lexed.
    """
    plain = _materialize(row_lines(lines, root), ["line_id", "file", "value"], [f"{plain_attributes('value')} AS parts"])
    lexed = _materialize(plain, ["line_id", "file", "value", "parts"], [
        f"CASE WHEN parts IS NULL THEN {attribute_names('value')} ELSE {plain_names('parts')} END AS names",
        f"CASE WHEN parts IS NULL THEN {attribute_values('value')} ELSE {plain_values('parts')} END AS texts",
    ])
    well_formed = f"CASE WHEN parts IS NULL THEN {is_well_formed('value', 'names')} ELSE {is_plain_well_formed('value', 'names')} END"
    return _materialize(lexed, ["line_id", "file", "value", "names", "texts"], [
        f"{attribute_names_lower('names')} AS names_lower",
        f"{well_formed} AS well_formed",
    ])


def _texts(lexed: DataFrame, keep: list[str], attributes: list[str], only_well_formed: bool = False) -> DataFrame:
    """``keep`` columns plus the decoded text of each attribute (null when absent)."""
    raws = {a: f"_raw0_{a}" for a in attributes}
    exprs = []
    for a in attributes:
        raw = attribute_raw("names_lower", "texts", a)
        if only_well_formed:
            raw = f"CASE WHEN well_formed THEN {raw} END"
        exprs.append(f"{raw} AS `{raws[a]}`")
    staged = lexed.selectExpr(*keep, *exprs)
    return decode_columns(staged, {a: raws[a] for a in attributes}).drop(*raws.values())


def shred(lines: DataFrame, root: str, attributes: list[str]) -> DataFrame:
    """Row lines with their well-formedness and decoded attribute texts.

    Columns: ``line_id, file, value, well_formed`` and one column per name in
    ``attributes`` holding the decoded value (ASCII case ignored when
    matching names; null when absent or when the line is malformed).
    """
    lexed = lex(lines, root)
    return _texts(lexed, ["line_id", "file", "value", "well_formed"], attributes, only_well_formed=True)


def _typed(text: str, kind: str) -> str:
    if kind == STRING:
        return missing_to_empty(text)
    if kind == INT:
        return int_or_sentinel(text)
    if kind == DATE:
        return epoch_days(text)
    raise ValueError(f"unknown column kind {kind!r}")


def parse(lines: DataFrame, spec: TableSpec, keep_raw: bool | list[str] = False,
          columns: list[str] | None = None) -> DataFrame:
    """Every row line of a dump, typed by ``spec``, with a rejection reason.

    Columns: ``line_id, file, value, reason`` (null for accepted lines), the
    spec's columns in spec order and, for the columns named in ``keep_raw``
    (``True``: all), ``_raw_<column>`` holding the decoded attribute text
    (null when absent).  ``columns`` limits the spec's columns to those named;
    besides them only dates are decoded, since they decide on rejection.
    """
    lexed = lex(lines, spec.root)
    cols = [c for c in spec.column_names if columns is None or c in columns]
    raw_cols = spec.column_names if keep_raw is True else list(keep_raw or [])
    decoded = [c for c in spec.columns if c.name in cols or c.name in raw_cols or c.kind == DATE]
    text = {c.name: f"_text_{c.name}" for c in decoded}
    texts = _texts(lexed, ["line_id", "file", "value", "well_formed"], list(text))
    texts = texts.selectExpr("line_id", "file", "value", "well_formed",
                             *[f"`{c}` AS `{t}`" for c, t in text.items()])
    typed = texts.selectExpr("*", *[f"{_typed(text[c.name], c.kind)} AS `{c.name}`" for c in decoded])

    date_checks = []
    for c in spec.columns:
        if c.kind != DATE:
            continue
        if c.required:
            date_checks.append(f"`{c.name}` IS NOT NULL")
        else:
            date_checks.append(f"(`{text[c.name]}` IS NULL OR `{c.name}` IS NOT NULL)")
    date_ok = " AND ".join(date_checks) or "true"
    reason = (f"CASE WHEN NOT well_formed THEN '{MALFORMED}' "
              f"WHEN NOT ({date_ok}) THEN '{BAD_DATE}' END AS reason")
    fields = [reason] + [f"`{c}` AS `{c}`" for c in cols] + [f"`{text[c]}` AS `{_raw_name(c)}`" for c in raw_cols]
    return _materialize(typed, ["line_id", "file", "value"], fields)


def accepted(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed table of accepted lines: ``line_id`` then the spec's columns."""
    return parsed.where(F.col("reason").isNull()).select("line_id", *spec.column_names)


def rejected(parsed: DataFrame, table_name: str) -> DataFrame:
    """Quarantine rows: ``table_name, line_id, reason, value``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "line_id", "reason", "value"
    )


def rejected_text_only(parsed: DataFrame) -> DataFrame:
    """The parsed lines without the text of accepted ones, which their columns hold already; for storing them between uses."""
    return parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def ingest(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed table of a dump: one row per accepted row line, repeats kept."""
    return accepted(parse(lines, spec), spec)


def quarantine(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected row lines of a dump with their reason and text."""
    return rejected(parse(lines, spec), spec.dump)


def quality_counts(parsed_with_raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per declared column: accepted rows, absent values and invalid integers.

    ``absent`` counts rows whose attribute was absent; ``invalid`` counts INT
    values present but not a strict integer (stored as -1).  A written -1 is
    neither.  One aggregation pass; the result is reshaped with ``stack``.
    """
    ok = parsed_with_raw.where(F.col("reason").isNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in spec.columns:
        raw = F.col(_raw_name(c.name))
        aggs.append(F.count_if(raw.isNull()).alias(f"a_{c.name}"))
        if c.kind == INT:
            aggs.append(F.expr(f"count_if(`{_raw_name(c.name)}` IS NOT NULL AND "
                               f"({strict_int(f'`{_raw_name(c.name)}`')}) IS NULL)").alias(f"i_{c.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"i_{c.name}"))
    counts = ok.agg(*aggs)
    stack_args = ", ".join(f"'{c.name}', `a_{c.name}`, `i_{c.name}`" for c in spec.columns)
    return counts.select(
        F.lit(spec.name).alias("table_name"),
        F.expr(f"stack({len(spec.columns)}, {stack_args}) as (column_name, absent, invalid)"),
        "rows",
    ).select("table_name", "column_name", "rows", "absent", "invalid")
