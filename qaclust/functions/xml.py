"""SQL expressions for line-per-record XML dumps.

Every dump line holds at most one empty element whose values sit in
attributes, e.g. ``  <row Id="7" DisplayName="a &amp; b" />``.  Instead of a
per-row XML parser, a line is handled with a few JVM-side string functions:

* ``clean_line``         strips one leading byte-order mark and one trailing CR;
* ``is_envelope``        recognises blank lines, XML declarations and root tags;
* ``plain_attributes``, ``plain_names`` / ``plain_values``  split a plainly written line into its attributes;
* ``attribute_names`` / ``attribute_values``  lex any other line's attributes;
* ``is_well_formed``     checks the XML 1.0 rules for one empty element;
* ``normalize_whitespace``, ``resolve_common_references`` and
  ``resolve_remaining_references`` decode an attribute value.

Each builder takes SQL text for its inputs (usually a column name) and returns
SQL text, so a whole projection reaches Spark in one ``selectExpr`` call
rather than one JVM round trip per function.  Inputs used several times
should be plain column names: a later projection refers to an earlier one's
columns instead of repeating its expressions.

Well-formedness is one scan by a regular expression whose repeated groups are
possessive: Java matches those in a loop, while it would recurse once for each
repetition of other groups and overflow its stack on long bodies.  Forbidden
characters are looked for on their own, as a class of many ranges within that
expression makes it several times slower.
"""

from __future__ import annotations

import re

# XML white space (production S of XML 1.0).
XML_WS = r"[ \t\r\n]"


def _ranges(pairs) -> str:
    """Java regex class ranges from inclusive code point pairs."""
    return "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in pairs)


# NameStartChar and NameChar of XML 1.0 (fifth edition), as code point ranges.
NAME_START_CHARS = ":A-Z_a-z" + _ranges([
    (0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x2FF), (0x370, 0x37D), (0x37F, 0x1FFF),
    (0x200C, 0x200D), (0x2070, 0x218F), (0x2C00, 0x2FEF), (0x3001, 0xD7FF),
    (0xF900, 0xFDCF), (0xFDF0, 0xFFFD), (0x10000, 0xEFFFF)])
NAME_CHARS = NAME_START_CHARS + r"\-.0-9" + _ranges([(0xB7, 0xB7), (0x300, 0x36F), (0x203F, 0x2040)])
XML_NAME = f"[{NAME_START_CHARS}][{NAME_CHARS}]*+"

# Predefined entities of XML 1.0 and what they stand for.
PREDEFINED_ENTITIES = {"lt": "<", "gt": ">", "amp": "&", "apos": "'", "quot": '"'}

# Character references common enough to resolve with plain replacements.
COMMON_CHAR_REFERENCES = {"#xA": "\n", "#xD": "\r", "#x9": "\t", "#10": "\n", "#13": "\r", "#9": "\t"}

# A reference allowed in a document without a DTD.
REFERENCE = r"&(?:lt|gt|amp|apos|quot|#[0-9]+|#x[0-9a-fA-F]+);"
_REFERENCE_CAPTURE = r"&(#x[0-9a-fA-F]+|#[0-9]+|lt|gt|amp|apos|quot);"
_CHAR_REFERENCE_CAPTURE = r"&#(x[0-9a-fA-F]+|[0-9]+);"

# Characters XML 1.0 forbids anywhere in a document.
FORBIDDEN_CHARS = _ranges([(0x0, 0x8), (0xB, 0xC), (0xE, 0x1F), (0xFFFE, 0xFFFF)])

# One attribute: white space, name, '=', quoted value.  Group 1 is the name,
# group 2 the value with its quotes.  Names exclude the characters that
# delimit markup, so a lexer scan never starts inside a value.
ATTRIBUTE = (
    XML_WS + r"""([^ \t\r\n=<>/"']+)""" + XML_WS + "*=" + XML_WS + r"""*("[^"]*"|'[^']*')"""
)


def _value(quote: str) -> str:
    """A quoted attribute value: text and references."""
    text = f"[^<&{quote}]*+"
    return f"{quote}{text}(?:{REFERENCE}{text})*+{quote}"


# One empty element with at least one attribute and only white space around it,
# whatever characters its values hold.
# It is written either as an empty-element tag or as a start tag immediately
# followed by its end tag.
ELEMENT = (
    r"\A" + XML_WS + "*+<(" + XML_NAME + ")"
    + "(?:" + XML_WS + "++" + XML_NAME + XML_WS + "*+=" + XML_WS + "*+(?:" + _value('"') + "|" + _value("'") + "))++"
    + XML_WS + r"*+(?:/>|></\1" + XML_WS + "*+>)" + XML_WS + r"*+\z"
)

# How dumps write nearly all lines: double quotes, single spaces, ASCII names, no control characters and no other
# character references than line breaks and tabs.  No value ends with '=', so '="' always opens a value.  Group 1 holds
# the attributes.  Control characters are listed one by one, which Java tests with one table look-up; ranges are slower.
_PLAIN_TEXT = '[^<&"' + "".join(f"\\x{c:02X}" for c in range(0x20)) + "]*+"
PLAIN_ELEMENT = (
    r"\A *+<[A-Za-z]++((?: [A-Za-z]\w*+=" + f'"{_PLAIN_TEXT}(?:&(?:lt|gt|amp|quot|apos|{"|".join(COMMON_CHAR_REFERENCES)});{_PLAIN_TEXT})*+'
    + r'(?<!=)")++) ?/> *+\z'
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def sql_str(s: str) -> str:
    """A Spark SQL string literal holding exactly ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lower_ascii(x: str) -> str:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return f"translate({x}, '{_UPPER}', '{_LOWER}')"


def clean_line(x: str) -> str:
    """Remove one leading U+FEFF and one trailing carriage return."""
    cleaned = f"regexp_replace({x}, {sql_str(r'\A\x{FEFF}|\r\z')}, '')"
    return f"CASE WHEN startswith({x}, '\ufeff') OR endswith({x}, '\\r') THEN {cleaned} ELSE {x} END"


def envelope_pattern(root: str) -> str:
    """Regex for lines that cannot hold a record, on raw or cleaned lines.

    After an optional byte-order mark and white space: nothing, an XML
    declaration, or the root start or end tag alone.  ``(?i)`` without
    UNICODE_CASE folds ASCII letters only.
    """
    tag = re.escape(root.lower())
    return r"\A\x{FEFF}?\s*(?:(?i:<\?xml)[\s\S]*|(?i:</?" + tag + r">)\s*)?\z"


def is_envelope(x: str, root: str) -> str:
    """True for blank lines, XML declarations and the dump's root start and end tags.

    Compared after trimming white space and ignoring ASCII case, in one scan.
    """
    return f"({x} RLIKE {sql_str(envelope_pattern(root))})"


def plain_attributes(x: str) -> str:
    """The attributes of a line written as ``PLAIN_ELEMENT``: ``name=``, value, ``name=``, value and so on; else null.

    Splitting such a line at its quotes takes a fraction of the time of lexing it.
    """
    found = f"nullif(regexp_extract({x}, {sql_str(PLAIN_ELEMENT)}, 1), '')"
    opened = f"""replace(substring({found}, 2), '="', concat('=', char(1)))"""
    return f"""split(rtrim('"', replace({opened}, '" ', char(1))), char(1), -1)"""


def plain_names(parts: str) -> str:
    """Attribute names in ``plain_attributes``, case kept."""
    return f"split(rtrim('=', array_join(filter({parts}, (p, i) -> i % 2 = 0), '')), '=', -1)"


def plain_values(parts: str) -> str:
    """Attribute values in ``plain_attributes``, aligned with the names."""
    return f"filter({parts}, (p, i) -> i % 2 = 1)"


def attribute_names(x: str) -> str:
    """Attribute names of a line in document order, case kept."""
    return f"regexp_extract_all({x}, {sql_str(ATTRIBUTE)}, 1)"


def attribute_values(x: str) -> str:
    """Attribute values of a line without their quotes, aligned with the names."""
    return f"transform(regexp_extract_all({x}, {sql_str(ATTRIBUTE)}, 2), q -> substring(q, 2, length(q) - 2))"


def attribute_names_lower(names: str) -> str:
    """``names`` ASCII-lower-cased, for matching attribute names ignoring case.

    Lower-cases the joined names once; U+0001 cannot occur in an XML name.
    """
    return f"split({lower_ascii(f'array_join({names}, char(1))')}, char(1), -1)"


def _code_point(ref: str) -> str:
    """Code point of a character reference body such as ``x1F600`` or ``65``."""
    digits = f"ltrim('0', substring({ref}, 2))"
    # conv() saturates on long numbers; more than 8 digits never name a character.
    return (f"CASE WHEN startswith({ref}, 'x') THEN "
            f"CASE WHEN length({digits}) <= 8 THEN try_cast(conv({digits}, 16, 10) AS BIGINT) END "
            f"ELSE try_cast({ref} AS BIGINT) END")


def _valid_code_point(cp: str) -> str:
    # Production Char of XML 1.0.
    return (f"({cp} IN (9, 10, 13) OR {cp} BETWEEN 32 AND 55295"
            f" OR {cp} BETWEEN 57344 AND 65533 OR {cp} BETWEEN 65536 AND 1114111)")


def is_well_formed(value: str, names: str) -> str:
    """True when the line is exactly one XML 1.0 empty element with attributes.

    Arguments are column names of the line and its ``attribute_names``.  The
    line has the shape of ``ELEMENT`` without forbidden characters, its attribute
    names are unique and its character references name legal characters.
    """
    refs = f"regexp_extract_all({value}, {sql_str(_CHAR_REFERENCE_CAPTURE)}, 1)"
    return (
        f"({value} RLIKE {sql_str(ELEMENT)} AND NOT {value} RLIKE {sql_str(f'[{FORBIDDEN_CHARS}]')}"
        f" AND size(array_distinct({names})) = size({names})"
        f" AND (instr({value}, '&#') = 0"
        f" OR forall({refs}, r -> coalesce({_valid_code_point(_code_point('r'))}, false))))"
    )


def is_plain_well_formed(value: str, names: str) -> str:
    """``is_well_formed`` for lines written as ``PLAIN_ELEMENT``, which leaves little to test."""
    return (f"(size(array_distinct({names})) = size({names})"
            f" AND NOT contains({value}, '\ufffe') AND NOT contains({value}, '\uffff'))")


def attribute_raw(names_lower: str, values: str, name: str) -> str:
    """Undecoded text of attribute ``name`` (ASCII case ignored), null when absent.

    The first attribute whose lower-cased name matches wins.
    """
    idx = f"array_position({names_lower}, {sql_str(name.lower())})"
    return f"get({values}, CAST({idx} AS INT) - 1)"


def normalize_whitespace(raw: str) -> str:
    """Attribute-value normalisation: literal tabs and line breaks become spaces."""
    found = " OR ".join(f"contains({raw}, {sql_str(c)})" for c in "\t\n\r")
    return (f"CASE WHEN {found} "
            f"THEN regexp_replace({raw}, {sql_str(r'\r\n?|[\n\t]')}, ' ') ELSE {raw} END")


def resolve_common_references(text: str) -> str:
    """Replace the predefined entities except ``&amp;`` and common character references.

    None of the replacements produces '&', so no character is decoded twice.
    Texts without '&' are returned as they are.
    """
    out = text
    for ref, char in COMMON_CHAR_REFERENCES.items():
        out = f"replace({out}, {sql_str('&' + ref + ';')}, {sql_str(char)})"
    for name in ("lt", "gt", "quot", "apos"):
        out = f"replace({out}, {sql_str('&' + name + ';')}, {sql_str(PREDEFINED_ENTITIES[name])})"
    return f"CASE WHEN instr({text}, '&') = 0 THEN {text} ELSE {out} END"


def _reference_char(ref: str) -> str:
    """The character a reference body stands for (``amp`` -> ``&``, ``#65`` -> ``A``)."""
    cases = " ".join(f"WHEN {sql_str(n)} THEN {sql_str(c)}" for n, c in PREDEFINED_ENTITIES.items())
    cp = _code_point(f"substring({ref}, 2)")
    return f"CASE {ref} {cases} ELSE decode(unhex(lpad(hex({cp}), 8, '0')), 'UTF-32') END"


def resolve_remaining_references(text: str, partly: str) -> str:
    """Finish decoding: ``text`` normalised, ``partly`` after the common references.

    Without '&' the text is returned as is; with only ``&amp;`` left, a plain
    replacement finishes it (last, so ``&amp;lt;`` stays ``&lt;``); otherwise
    the text is split on references and each is mapped to its character.
    """
    parts = f"split({partly}, {sql_str(REFERENCE)}, -1)"
    refs = f"regexp_extract_all({partly}, {sql_str(_REFERENCE_CAPTURE)}, 1)"
    general = (f"concat(element_at({parts}, 1), array_join(zip_with("
               f"transform({refs}, r -> {_reference_char('r')}), slice({parts}, 2, 1073741824), "
               f"(ch, rest) -> concat(ch, rest)), ''))")
    return (f"CASE WHEN instr({text}, '&') = 0 THEN {text} "
            f"WHEN instr({partly}, '&#') = 0 THEN replace({partly}, '&amp;', '&') "
            f"ELSE {general} END")


def decode_text(raw: str) -> str:
    """Decode one attribute value (quotes removed), as a single expression.

    For many columns prefer ``decode_columns``, which stages the steps as
    separate projections instead of repeating ``raw`` inside one tree.
    """
    text = normalize_whitespace(raw)
    return resolve_remaining_references(text, resolve_common_references(text))


def decode_columns(df, sources: dict[str, str]):
    """Add one decoded column per ``{output: raw column name}``.

    The values are decoded together, as an array, so that the plan holds each
    step once and its generated code stays short enough for Java to compile.
    Lines without anything to decode skip the steps.
    """
    if not sources:
        return df
    df = df.selectExpr("*", f"array({', '.join(f'`{r}`' for r in sources.values())}) AS _draw")
    df = df.selectExpr("*", "array_join(_draw, '') AS _dall")
    coded = " OR ".join(f"contains(_dall, {sql_str(c)})" for c in "&\t\n\r")
    df = df.selectExpr("*", f"CASE WHEN {coded} THEN transform(_draw, v -> {normalize_whitespace('v')}) END AS _dtext")
    df = df.selectExpr("*", f"transform(_dtext, v -> {resolve_common_references('v')}) AS _dpartly")
    df = df.selectExpr("*", f"coalesce(zip_with(_dtext, _dpartly, (v, w) -> {resolve_remaining_references('v', 'w')}), _draw) AS _ddone")
    df = df.selectExpr("*", *[f"_ddone[{n}] AS `{o}`" for n, o in enumerate(sources)])
    return df.drop("_draw", "_dall", "_dtext", "_dpartly", "_ddone")
