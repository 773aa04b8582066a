"""Language-agnostic parsing of name-value pairs from source code and configuration.

Supports ``name = value`` with ``=``, ``:``, ``:=``, ``=>`` and ``+=``; quoted, subscripted and annotated
names; concatenations and ``$NAME`` interpolation; setter calls and directives such as ``#define``; records with a
name field and a value field; XML elements; long command-line options; authorization headers; the fields of
connection strings and URLs; and multiline values in triple quotes, YAML blocks and PEM blocks. The patterns avoid
backtracking, so parsing time is linear in the length of the text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Text that does not match this pattern cannot contain an assignment.
ASSIGNMENT_PREFILTER = r"[:=(>]|--|#define|ENV|[sS]et[eE]nv"

_NAME = r"(?<![\w.-])-{0,2}(?P<name>[^\W\d][\w.-]*+)"
_TARGET = re.compile(
    _NAME
    + r"""["'\]]{0,2}(?:[ ]?:[ ]?&?\w++(?=[ ]=))?[ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*+"""
)
_OPERAND = re.compile(
    r"""(?:\(\s*+)?[bfru]{0,2}(?P<quote>"{3}|'{3}|["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)?"""
    r"""|(?P<bare>[^\s"'`,;()\[{<][^\s"'`,;()\[]*+)(?![(\[])"""
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ ]?["'$]))\s*+|[ \t]*+(?:\\\n[ \t]*+)?(?=["'])"""
)
_VARIABLE = re.compile(r"\$\{?(\w++)\}?|\{(\w++)\}")
_IDENTIFIER = re.compile(r"[^\W\d][\w.]*+")
# Calls and directives that assign without an operator. Their operands are parsed as in a regular assignment.
_SETTERS = (
    re.compile(r"\b(?:set|with)(?P<name>\w++)\(\s*+"),
    re.compile(
        r"""\b(?:config|define|get(?:env|Property)?|option|put|set\w*+)\(["'](?P<name>[\w.-]++)["'],\s*+"""
    ),
    re.compile(r"(?m)^[ \t]*+(?:#define|ENV|[sS]et[eE]nv)[ \t]++(?P<name>\w++)[ \t]++"),
)
_FIELDS = (
    re.compile(r"(?<=[;?&\"'])(?P<name>[^\W\d][\w.-]*+)=(?P<value>[^\s;&\"']++)"),
    re.compile(r"<(?P<name>[\w.:-]++)>(?P<value>[^<>\s]++)</"),
    re.compile(r"(?<!\S)--(?P<name>[\w-]++) [\"']?(?P<value>[^\s\"'-][^\s\"']*+)"),
    re.compile(r"://[^\s:/@]*+:(?P<value>[^\s/@]++)@"),
    re.compile(
        r"""(?i)(?P<name>authorization)["']?: ?["']?(?:basic|bearer|token) (?P<value>[^\s"']++)"""
    ),
    re.compile(
        r"""(?i)\b(?:name|key)["']? ?[:=>] ?["']?(?P<name>[\w.-]++)(?:["']|</\w++>)?,?\s*+"""
        r"""["'<]?value["']? ?[:=>] ?["']?(?P<value>[^\s"'<]++)"""
    ),
)
_BLOCKS = (
    re.compile(
        _NAME
        + r""" ?= ?[br]?(?P<quote>"{3}|'{3})(?P<lines>(?s:(?!(?P=quote)).)*+)(?P=quote)"""
    ),
    re.compile(
        r"(?m)^(?P<indent> *+)(?P<name>[\w.-]++): [|>][+-]?\r?\n(?P<lines>(?:(?P=indent) .*+\n?)++)"
    ),
    re.compile(r"-----BEGIN (?P<name>[A-Z ]++)-----(?P<lines>[\w+/=\s]*+)"),
)
# Only single-word lines count towards a block's value. Other lines are prose, PEM markers or separate statements.
_BLOCK_LINE = re.compile(r"(?m)^[ \t]*+(\S++)[ \t\r]*+$")


class Operand(NamedTuple):
    """A text span that is a ``literal``, a possible reference to ``variable``, or both."""

    start: int
    end: int
    literal: bool
    variable: str | None = None


class Assignment(NamedTuple):
    name: str
    operands: list[Operand]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignment statements in source order, followed by setters, fields and multiline blocks."""
    pos = 0
    while target := _TARGET.search(text, pos):
        name, start = target["name"], target.end()
        operands, pos = _parse_expression(text, start)
        previous_value = (
            [Operand(start, start, False, name)] if target["operator"] == "+=" else []
        )
        yield Assignment(name, previous_value + operands)
    for pattern in _SETTERS:
        pos = 0
        while setter := pattern.search(text, pos):
            operands, pos = _parse_expression(text, setter.end())
            # If another argument follows, this one is the key rather than the value.
            if not text.startswith(",", pos):
                yield Assignment(setter["name"], operands)
    for pattern in _FIELDS:
        for field in pattern.finditer(text):
            yield Assignment(
                field.groupdict().get("name", "password"),
                list(_parse_interpolated_string(text, *field.span("value"))),
            )
    for pattern in _BLOCKS:
        for block in pattern.finditer(text):
            lines = _BLOCK_LINE.finditer(text, *block.span("lines"))
            yield Assignment(
                block["name"],
                [
                    part
                    for line in lines
                    for part in _parse_interpolated_string(text, *line.span(1))
                ],
            )


def _parse_expression(text: str, pos: int) -> tuple[list[Operand], int]:
    """Parse the concatenation starting at ``pos`` and return its operands and end position."""
    operands = []
    while operand_match := _OPERAND.match(text, pos):
        if operand_match["bare"] and _starts_statement(text, operand_match):
            break
        operands += _parse_operands(text, operand_match)
        pos = operand_match.end()
        if not (operator_match := _CONCAT_OPERATOR.match(text, pos)):
            break
        pos = operator_match.end()
    return operands, pos


def _starts_statement(text: str, bare_word: re.Match) -> bool:
    """Return whether an unquoted word is the next name rather than a value, as in ``settings: password = ...``."""
    target = _TARGET.match(text, bare_word.start())
    return (
        target is not None
        and target.end() >= bare_word.end()
        and _OPERAND.match(text, target.end()) is not None
    )


def _parse_operands(text: str, operand_match: re.Match) -> Iterator[Operand]:
    if operand_match["quote"]:
        yield from _parse_interpolated_string(text, *operand_match.span("string"))
    elif _IDENTIFIER.fullmatch(word := operand_match["bare"]):
        # Treat an unquoted word with no digits as an identifier or prose rather than a literal.
        yield Operand(*operand_match.span(), any(map(str.isdigit, word)), word)
    else:
        yield from _parse_interpolated_string(text, *operand_match.span())


def _parse_interpolated_string(text: str, start: int, end: int) -> Iterator[Operand]:
    for variable in _VARIABLE.finditer(text, start, end):
        if start < variable.start():
            yield Operand(start, variable.start(), True)
        yield Operand(*variable.span(), False, variable[1] or variable[2])
        start = variable.end()
    if start < end:
        yield Operand(start, end, True)
