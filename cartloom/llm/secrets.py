"""Credential detection and redaction.

Three base patterns match well-known formats. In addition, the text is lexed into assignments, constants are
propagated through variables and concatenations, and each literal is scored by the sensitivity of the name it flows
into and how much the full value resembles a secret. This detects ``a = "x9!k"; b = a + "Lq2"; db_pwd = b``.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartloom.llm.assignments import ASSIGNMENT_PREFILTER, Assignment, parse_assignments
from cartloom.llm.frames import valid_utf8_text

# Formats that are always reported, as (pattern, minimum secret length). The secret is the last capture group, or the
# whole match if there is none.
BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 32),
}
KINDS = (*BASE_PATTERNS, "literal")

# Confidence that a variable holds a credential, keyed by a word in its name or two adjacent words concatenated.
SENSITIVITY = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "pwd",
            "passphrase",
            "secret",
            "token",
            "credential",
            "credentials",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "apikey",
            "accesskey",
            "privatekey",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ],
        1.0,
    ),
    **dict.fromkeys(["pass", "auth", "authorization", "bearer"], 0.8),
    **dict.fromkeys(["key", "salt", "signature", "cookie"], 0.5),
}
# Name suffixes that indicate metadata about a credential rather than the credential itself, as in password_file.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env field file header hint id label len length name path policy prompt size ttl type uri url".split()
)
# Placeholder values that are not real credentials.
PLACEHOLDER = re.compile(
    r"(?i)change_?me|example|placeholder|redacted|your[_ -]|^[<\[%].*[>\]s]$|\*{3}|x{5}"
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A text can only have findings if it contains a base format, a URL with a password, a PEM header, or both a sensitive
# word and assignment syntax. As in variable names, the word may be split by non-letter characters.
_SECRET_FORMAT_PATTERN = r"AKIA|[0-9a-f]{32}|://[^\s:/@]*:[^\s/@]+@|-----BEGIN "
_SENSITIVE_WORD = "(?i)" + "|".join(
    r"(?-i:[^A-Za-z\s]*)".join(word) for word in SENSITIVITY
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(["start", "end", "secret_start"], pa.int64()),
            "name": pa.string(),
            "score": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    """A detected secret.

    Offsets are in code points, and ``end`` is exclusive. An ``assign`` span starts at its keyword.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = None
    score: float = 1.0


@dataclass(eq=False)
class _Constant:
    """A value represented by its literal spans and the constants it references. The string is never materialized,
    as it could double in size with every line; character counts are enough to score it.
    """

    spans: list[tuple[int, int]] = field(default_factory=list)
    includes: list["_Constant"] = field(default_factory=list)
    characters: Counter = field(default_factory=Counter)
    reported: bool = False


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column with the findings in each row's full ``text``. Null and empty texts get an empty list.

    Rows are scanned independently without a shuffle, so duplicate rows and nulls elsewhere do not affect the result.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_secrets(text, min_score) if text else []
                for text in _prefilter_texts(texts)
            ],
            _FINDINGS_TYPE,
        )

    return docs.withColumn("secrets", scan_batch(valid_utf8_text()))


def redact(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``. All rows are kept; null and secret-free texts are unchanged."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = (
            (text, find_secrets(text, min_score) if text else [])
            for text in _prefilter_texts(texts)
        )
        return pa.array(
            [
                _mask_secrets(text, findings, mask) if findings else None
                for text, findings in scanned
            ],
            pa.string(),
        )

    return docs.withColumn("text", F.coalesce(redact_batch(valid_utf8_text()), "text"))


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings in one text, sorted by start offset and then in ``KINDS`` order. Findings may overlap."""
    pattern_findings = [
        Finding(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    literals_by_span = {
        (finding.start, finding.end): finding
        for finding in _find_sensitive_literals(text, min_score)
    }
    return sorted(
        [*pattern_findings, *literals_by_span.values()],
        key=lambda f: (f.start, KINDS.index(f.kind), f.end),
    )


def score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if (
        not words
        or words[-1] in DESCRIPTIVE_WORDS
        or ("public", "key") in pairwise(words)
    ):
        return 0.0
    return max(
        SENSITIVITY.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def score_secret_plausibility(char_counts: Counter) -> float:
    """Score a value from 0 to 1 by length and entropy, penalizing prose, plain numbers and values without digits."""
    length = char_counts.total()
    n_digits = sum(char_counts[digit] for digit in "0123456789")
    if length < 6:
        return 0.0
    entropy = sum(
        count / length * (math.log2(length) - math.log2(count))
        for count in char_counts.values()
    )
    score = min(1.0, 0.3 + entropy * min(length, 64) / 64)
    if char_counts[" "] > 1 or n_digits == length:
        return 0.45 * score
    return score if n_digits else 0.8 * score


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    constants: dict[str, _Constant] = {}
    for assignment in parse_assignments(text):
        value = constants[assignment.name] = _evaluate_assignment(
            text, assignment, constants
        )
        sensitivity = score_name_sensitivity(assignment.name)
        score = sensitivity and sensitivity * score_secret_plausibility(
            value.characters
        )
        stack = [value] if sensitivity and score >= min_score else []
        while stack:
            constant = stack.pop()
            if not constant.reported:
                constant.reported = True
                stack += constant.includes
                for start, end in constant.spans:
                    yield Finding("literal", start, end, start, assignment.name, score)


def _evaluate_assignment(
    text: str, assignment: Assignment, constants: dict[str, _Constant]
) -> _Constant:
    value = _Constant()
    for start, end, literal, variable in assignment.operands:
        if variable in constants:
            value.includes.append(constants[variable])
            value.characters.update(constants[variable].characters)
        elif literal and not PLACEHOLDER.search(text[start:end]):
            value.spans.append((start, end))
            value.characters.update(text[start:end])
    return value


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, with None for those that a vectorized regex search shows to have no findings."""
    has_format, has_keyword, has_assignment = (
        pc.match_substring_regex(texts, pattern)
        for pattern in (_SECRET_FORMAT_PATTERN, _SENSITIVE_WORD, ASSIGNMENT_PREFILTER)
    )
    return pc.if_else(
        pc.or_(has_format, pc.and_(has_keyword, has_assignment)), texts, None
    ).to_pylist()


def _mask_secrets(text: str, findings: list[Finding], mask: str) -> str:
    parts, pos = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start > pos or not parts:
            parts += [text[pos:start], mask]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])
