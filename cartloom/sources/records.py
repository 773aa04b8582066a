"""Validation and parsing of single-line CSV records.

Spark's CSV reader is too permissive for a load that must account for every record: it accepts stray
quotes, padded numbers and short rows. Instead, each dataset's rules are compiled into one regex, so a valid
record needs a single match and only invalid ones are checked further. Records are validated independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.sources.schemas import Dataset, Field

# Accepted numeric formats. The digit limits prevent overflow of the target type.
NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]{1,9}(?:\.[0-9]+)?",
}
NULL_LITERAL = "NULL"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_FIELD_END = r"(?:,|\z)"


@dataclass(frozen=True)
class ValidationRules:
    """Configurable rules applied on top of the quoting, field count and numeric format checks."""

    null_word: bool
    mandatory_fields: bool
    length_limits: bool

    @property
    def null_spellings(self) -> tuple[str, ...]:
        return (
            (NULL_LITERAL, f'"{NULL_LITERAL}"', '""', "")
            if self.null_word
            else ('""', "")
        )

    def allows_null(self, field: Field) -> bool:
        return field.optional or not self.mandatory_fields

    def accepts(self, datasets: Sequence[Dataset]) -> Column:
        """Return a predicate that is true when ``line`` is a valid record of its ``dataset``."""
        return _matches(
            {dataset: map(self._pattern, dataset.fields) for dataset in datasets}
        )

    def _pattern(self, field: Field) -> str:
        null_regex = f"(?:{'|'.join(self.null_spellings)})"
        nullable = self.allows_null(field)
        if field.type != "string":
            num_regex = NUMBER_PATTERNS[field.type]
            return (
                f'(?:{num_regex}|"{num_regex}"|{null_regex})'
                if nullable
                else f'(?:{num_regex}|"{num_regex}")'
            )
        text_regex = _ANY_FIELD
        if self.length_limits and field.max_length:
            text_regex = f'(?:"(?:[^"]|""){{0,{field.max_length}}}+"|[^,"]{{0,{field.max_length}}}+)'
        return text_regex if nullable else f"(?!{null_regex}{_FIELD_END}){text_regex}"


STRICT = ValidationRules(null_word=False, mandatory_fields=False, length_limits=False)
TOLERANT = ValidationRules(null_word=True, mandatory_fields=True, length_limits=True)


def is_record() -> Column:
    """Return a predicate that excludes file headers and empty lines."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def parse_valid_records(
    df: DataFrame,
    datasets: Sequence[Dataset],
    rules: ValidationRules,
    keep: Sequence[str],
) -> DataFrame:
    """Filter landed lines to valid records and return the ``keep`` columns followed by the typed fields.

    All ``datasets`` must have the same schema, as the two order line datasets do.
    """
    dataset_names = [dataset.name for dataset in datasets]
    valid_df = df.where(
        F.col("dataset").isin(dataset_names) & is_record() & rules.accepts(datasets[:1])
    )
    return parse_fields(valid_df, datasets[0], rules, keep)


def parse_fields(
    valid_df: DataFrame, dataset: Dataset, rules: ValidationRules, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and typed fields of records already validated against ``rules``."""
    typed_columns = [
        _cast_field(F.get("fields", index), field, rules)
        for index, field in enumerate(dataset.fields)
    ]
    return valid_df.select(*keep, _split(dataset.fields).alias("fields")).select(
        *keep, *typed_columns
    )


def get_rejected_records(df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return the records rejected by the tolerant load, each with the first rule it violates."""
    no_length_checks = replace(TOLERANT, length_limits=False)
    no_length_or_null_checks = replace(no_length_checks, mandatory_fields=False)
    reason = first_match(
        [
            (
                ~F.col("line").rlike(rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z"),
                "bad_quoting",
            ),
            (
                ~_matches(
                    {
                        dataset: [_ANY_FIELD] * len(dataset.fields)
                        for dataset in datasets
                    }
                ),
                "field_count",
            ),
            (~no_length_or_null_checks.accepts(datasets), "bad_number"),
            (~no_length_checks.accepts(datasets), "null_value"),
        ],
        default="too_long",
    )
    rejected_df = df.where(is_record() & ~TOLERANT.accepts(datasets))
    return rejected_df.select(
        "file_path", "line_no", "folder", "dataset", reason.alias("reason"), "line"
    )


def _matches(field_patterns: dict) -> Column:
    predicates = {
        dataset.name: F.col("line").rlike(r"\A" + ",".join(patterns) + r"\z")
        for dataset, patterns in field_patterns.items()
    }
    if len(predicates) == 1:
        return predicates.popitem()[1]
    return first_match(
        (F.col("dataset") == name, predicate) for name, predicate in predicates.items()
    )


def _split(fields: Sequence[Field]) -> Column:
    """Split a valid record into raw fields, preserving quotes. Only quoted strings can contain commas."""
    line = F.col("line")
    if all(field.type != "string" for field in fields):
        return F.split(line, ",")
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD}),")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _cast_field(raw: Column, field: Field, rules: ValidationRules) -> Column:
    if field.type == "string":
        unquoted = F.replace(
            F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        value = F.when(raw.startswith('"'), unquoted).otherwise(raw)
    else:
        value = F.replace(raw, F.lit('"')).try_cast(field.type)
    return (
        F.when(~raw.isin(*rules.null_spellings), value)
        if rules.allows_null(field)
        else value
    ).alias(field.name)
