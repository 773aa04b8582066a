"""Quality rules evaluated as a short-circuit cascade, using only Spark SQL expressions.

Each rule is profiled on a sample to measure its cost and which documents it rejects. The rules are then combined
into one CASE expression, ordered by rejections per unit cost, so expensive rules only run on documents that pass
the cheap ones. The order affects runtime and which rule is reported, never whether a document is kept. The
documents are not shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import (
    WORD,
    replace_chars,
    whitespace_to_spaces,
    text_or_empty,
    word_count,
    words,
)

SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), body)[0]


def _count_symbols(text: Column) -> Column:
    return (
        F.octet_length(text) - F.octet_length(replace_chars(text, SYMBOLS, ""))
    ).cast("bigint")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicate_lines(text: Column) -> Column:
    return _let(
        _lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("bigint")


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. They are first sorted as 64-bit integers, with a hash in the high
    half and the position in the low half. Only those that share a hash are then sorted by their words, which
    makes the count exact.
    """

    def find_duplicates(
        sorted_array: Column, key: Callable[[Column], Column]
    ) -> Column:
        def keep_adjacent_duplicates(items: Column) -> Column:
            return F.filter(
                items,
                lambda item, i: key(item).isin(
                    key(F.get(items, i - 1)), key(F.get(items, i + 1))
                ),
            )

        return _let(sorted_array, keep_adjacent_duplicates)

    def count_covered_words(doc_words: Column) -> Column:
        def encode_trigram(last_word: Column, pos: Column) -> Column:
            return (
                F.shiftleft(
                    F.xxhash64(doc_words[pos], doc_words[pos + 1], last_word), 32
                )
                + pos
            )

        def decode_trigram(code: Column) -> Column:
            pos = code.bitwiseAND(0x7FFFFFFF).cast("int")
            return F.struct(
                F.slice(doc_words, pos + 1, 3).alias("words"), pos.alias("at")
            )

        codes = F.sort_array(
            F.transform(F.slice(doc_words, 3, F.size(doc_words)), encode_trigram)
        )
        candidates = find_duplicates(codes, lambda code: F.shiftright(code, 32))
        repeated = find_duplicates(
            F.sort_array(F.transform(candidates, decode_trigram)),
            lambda trigram: trigram.words,
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(repeated.at, lambda i: F.array(i, i + 1, i + 2)))
            )
        )

    return _let(words(text), count_covered_words).cast("bigint")


# Text metrics available to rules. Words are separated by ASCII whitespace, and lines without a word are ignored.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_bytes": lambda text: F.octet_length(text).cast("bigint"),
    "n_words": word_count,
    "word_chars": lambda text: F.length(
        replace_chars(whitespace_to_spaces(text), " ", "")
    ).cast("bigint"),
    "n_symbols": _count_symbols,
    "n_capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint"),
    "n_digits": lambda text: F.regexp_count(text, F.lit("[0-9]")).cast("bigint"),
    "n_lines": lambda text: F.size(_lines(text)).cast("bigint"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Document:
    """Input to a rule, exposing ``text`` and each of ``MEASURES`` as attributes.

    Measures listed in ``known`` are read from existing columns instead of being recomputed.
    """

    text: Column
    known: Sequence[str] = ()

    def __getattr__(self, measure: str) -> Column:
        if measure not in MEASURES:
            raise AttributeError(
                f"No measure {measure!r}; there are {', '.join(MEASURES)}."
            )
        return F.col(measure) if measure in self.known else MEASURES[measure](self.text)


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true. A null result is treated as false."""

    name: str
    rejects: Callable[[Document], Column]


BASE_RULES = (
    Rule("too_short", lambda doc: doc.n_words < 50),
    Rule("repeated_phrases", lambda doc: 100 * doc.n_repeat_words > 50 * doc.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda doc: 100 * doc.n_symbols > 3 * doc.n_bytes),
    Rule("shouting", lambda doc: 100 * doc.n_capitals > 40 * doc.n_bytes),
    Rule("mostly_digits", lambda doc: 100 * doc.n_digits > 40 * doc.n_bytes),
    Rule("repeated_lines", lambda doc: 100 * doc.n_dup_lines > 50 * doc.n_lines),
    Rule(
        "odd_word_length",
        lambda doc: _let(
            F.try_divide(doc.word_chars, doc.n_words), lambda n: ~n.between(2, 15)
        ),
    ),
    Rule(
        "placeholder_text",
        lambda doc: doc.text.contains("Lorem ipsum") | doc.text.contains("lorem ipsum"),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost in nanoseconds per document, and its rejection rate among the documents that reach it."""

    rule: str
    cost: float
    selectivity: float


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 500,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rejecting rule) and the ``MEASURES`` named in ``report``.

    Reported measures are computed for every document and reused by the rules. Each row is evaluated only on its
    full ``text``, so duplicate rows get the same result. Null is treated as empty text, which is too short for the
    default rules. Rules are ordered by profiling about ``sample_rows`` documents; an empty sample keeps the given order.
    """
    rejected_by = _first_rejecting_rule(
        rules, plan_cascade(docs, rules, report, sample_rows), report
    )
    return (
        _with_measures(docs, report)
        .withColumn("rejected_by", rejected_by)
        .withColumn("kept", F.isnull("rejected_by"))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as kept, preserving the input schema."""
    return docs.where(
        _first_rejecting_rule(
            rules, plan_cascade(docs, rules, sample_rows=sample_rows)
        ).isNull()
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 500,
) -> list[RuleEstimate]:
    """Time every rule on every sampled document in one pass, and return the estimates in evaluation order."""
    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    names = [rule.name for rule in rules]

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    def profile_rule(rule: Rule) -> Column:
        # The lambda prevents subexpression elimination across rules, as do the CASE branches of the cascade.
        rejected = _let(
            text_or_empty(), lambda text: rule.rejects(Document(text, report))
        ).eqNullSafe(True)
        return F.struct(
            nano_time().alias("began"),
            rejected.alias("rejected"),
            nano_time().alias("ended"),
        )

    trials = _with_measures(sample, report).select(
        F.array(*map(profile_rule, rules)).alias("trials")
    )
    elapsed = [
        F.sum(F.col("trials")[i].ended - F.col("trials")[i].began)
        for i in range(len(rules))
    ]
    # One row per distinct combination of rule results in the sample.
    stats = (
        trials.groupBy("trials.rejected")
        .agg(F.count("*").alias("docs"), F.array(*elapsed).alias("ns"))
        .collect()
    )
    n_sampled = max(sum(row.docs for row in stats), 1)
    costs = {
        name: sum(row.ns[i] for row in stats) / n_sampled
        for i, name in enumerate(names)
    }
    rejection_counts = {
        frozenset(compress(names, row.rejected)): row.docs for row in stats
    }
    return order_rules(costs, rejection_counts)


def order_rules(
    costs: Mapping[str, float], rejection_counts: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per unit cost among the remaining documents.

    ``rejection_counts`` counts documents by the set of rules that reject them, so a rule gets no credit for
    documents that an earlier rule rejects. Adding 0.5 to each count orders rules with no rejections by cost.
    """
    plan, remaining = [], list(costs)
    while remaining:
        n_rejected = {
            name: sum(n for names, n in rejection_counts.items() if name in names)
            for name in remaining
        }
        best = max(
            remaining, key=lambda name: (n_rejected[name] + 0.5) / max(costs[name], 1)
        )
        plan.append(
            RuleEstimate(
                best,
                costs[best],
                n_rejected[best] / max(sum(rejection_counts.values()), 1),
            )
        )
        remaining.remove(best)
        rejection_counts = {
            names: n for names, n in rejection_counts.items() if best not in names
        }
    return plan


def _with_measures(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    return docs.withColumns({name: MEASURES[name](text_or_empty()) for name in names})


def _first_rejecting_rule(
    rules: Sequence[Rule], plan: Sequence[RuleEstimate], precomputed: Sequence[str] = ()
) -> Column:
    """Return the name of the first rule in the plan that rejects the row, or null if none does."""
    rules_by_name = {rule.name: rule for rule in rules}
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in plan:
        cascade = cascade.when(
            rules_by_name[step.rule].rejects(Document(text_or_empty(), precomputed)),
            step.rule,
        )
    return cascade
