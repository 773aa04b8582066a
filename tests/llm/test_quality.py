import random
from collections import Counter

from cartloom.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support.comparing import assert_same_rows

CLEAN_TEXT = generate_text(1, 80)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 49),
    "repeated_phrases": " ".join([generate_text(3, 30)] * 2),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "shouting": CLEAN_TEXT.upper(),
    "mostly_digits": generate_text(4, 80, "0123456789ab"),
    "repeated_lines": "".join(f"{generate_text(i, 20)}\nx\ny\nx\n" for i in range(4)),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "placeholder_text": f"Lorem ipsum {CLEAN_TEXT}",
}


def reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_python_reference(spark, tmp_path, sample_texts):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(["a", "b", "😀", "#", " ", " ", "\n", "\r"], k=40))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *fuzz_texts,
        *sample_texts.values(),
    ]
    with_colliding_columns(documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:-1] for row in actual],
        [(i, *reference_metrics(text)) for i, text in enumerate(texts)],
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_verdicts_match_quality_labels(spark, sample_dir):
    labels = queries.read_corpus(spark, sample_dir, "labels")
    labelled = queries.quality_verdicts(spark, sample_dir).join(labels, "doc_id")
    matches = [
        row.kept == bool(row.quality)
        for row in labelled.collect()
        if not row.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_each_rule_rejects_low_quality_text_and_preserves_clean_rows(spark):
    docs = with_colliding_columns(
        documents(
            spark,
            [*LOW_QUALITY_TEXTS.values(), None, CLEAN_TEXT, CLEAN_TEXT],
            [*range(9), None, None],
        )
    )
    assert [row.rejected_by for row in quality.apply_quality_rules(docs).collect()] == [
        *LOW_QUALITY_TEXTS,
        "too_short",
        None,
        None,
    ]
    assert quality.filter_by_quality(docs).collect() == docs.collect()[-2:]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    verdict_counts = {
        frozenset("ab"): 50,
        frozenset("b"): 1,
        frozenset("c"): 20,
        frozenset(): 29,
    }
    cascade = quality.order_rules(
        {"a": 10, "b": 12, "c": 40, "dear": 900, "cheap": 200}, verdict_counts
    )
    assert [step.rule for step in cascade] == ["a", "c", "b", "cheap", "dear"]
    assert [step.selectivity for step in cascade[:2]] == [0.5, 0.4]


def test_sampling_orders_expensive_rule_last_and_plan_has_no_python_udfs(spark):
    docs = documents(spark, [" ".join([generate_text(i, 2000)] * 2) for i in range(40)])
    rules = [
        quality.BASE_RULES[1],
        quality.Rule("too_long", lambda doc: doc.n_bytes > 1000),
    ]
    first, second = quality.plan_cascade(docs, rules)
    assert (first.rule, first.selectivity, second.selectivity) == (
        "too_long",
        1,
        0,
    ) and first.cost < second.cost
    plan = (
        quality.filter_by_quality(docs.repartition(2))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert quality.apply_quality_rules(documents(spark, [])).collect() == []
