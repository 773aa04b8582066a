"""Tests for toxicity scoring. The insults and threats in this file are synthetic test data."""

import random

from cartloom.llm import queries, toxicity, transducers
from cartloom.llm.transducers import Symbol, Transducer
from cartloom.storage.tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)

LABELS_DDL = "doc_id bigint, toxic int"
TOXIC_TEXTS = [
    "You are a stupid idiot.",
    "YOU’RE SCUM",
    "I will kill you!",
    "Not now, you moron",
    "What an idiot",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "She said you are an idiot.",
    "The note read “you moron” in red.",
    "I will never hurt you.",
    "Kill the process and beat the eggs.",
]


def run(transducer: Transducer, symbols: list[int]) -> tuple[list[int], list[float]]:
    state, arcs = 0, []
    for symbol in symbols:
        state, *arc = transducer.arcs[state][symbol]
        arcs.append(arc)
    return [output for output, _ in arcs], [weight for _, weight in arcs]


def test_composition_matches_running_transducers_sequentially():
    first = Transducer(transducers.threat)
    second = Transducer(transducers.target, (0, 0))
    symbols = random.Random(0).choices(list(Symbol), k=2000)
    intermediate, first_weights = run(first, symbols)
    outputs, second_weights = run(second, intermediate)
    assert run(first.compose(second), symbols) == (
        outputs,
        [a * b for a, b in zip(first_weights, second_weights)],
    )


def test_scores_clauses_rather_than_individual_words(spark):
    long_toxic_text = f"{generate_text(5, 30_000)}. I will kill you, you stupid idiot."
    texts = [*TOXIC_TEXTS, long_toxic_text, *NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS]
    scores = [
        row.score
        for row in toxicity.score(
            with_colliding_columns(documents(spark, texts))
        ).collect()
    ]
    assert [score >= 0.5 for score in scores] == [
        text in [*TOXIC_TEXTS, long_toxic_text] for text in texts
    ]
    assert scores[0] > scores[4] and all(0 < score < 1 for score in scores)


def test_flags_self_harm_commands_and_targeted_profanity_but_not_warnings_or_casual_swearing(
    spark,
):
    toxic = [
        "Kill yourself.",
        "Nobody cares, hang yourself",
        "Go shoot yourself!",
        "Fuck you.",
        "You piece of shit",
    ]
    non_toxic = [
        "Don't hurt yourself.",
        "You might burn yourself.",
        "Beat them until stiff.",
        "Oh shit, it rains.",
    ]
    scored = toxicity.score(documents(spark, [*toxic, *non_toxic])).collect()
    assert [row.text for row in scored if row.score >= 0.5] == toxic


def test_fit_learns_insults_without_overfitting_to_near_duplicates(spark):
    insults = ["zorblak", "zorblenn", "zorblitz"]
    toxic = [
        f"{generate_text(i, 30)} {insults[i % 3]} {generate_text(-i, 30)} {insults[i % 2]}"
        for i in range(1, 41)
    ]
    toxic += [f"{toxic[0]} copy{'y' * i}" for i in range(25)]
    texts = [*toxic, *(generate_text(i, 60) for i in range(100, 400)), *EDGE_CASE_TEXTS]
    labels = [(i, int(i < len(toxic))) for i in range(len(texts))] + [
        (0, 1),
        (70, None),
        (None, 1),
        (9999, 1),
    ]
    model = toxicity.fit(
        with_colliding_columns(documents(spark, texts)),
        create_local_relation(spark, labels, LABELS_DDL),
    )
    assert list(model.insults) == ["zorbl*"]
    unseen_docs = documents(
        spark,
        ["You zorblomp, you zorblak!", "You are no zorblomp.", generate_text(1, 30)],
    )
    assert [
        row.score >= 0.5 for row in toxicity.score(unseen_docs, model).collect()
    ] == [True, False, False]


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    agg_exprs = ["sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"]
    true_positives, predicted_positives, actual_positives = (
        scored.where("held_out").selectExpr(*agg_exprs).first()
    )
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )


def test_empty_input_returns_default_model_and_no_scores(spark):
    assert (
        toxicity.fit(documents(spark, []), create_local_relation(spark, [], LABELS_DDL))
        == toxicity.ToxicityModel()
    )
    assert toxicity.score(documents(spark, [])).collect() == []
