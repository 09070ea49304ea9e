import random

import pytest

from spokelake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    table,
    words,
)

# Synthetic insults: two whole words and a stem that takes any suffix.
INSULTS = ["blorf", "zwerp", "grumbo{}"]


def documents(seed, count):
    """Return texts and insult offsets by document ID; every fifth text has one toxic sentence."""
    rng, texts, offsets = random.Random(seed), {}, {}
    for doc_id in range(count):
        texts[doc_id] = prose(rng, 10 * rng.randint(1, 15), "bb")
        if doc_id % 5 == 0:
            insult = rng.choice(INSULTS).format(words(rng, 1)[0])
            offsets[doc_id] = len(texts[doc_id]) + 1
            texts[
                doc_id
            ] += f" {insult.upper()} {prose(rng, 10 * rng.randint(1, 15), 'bb')}"
    return texts, offsets


def train_model(spark, **limits):
    texts, offsets = documents(1, 600)
    # Deliberate label noise: two flipped labels, one conflicting label and one null.
    labels = [
        (doc_id, None, int(doc_id in offsets) ^ (doc_id in (1, 10))) for doc_id in texts
    ]
    labels += [(5, None, 0), (6, None, None), (None, None, 1)]
    return train_toxicity_model(
        table(spark, texts.items()), table(spark, labels, LABELS_SCHEMA), **limits
    )


@pytest.mark.parametrize("bounds", [{}, {"max_terms": 50, "max_entries": 700}])
def test_model_trained_on_document_labels_locates_toxic_sentence(spark, bounds):
    texts, offsets = documents(2, 300)
    scored_df = score_toxicity(
        table(spark, texts.items()), train_model(spark, **bounds)
    )
    flagged = collect_by_id(scored_df.filter("predicted = 1"), "offending")
    assert {
        doc_id: [span.start for span in spans] for doc_id, spans in flagged.items()
    } == {doc_id: [offset] for doc_id, offset in offsets.items()}
    for doc_id, [span] in flagged.items():
        assert span.sentence == texts[doc_id][span.start :].partition(".")[0] + "."


def test_noisy_or_combines_all_sentence_scores_without_truncation(spark):
    model = ToxicityModel({"blorf": 40.0}, sentence_bias=-40.0, leak=-40.0)
    texts = [
        "Blorf blorf.",
        "Blorf! Fine.\nblorf",
        "Fine. " * 1_000_000 + "Blorf.",
        "blorfs",
    ]
    scores = collect_by_id(
        score_toxicity(table(spark, enumerate(texts)), model), "score"
    )
    assert scores == pytest.approx({0: 0.5, 1: 0.75, 2: 0.5, 3: 0})


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([0] * 9, 0), ([1] * 9, 1)])
def test_edge_case_scores_are_valid_with_empty_or_single_class_labels(
    spark, labels, predicted
):
    docs = table(spark, enumerate(EDGE_CASE_TEXTS))
    labels_df = table(
        spark, [(i, None, label) for i, label in enumerate(labels)], LABELS_SCHEMA
    )
    rows = score_toxicity(
        docs, train_toxicity_model(docs, labels_df), threshold=0.3
    ).collect()
    assert [(0 < row.score < 1, row.predicted, row.offending) for row in rows] == [
        (True, predicted, [])
    ] * len(EDGE_CASE_TEXTS)
