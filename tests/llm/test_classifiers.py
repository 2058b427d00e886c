import random

import pytest

from ledgerweave.llm.labelled import collect_labelled_sample
from ledgerweave.llm.quality import score_quality, train_quality_model
from ledgerweave.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
)

# Insults made up for the test.
INSULTS = ["grobnik", "zlurpface", "wörmhat"]


def labels(spark, rows, label_col):
    return table(spark, rows, f"doc_id long, {label_col} int")


def test_labelled_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = table(
        spark, [(n, f"text {n:03}") for n in [0, *range(100)]] + [(None, "no id")]
    )
    edge_case_labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (500, 1),
    ]
    texts, targets = collect_labelled_sample(
        docs_df, labels(spark, edge_case_labels, "y"), "y", 50, 1_000
    )
    assert sorted(zip(texts.to_pylist(), targets)) == [("text 000", 1), ("text 004", 0)]

    labels_df = labels(spark, [(n, n % 2) for n in range(1_000)], "y")
    row_limited, _ = collect_labelled_sample(docs_df, labels_df, "y", 20, 1_000)
    byte_limited, _ = collect_labelled_sample(
        docs_df.repartition(5), labels_df, "y", 20, 85
    )
    assert len(row_limited) == 20 and byte_limited == row_limited[:10]


def test_quality_model_generalises_to_unseen_words_via_subwords(spark):
    rng = random.Random(1)

    def make_text(doc_id):
        words = [f"{word}{doc_id}" for word in prose(rng, rng.randint(5, 80)).split()]
        return (
            " ".join(words)
            if doc_id % 4
            else " ".join(f"{word.upper()}$$" for word in words)
        )

    texts = [make_text(doc_id) for doc_id in range(300)]
    docs_df = make_documents(
        spark, [*texts, texts[1] + f" {texts[0]}" * 2_000, *EDGE_CASE_TEXTS]
    )
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(150)], "quality")
    model = train_quality_model(docs_df, labels_df)
    scores = [row.score for row in collect_sorted(score_quality(docs_df, model))]

    assert [score >= 0.5 for score in scores[150:300]] == [
        n % 4 > 0 for n in range(150, 300)
    ]
    assert scores[300] < 0.5, "a good opening must not hide the rest"
    assert all(0 <= score <= 1 for score in scores)
    repartitioned_df = docs_df.repartition(7)
    rescored_df = score_quality(
        repartitioned_df, train_quality_model(repartitioned_df, labels_df)
    )
    assert [row.score for row in collect_sorted(rescored_df)] == pytest.approx(
        scores, abs=1e-9
    )


def test_locates_toxic_sentences_using_only_document_labels(spark):
    rng, texts, toxic_sentences = random.Random(2), [], []
    for doc_id in range(500):
        sentences = [f"{prose(rng, 7).capitalize()}." for _ in range(rng.randint(1, 9))]
        insult = f"{prose(rng, 3)} «{rng.choice(INSULTS).upper()}»!"
        toxic_sentences.append([insult] * (doc_id % 5 == 0))
        position = rng.randint(0, len(sentences))
        texts.append(
            " ".join(sentences[:position] + toxic_sentences[-1] + sentences[position:])
        )
    long_text = " ".join(f"{prose(rng, 7)}." for _ in range(1_000))
    texts += [long_text, f"{long_text} You grobnik.", *EDGE_CASE_TEXTS]
    toxic_sentences += [[], ["You grobnik."], *[[]] * len(EDGE_CASE_TEXTS)]

    docs_df = make_documents(spark, texts)
    labels_df = labels(
        spark, [(n, len(toxic_sentences[n])) for n in range(350)], "toxic"
    )
    rows = collect_sorted(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df))
    )[350:]
    assert [row.score >= 0.3 for row in rows] == [
        bool(expected) for expected in toxic_sentences[350:]
    ]
    assert [
        [row.text[s.start : s.end] for s in row.offending] for row in rows
    ] == toxic_sentences[350:]


def test_duplicated_toxic_text_does_not_cause_false_positives(spark):
    rng = random.Random(3)

    def make_sentences(count):
        return " ".join(f"{prose(rng, 7)}." for _ in range(count))

    duplicated_text = f"{make_sentences(30)} You grobnik."
    toxic = [f"{duplicated_text} {make_sentences(1)}" for _ in range(150)]
    toxic += [
        f"{make_sentences(4)} {prose(rng, 2)} {rng.choice(INSULTS)}." for _ in range(60)
    ]
    clean = [make_sentences(5) for _ in range(500)]
    unseen = [make_sentences(100) for _ in range(20)]
    unseen += [f"{text} Zlurpface!" for text in unseen]
    docs_df = make_documents(spark, toxic + clean + unseen)
    labels_df = labels(spark, enumerate([1] * len(toxic) + [0] * len(clean)), "toxic")
    rows = collect_sorted(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df))
    )[-40:]
    assert [row.score >= 0.3 for row in rows] == [False] * 20 + [True] * 20


def test_empty_labels_give_neutral_quality_and_low_toxicity(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    quality_model = train_quality_model(docs_df, labels(spark, [], "quality"))
    toxicity_model = train_toxicity_model(docs_df, labels(spark, [], "toxic"))
    assert {row.score for row in score_quality(docs_df, quality_model).collect()} == {
        0.5
    }
    assert (
        max(row.score for row in score_toxicity(docs_df, toxicity_model).collect())
        < 0.05
    )


@pytest.mark.parametrize("only", [0, 1])
def test_single_class_training_always_predicts_that_class(spark, only):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    label_rows = [(n, only) for n in range(len(EDGE_CASE_TEXTS))]
    quality_df = score_quality(
        docs_df, train_quality_model(docs_df, labels(spark, label_rows, "quality"))
    )
    toxicity_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, label_rows, "toxic"))
    )
    assert {
        round(row.score) for row in quality_df.collect() + toxicity_df.collect()
    } == {only}
