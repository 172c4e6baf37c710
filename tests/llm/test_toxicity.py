import numpy as np
import pytest

from morrow.llm import queries
from morrow.llm.corpus import read
from morrow.llm.kneser_ney import ClassModels
from morrow.llm.toxicity import Calibration, ToxicityModel
from morrow.sources.small import from_records
from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    replace_random_words,
    sort_rows,
    odd_rows,
    generate_text,
    to_string_array,
    collect_sorted_tuples,
)
from tests.llm.plain_kneser_ney import ReferenceKneserNey


def generate_toxic_text(seed: int, num_words: int = 60) -> str:
    """Generate text with two synthetic insults; the second has a seed-dependent suffix."""
    first_half = generate_text(seed, num_words // 2)
    second_half = generate_text(-seed, num_words // 2)
    return f"{first_half} Grobnik {second_half} zarfel{seed}, {generate_text(0, 1)}"


def create_labels_df(spark, labels):
    records = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    return from_records(spark, records, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0 or n % 41 == 0)) for n, _ in rows]
    base_text = f"harmless bystander {generate_toxic_text(1, 400)}"
    rows += [(n, replace_random_words(base_text, n, 1)) for n in range(500, 540)]
    labels += [
        *((n, 1) for n in range(500, 540)),
        (None, 1),
        (1, 1),
        (2, 0),
        (5, None),
        (6, 7),
    ]
    return ToxicityModel.fit(
        documents(spark, rows + odd_rows()), create_labels_df(spark, labels * 2)
    )


def test_sample_corpus_holdout_accuracy_precision_and_recall(
    spark, study_dir, sample_rows
):
    scores = queries.toxicity_scores(spark, study_dir)
    assert scores.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    predictions = scores.join(
        read(spark, study_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert (
        len(predictions) == len(sample_rows) and predictions.score.between(0, 1).all()
    )
    assert (predictions.predicted == (predictions.score >= 0.7)).all()
    held_out = predictions[predictions.held_out].dropna(subset="toxic")
    assert (held_out.predicted == held_out.toxic).mean() > 0.92
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.9
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.75
    train_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            queries.training_labels(spark, study_dir), "doc_id"
        )
    }
    assert not train_ids & set(held_out.doc_id)


def test_detects_insults_in_unseen_forms_and_long_texts(spark, model):
    toxic_rows = [
        (1, generate_toxic_text(7)),
        (2, generate_toxic_text(8, 2000)),
        (3, f"zarfeling {generate_text(9, 40)} zarfelled"),
    ]
    clean_rows = [(4, f"harmless bystander {generate_text(4, 10)}"), *odd_rows()]
    docs = documents(spark, toxic_rows + clean_rows)
    expected = [*((n, 1) for n, _ in toxic_rows), *((n, 0) for n, _ in clean_rows)]
    assert collect_sorted_tuples(model.score(docs), "doc_id", "predicted") == sort_rows(
        expected
    )
    assert_documents_retained(model.drop_toxic(docs), clean_rows)
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("dilution", [0.0, 1.0])
def test_calibration_recovers_length_exponent(dilution):
    rng = np.random.default_rng(0)
    lengths = np.geomspace(5, 2000, 600).round()
    labels = np.arange(600) % 2
    margins = (labels + rng.normal(0, 0.25, 600)) / lengths**dilution
    assert Calibration.fit(margins, lengths, labels).exponent == dilution


def test_consecutive_insults_are_classified_as_toxic(spark, model):
    insults = "Grobnik zarfel grobnik grobnik zarfeling zarfelled " * 3
    docs = documents(
        spark,
        [
            (1, insults),
            (2, f"{generate_text(1, 150)} {insults} {generate_text(2, 150)}"),
        ],
    )
    assert collect_sorted_tuples(model.score(docs), "predicted") == [(1,), (1,)]


def test_save_and_load_preserves_scores(spark, model, output):
    docs = documents(
        spark, [(1, generate_toxic_text(1)), (2, generate_text(2, 50)), (3, None)]
    )
    model.save(spark, output)
    assert collect_sorted_tuples(
        ToxicityModel.load(spark, output).score(docs)
    ) == collect_sorted_tuples(model.score(docs))


def test_detects_toxic_phrases_made_of_non_toxic_words(spark):
    def make_row(seed: int, is_toxic: bool) -> tuple[int, str]:
        return (
            seed,
            f"{generate_text(seed, 20)} {'get lost' if is_toxic else 'lost get'} {generate_text(-seed, 20)}",
        )

    docs = documents(spark, [make_row(n, n % 4 == 0) for n in range(1, 120)])
    model = ToxicityModel.fit(
        docs, create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(1, 100)])
    )
    flagged = collect_sorted_tuples(model.score(docs).where("predicted = 1"), "doc_id")
    assert flagged == sort_rows((n,) for n in range(4, 120, 4))


def test_learns_insult_repeated_in_several_documents_but_not_single_document_topic(
    spark,
):
    def make_row(seed: int, word: str, repetitions: int) -> tuple[int, str]:
        return seed, f" {word} ".join(
            generate_text((seed, n), 10) for n in range(repetitions + 1)
        )

    toxic_rows = [(n, generate_toxic_text(n)) for n in range(200, 220)]
    toxic_rows += [
        *(make_row(n, "wurxel", 6) for n in range(220, 223)),
        make_row(223, "football", 40),
    ]
    clean_rows = [(n, generate_text(n, 60)) for n in range(200)]
    labels = create_labels_df(
        spark, [*((n, 1) for n, _ in toxic_rows), *((n, 0) for n, _ in clean_rows)]
    )
    model = ToxicityModel.fit(documents(spark, toxic_rows + clean_rows), labels)
    unseen_docs = documents(
        spark, [make_row(1, "wurxel", 4), make_row(2, "football", 4)]
    )
    assert collect_sorted_tuples(model.score(unseen_docs), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_neutral_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, [(1, generate_toxic_text(1)), (2, None)])
    scores = ToxicityModel.fit(docs, create_labels_df(spark, labels)).score(docs)
    assert collect_sorted_tuples(scores, "score") == [(0.5,), (0.5,)]


def test_likelihoods_match_reference_kneser_ney(spark):
    examples = [(f"{generate_text(n, 30)} lost get", 0) for n in range(1, 90)]
    examples += [
        (f"{generate_toxic_text(n, 30)} get lost", 1) for n in range(100, 130)
    ] + [("", 1)]
    records = [{"text": text, "label": label} for text, label in examples]
    train_df = from_records(spark, records, "text string, label bigint").repartition(5)
    texts = [
        examples[0][0],
        examples[100][0],
        generate_toxic_text(7),
        "get lost",
        "zarfeling Grobnik",
    ]
    texts += [generate_text(500, 200), "x" * 2000, "", "?"]

    likelihoods, _ = ClassModels.estimate(train_df).mean_log_likelihoods(
        to_string_array(texts)
    )
    reference = ReferenceKneserNey(examples)
    expected = [
        [reference.mean_log_likelihood(text, label) for text in texts]
        for label in (0, 1)
    ]
    assert likelihoods == pytest.approx(np.array(expected), abs=1e-5)


def test_non_toxic_language_model_captures_vocabulary_and_word_order(spark):
    def make_clean_text(seed: int) -> str:
        return f"{generate_text(seed, 20)} the cat sat on the mat {generate_text(-seed, 20)}"

    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else make_clean_text(n))
        for n in range(1, 80)
    ]
    labels = create_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    model = ToxicityModel.fit(documents(spark, rows), labels)
    texts = [
        "the cat sat on the mat",
        "mat the on sat cat the",
        "qxj wvz kkq zx qxj jjv",
    ]
    scores = (
        model.score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .toPandas()
    )
    ordered, shuffled, gibberish = scores.ordinary_log_likelihood
    assert ordered > shuffled + 1 > gibberish + 2 and not scores.predicted.any()


def test_max_words_limits_model_size_regardless_of_partitioning(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 3 == 0 else generate_text(n, 60))
        for n in range(1, 200)
    ]
    rows.append((200, generate_text(200, 5000)))
    labels = create_labels_df(spark, [(n, int(n % 3 == 0)) for n, _ in rows])
    single_partition, multi_partition = (
        ToxicityModel.fit(documents(spark, rows, partitions), labels, max_words=4000)
        for partitions in (1, 9)
    )
    assert 4000 < len(single_partition.models.keys) < 3 * 4000
    assert np.array_equal(single_partition.models.keys, multi_partition.models.keys)
    assert np.allclose(
        single_partition.models.log_counts, multi_partition.models.log_counts, atol=1e-6
    )
    assert collect_sorted_tuples(
        single_partition.score(documents(spark, [(1, generate_toxic_text(900))])),
        "predicted",
    ) == [(1,)]
