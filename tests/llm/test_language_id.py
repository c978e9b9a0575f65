import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm.classifier import TrainingConfig, calibrate_temperature, softmax
from cartlake.llm.language_id import (
    fit_language_model,
    filter_by_language_confidence,
    detect_language,
)
from tests.llm.support import make_corpus, generate_text, table, with_clashing_columns

# Synthetic languages. The first two share half of their syllables.
SYLLABLES = {
    "aa": "ba ke lo mi nu pra",
    "bb": "ba ke lo sto twi zen",
    "cc": "да ко ли му не ро",
}


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"aa": 300, "bb": 40, "cc": 10}
    rows = [
        (seed, generate_text(seed, 40, SYLLABLES[lang]), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [(0, None, "xx"), (1, "123", "yy"), (2, "unlabelled", None), rows[0]]
    return with_clashing_columns(table(spark, rows, lang=pa.string()))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TrainingConfig(sample_texts=150))


def predict_languages(spark, model, texts):
    return [
        tuple(row[1])
        for row in sorted(
            make_corpus(spark, texts).select("doc_id", detect_language(model)).collect()
        )
    ]


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(900 + seed, 25, SYLLABLES[lang]).upper()
        for seed, lang in enumerate(expected)
    ]
    predictions = predict_languages(spark, model, texts)
    assert (
        model.labels == ["aa", "bb", "cc"]
        and [lang for lang, _ in predictions] == expected
    )
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_long_text_is_not_truncated_for_prediction(spark, model):
    text = f"{generate_text(1, 2000, SYLLABLES['cc'])} {generate_text(2, 200_000, SYLLABLES['bb'])}"
    assert predict_languages(spark, model, [text])[0][0] == "bb"


def test_prediction_is_independent_of_other_rows_in_batch(model):
    batch_posteriors = model.posteriors(pa.array(["да ко", "ba ke", "", "zen"]))
    assert batch_posteriors[1] == pytest.approx(
        model.posteriors(pa.array(["ba ke"]))[0]
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [None, "", " 12 !? ", generate_text(1, 30, SYLLABLES["bb"])]
    assert predict_languages(spark, model, texts)[:3] == [("und", 0.0)] * 3
    docs = with_clashing_columns(make_corpus(spark, texts))
    assert (
        filter_by_language_confidence(docs, model).collect()
        == docs.where("doc_id = 3").collect()
    )


def test_fits_model_with_zero_or_one_language(spark, labelled):
    assert predict_languages(spark, fit_language_model(labelled.limit(0)), ["ba"]) == [
        ("und", 0.0)
    ]
    assert predict_languages(
        spark, fit_language_model(labelled.where("lang = 'cc'")), ["ba"]
    ) == [("cc", 1.0)]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different labels"):
        fit_language_model(
            spark.range(1000).selectExpr("'ba' AS text", "string(id) AS lang")
        )


def test_higher_l1_penalty_gives_sparser_weights(labelled, model):
    sparse_model = fit_language_model(
        labelled, TrainingConfig(sample_texts=150, l1=0.3)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=5, size=(5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits / 2.5)])
    assert calibrate_temperature(logits, labels) == pytest.approx(2.5, rel=0.1)
