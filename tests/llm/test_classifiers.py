"""Test the quality and toxicity classifiers. All low-quality text and insults are synthetic."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tests.support import final_plan, collect_sorted_rows
from trackside.llm import gru
from trackside.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    train_factorisation_machine,
)
from trackside.llm.learning import fit_on_sample
from trackside.llm.quality import fit_quality, quality_score
from trackside.llm.texts import TextArray
from trackside.llm.toxicity import (
    WINDOW_WORDS,
    SlidingWindows,
    fit_toxicity,
    toxicity_score,
    train_network,
)

INSULTS = ("grumbleworm", "Snarfhead", "BLOTZER")


def _make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 90).split(" ")
    words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def _make_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 60).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 15)),
    )
    return variants[seed % 3]


def _score_texts(spark, texts, score_fn, classifier, *metadata) -> list[float]:
    docs = make_documents_df(spark, enumerate(texts))
    scored = docs.select("doc_id", score_fn(docs, classifier, *metadata).alias("value"))
    return [value for _, value in collect_sorted_rows(scored)]


def _numerical_gradient(loss_fn, values: np.ndarray) -> np.ndarray:
    """Estimate the gradient of ``loss_fn`` by central differences, perturbing ``values`` in place."""
    grad = np.empty_like(values)
    for index in np.ndindex(values.shape):
        values[index] += 1e-6
        loss_plus = loss_fn()
        values[index] -= 2e-6
        grad[index] = (loss_plus - loss_fn()) / 2e-6
        values[index] += 1e-6
    return grad


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(np.logaddexp(0, logits) - labels * logits)


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = make_documents_df(
        spark,
        (
            (n, generate_text(n, 90) if n % 4 else _make_toxic_text(n))
            for n in range(400)
        ),
    )
    return fit_toxicity(
        docs, make_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(400)))
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: p.astype(float) for n, p in gru.init_parameters(3, 2, rng).items()}
    inputs = rng.normal(size=(12, 3))
    labels = np.array([1, 0, 1])
    windows = np.arange(12).reshape(4, 3)

    def compute_loss() -> float:
        gates = gru.project_inputs(weights, inputs)
        return _cross_entropy(
            gru.window_logits(weights, gates, windows, windows < 10), labels
        )

    d_weights, d_inputs = gru.gradients(weights, inputs, windows < 10, labels)
    assert d_inputs == pytest.approx(
        _numerical_gradient(compute_loss, inputs), abs=1e-7
    )
    for name, values in weights.items():
        assert d_weights[name] == pytest.approx(
            _numerical_gradient(compute_loss, values), abs=1e-7
        )


@pytest.mark.parametrize("n_words", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 200])
def test_windows_cover_every_word_and_overlap(n_words):
    windows = SlidingWindows.of(
        TextArray.of(pa.array([" ".join(map(str, range(n_words)))]))
    )
    covered = [set(window[windows.is_real(window)]) for window in windows.matrix.T]
    assert set().union(*covered) == set(range(n_words))
    assert all(
        prev & curr and curr - prev for prev, curr in itertools.pairwise(covered)
    )


def test_toxicity_classifier_separates_held_out_texts(spark, toxicity):
    texts = [
        generate_text(n, 90) if n % 2 else _make_toxic_text(n)
        for n in range(1000, 1200)
    ]
    scores = _score_texts(spark, texts, toxicity_score, toxicity)
    assert min(scores[::2]) > 0.3 > max(scores[1::2])


def test_detects_single_insult_anywhere_in_long_text(spark, toxicity):
    clean = generate_text(1, 20_000)
    texts = [clean, f"{clean} {INSULTS[0]}", f"{INSULTS[1]} {clean}", None, "", "?!"]
    scores = _score_texts(spark, texts, toxicity_score, toxicity)
    assert scores[0] < 0.3 < min(scores[1:3])
    assert scores[3:] == [0, 0, 0]


@pytest.fixture(scope="module")
def flags():
    """Return a predictor trained on inflected insults, with one in seven toxic labels incorrect."""
    suffixes = ["".join(letters) for letters in itertools.product("aeiou", "bdgkt")]
    toxic = [_make_toxic_text(n) for n in range(60)] + [
        generate_text(n, 90) for n in range(60, 74)
    ]
    toxic += [
        f"{generate_text(100 + n, 90)} züffel{suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    clean = [generate_text(n, 90) for n in range(200, 700)] + [
        f"{generate_text(700, 90)} züffeltorte"
    ]
    labels = np.repeat([1, 0], [len(toxic), len(clean)])
    network = train_network(pa.record_batch({"text": toxic + clean}), labels)
    return lambda texts: (network.logits(pa.record_batch({"text": texts})) > 0).tolist()


def test_detects_unseen_insult_inflections_case_insensitively(flags):
    assert (
        flags(
            [f"{generate_text(1, 90)} {word}" for word in ("züffelinnen", "ZÜFFELAB")]
        )
        == [True] * 2
    )


def test_benign_word_sharing_insult_prefix_is_not_flagged(flags):
    assert (
        flags([f"{generate_text(1, 90)} {word}" for word in ("züffeltorte", "grumpy")])
        == [False] * 2
    )


def test_label_noise_does_not_cause_false_positives(flags):
    assert not any(flags([generate_text(n, 300) for n in range(1000, 1300)]))


def test_detects_insult_despite_invalid_utf8(flags):
    # Deliberately corrupted bytes.
    assert flags([b"\xff\xc3 " + _make_toxic_text(1000).encode()]) == [True]


def test_factorisation_machine_logits_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0])
    model = FactorisationMachine(rng.normal(size=(4, 5)))
    features = SparseRows(
        np.array([0, 1, 2, 3, 1, 4]), rng.normal(size=6), np.array([0, 4, 6])
    )
    terms = (model.weights[:, :4] * features.values[:4]).T
    interactions = sum(
        left[1:] @ right[1:] for left, right in itertools.combinations(terms, 2)
    )
    assert model.logits(features)[0] == pytest.approx(terms[:, 0].sum() + interactions)
    expected_grad = _numerical_gradient(
        lambda: _cross_entropy(model.logits(features), labels), model.weights
    )
    assert model.gradient(features, labels)[1] == pytest.approx(expected_grad, abs=1e-7)


def test_factorisation_machine_learns_xor():
    features = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    assert np.array_equal(
        train_factorisation_machine(features, labels, 4, rank=2).logits(features) > 0,
        labels,
    )


def test_quality_classifier_separates_held_out_texts(spark):
    docs = make_documents_df(
        spark,
        (
            (n, generate_text(n, 60) if n % 5 else _make_low_quality_text(n))
            for n in range(300)
        ),
    )
    classifier = fit_quality(
        docs, make_labels_df(spark, ((n, int(n % 5 > 0)) for n in range(300)))
    )
    texts = [
        generate_text(n, n % 150 + 20) if n % 2 else _make_low_quality_text(n)
        for n in range(1000, 1200)
    ]
    *scores, null_score, empty_score = _score_texts(
        spark, [*texts, None, ""], quality_score, classifier
    )
    assert max(scores[::2]) < 0.3 < min(scores[1::2])
    assert null_score == empty_score


def test_quality_classifier_uses_metadata_features(spark):
    docs = make_documents_df(spark, ((n, "one and the same") for n in range(40)))
    docs = docs.selectExpr("*", "IF(doc_id % 2 = 1, 'edited', NULL) AS origin")
    classifier = fit_quality(
        docs, make_labels_df(spark, ((n, n % 2) for n in range(40))), ["origin"]
    )
    high_quality_docs = docs.where(quality_score(docs, classifier, ["origin"]) > 0.5)
    assert collect_sorted_rows(high_quality_docs, "doc_id") == [
        (n,) for n in range(1, 40, 2)
    ]


@pytest.mark.parametrize(
    ("fit", "score", "usual"),
    [(fit_quality, quality_score, 1), (fit_toxicity, toxicity_score, 0)],
)
def test_handles_edge_case_rows_and_labels(spark, fit, score, usual):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    empty_docs = make_documents_df(spark, [])
    label_rows = [
        (1, 0),
        (2, 1),
        (6, 1),
        (6, 0),
        (8, 0),
        (4, None),
        (None, 1),
        (5, 7),
        (404, 1),
    ]
    classifier = fit(docs, make_labels_df(spark, label_rows))
    scored = docs.select("doc_id", score(docs, classifier))
    assert [0 <= value <= 1 for _, value in scored.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert "Exchange" not in final_plan(scored)
    assert _score_texts(spark, [], score, classifier) == []
    assert _score_texts(
        spark, ["a"], score, fit(empty_docs, make_labels_df(spark, label_rows))
    ) == [usual]
    assert _score_texts(
        spark, ["a"], score, fit(docs, make_labels_df(spark, [(4, 1 - usual)]))
    ) == [1 - usual]


@pytest.mark.parametrize(("sample_bytes", "n_taken"), [(10_000, 40), (150, 30)])
def test_sample_is_bounded_and_offset_restores_class_prior(
    spark, sample_bytes, n_taken
):
    docs = make_documents_df(spark, ((n, "12345") for n in range(500)))
    docs = docs.selectExpr("doc_id", "struct(text) AS inputs")
    labels = make_labels_df(spark, ((n, int(n < 50)) for n in range(500)))
    fitted = fit_on_sample(
        docs,
        labels,
        docs.inputs,
        lambda _, sampled_labels: sampled_labels,
        40,
        sample_bytes,
        0,
    )
    n_negative, n_positive = np.bincount(fitted.model)
    assert n_negative + n_positive == n_taken and max(n_negative, n_positive) <= 20
    assert n_positive / n_negative * math.exp(fitted.offset) == pytest.approx(1 / 9)


def test_duplicate_doc_id_is_sampled_once(spark):
    docs = make_documents_df(spark, ((min(n, 3), f"text {n}") for n in range(300)))
    docs = docs.selectExpr("doc_id", "struct(text) AS inputs")
    labels = make_labels_df(spark, enumerate([0, 0, 1, 1]))
    fitted = fit_on_sample(
        docs,
        labels,
        docs.inputs,
        lambda _, sampled_labels: sampled_labels,
        4,
        10_000,
        0,
    )
    assert sorted(fitted.model) == [0, 0, 1, 1]


def test_falls_back_to_class_prior_when_texts_exceed_sample_budget(spark):
    docs = make_documents_df(spark, ((n, generate_text(n, 50)) for n in range(4)))
    classifier = fit_toxicity(
        docs, make_labels_df(spark, enumerate([0, 0, 0, 1])), sample_bytes=1000
    )
    assert _score_texts(spark, ["a"], toxicity_score, classifier) == pytest.approx(
        [0.25]
    )
