"""Tests for the quality classifier. Low-quality text is synthetic and deliberately corrupted."""

import numpy as np
import pytest

from footfall.llm import quality
from footfall.llm.labelled import LabelledExamples, sample_examples
from footfall.llm.quality import ByteNetwork, fit_quality, score_quality, train_network
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed):
    words = generate_text(seed, 40).split()
    return ["$$$ ".join(words), " ".join(words).upper(), " ".join(words[:1] * 40)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def network():
    texts = [
        f"{generate_text(-n, 60)} {generate_low_quality_text(n)}" for n in range(60)
    ]
    texts += [generate_text(n, 10 * n) for n in range(60)]
    return train_network(LabelledExamples(texts, np.repeat([0, 1], 60), np.ones(120)))


def test_separates_unseen_low_quality_text_from_clean_text(network):
    assert (
        network.predict(
            generate_low_quality_text(n).encode() for n in range(100, 160)
        ).max()
        < 0.3
    )
    assert (
        network.predict(generate_text(n, 200).encode() for n in range(100, 160)).min()
        > 0.7
    )


def test_score_covers_end_of_long_text_and_is_independent_of_chunk_size(
    network, monkeypatch
):
    texts = [
        LONG_TEXT.encode(),
        f"{LONG_TEXT} {generate_low_quality_text(300)}".encode(),
        generate_low_quality_text(302).encode(),
    ]
    scores = network.predict(texts)
    assert scores[0] > 0.7 and scores[1] < 0.3
    monkeypatch.setattr(quality, "CHUNK_BYTES", 64)
    assert network.predict(texts) == pytest.approx(scores, abs=1e-5)


@pytest.mark.parametrize("name", ByteNetwork._fields)
def test_gradients_match_finite_differences(name):
    texts = [generate_low_quality_text(2), generate_text(1, 20)]
    labels = np.array([0, 1])
    network = train_network(LabelledExamples(texts, labels, np.ones(2)), steps=5)
    encoded = [text.encode() for text in texts]
    gradient = getattr(network.gradient(encoded, labels, np.ones(2)), name)

    def compute_loss(step):
        perturbed_network = network._replace(
            **{
                name: getattr(network, name)
                + step * gradient / np.linalg.norm(gradient)
            }
        )
        return -np.log(np.abs(1 - labels - perturbed_network.predict(encoded))).mean()

    assert (compute_loss(1e-3) - compute_loss(-1e-3)) / 2e-3 == pytest.approx(
        np.linalg.norm(gradient), rel=0.02
    )


def test_sampling_respects_limits_and_preserves_texts_and_label_distribution(table):
    docs_df = table([(n, generate_text(n, 20)) for n in range(500)])
    labels_df = table([(n, int(n % 10 == 0)) for n in range(600)], LABEL_SCHEMA)
    sample = sample_examples(docs_df, labels_df, max_rows=40, max_bytes=10**6)
    assert len(sample.texts) == 40 and set(sample.texts) <= {
        generate_text(n, 20) for n in range(500)
    }
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    assert (
        sample_examples(docs_df.repartition(7), labels_df, 40, 10**6).texts
        == sample.texts
    )
    assert (
        0
        < sum(map(len, sample_examples(docs_df, labels_df, 40, max_bytes=1000).texts))
        <= 1000
    )


def test_handles_edge_cases_and_empty_input(odd_docs, table):
    labels_df = table(
        [(1, 0), (2, None), (None, 1), (5, 1), (5, 0), (3, 7), (99, 1)], LABEL_SCHEMA
    )
    scored_df = score_quality(odd_docs, fit_quality(odd_docs, labels_df))
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert scored_df.columns == odd_docs.columns and len(scores) == odd_docs.count()
    assert dict(scores)[1] == dict(scores)[2] < 0.3 < dict(scores)[5] <= 1

    untrained_model = fit_quality(odd_docs.limit(0), labels_df)
    assert set(
        collect_sorted_rows(score_quality(odd_docs, untrained_model), "score")
    ) == {(0.5,)}
    assert score_quality(odd_docs.limit(0), untrained_model).isEmpty()
