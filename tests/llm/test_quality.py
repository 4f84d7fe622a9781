import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import documents, random_sentence, table, random_words
from txwatch.llm.crf import ChainField
from txwatch.llm.quality import score_quality, train_quality_model
from txwatch.llm.ragged import Ragged

RNG = np.random.default_rng(10)
CHAINS = Ragged.from_lengths(RNG.normal(size=(12, 2)), np.array([3, 0, 1, 6, 2]))
CRF_MODEL = ChainField(RNG.normal(size=(2, 3)), 0.8)
LABELS = RNG.random(12) < 0.5


def compute_labelling_probabilities(features):
    """Return the probability of every possible label sequence for one chain."""
    current_weights, prev_weights, next_weights = CRF_MODEL.weights.T
    padded = np.pad(features, [(1, 1), (0, 0)])
    emissions = (
        features @ current_weights
        + padded[:-2] @ prev_weights
        + padded[2:] @ next_weights
    )
    potentials = {
        labels: np.exp(
            emissions @ labels
            + CRF_MODEL.coupling * sum(a == b for a, b in pairwise(labels))
        )
        for labels in product([0, 1], repeat=len(features))
    }
    return {
        labels: value / sum(potentials.values()) for labels, value in potentials.items()
    }


def test_marginals_and_likelihood_match_brute_force():
    distributions = [compute_labelling_probabilities(features) for features in CHAINS]
    marginals = [
        sum(np.array(labels) * prob for labels, prob in dist.items())
        for dist in distributions
    ]
    assert CRF_MODEL.marginals(CHAINS) == pytest.approx(np.concatenate(marginals))
    likelihood = np.prod(
        [
            dist[tuple(labels)]
            for dist, labels in zip(distributions, CHAINS.with_values(LABELS))
        ]
    )
    assert CRF_MODEL.loss(CHAINS, LABELS)[0] == pytest.approx(-np.log(likelihood))


def test_gradient_matches_finite_differences():
    loss, gradient = CRF_MODEL.loss(CHAINS, LABELS)
    for step, derivative in zip(1e-6 * np.eye(7), gradient):
        perturbed_model = ChainField(
            CRF_MODEL.weights + step[:-1].reshape(2, 3), CRF_MODEL.coupling + step[-1]
        )
        assert (perturbed_model.loss(CHAINS, LABELS)[0] - loss) / 1e-6 == pytest.approx(
            derivative, abs=1e-4
        )


def test_classifies_held_out_documents_and_lines(spark):
    rng = random.Random(11)

    def generate_bad_line():
        words = random_words(rng, rng.randint(15, 40))
        return rng.choice(
            [
                " | ".join(words),
                "!! ".join(words).upper(),
                " ".join(words[:1] * len(words)),
            ]
        )

    def generate_text(is_good):
        lines = [
            random_sentence(rng, rng.randint(5, 40)) if is_good else generate_bad_line()
            for _ in range(rng.randint(2, 6))
        ]
        return "\n".join(lines + [random_sentence(rng, 6)] * rng.randrange(2))

    texts = [generate_text(doc_id % 4 > 0) for doc_id in range(400)]
    mostly_good = "\n".join(
        [
            random_sentence(rng, 40),
            "",
            generate_bad_line(),
            *(random_sentence(rng, 40) for _ in range(5)),
        ]
    )
    docs = documents(spark, [*texts, mostly_good, None, "\n \n"])
    labels = table(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)],
        "doc_id long, quality int",
    )
    scored = (
        score_quality(docs, train_quality_model(docs, labels, max_documents=250))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.score >= 0.3 for row in scored[300:400]] == [
        doc_id % 4 > 0 for doc_id in range(300, 400)
    ]
    assert scored[400].bad_lines == [2] and scored[400].score > 0.5
    assert scored[400].good_share == pytest.approx(
        1 - len(mostly_good.split("\n")[2]) / len(mostly_good), abs=0.05
    )
    assert all(row.good_share == 0 and 0 <= row.score < 0.3 for row in scored[401:])
