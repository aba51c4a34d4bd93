import itertools
import zlib

import numpy as np

from foldwise.llm.quality import LineField, quality_scores
from foldwise.llm.toxicity import LabelModel, toxicity_scores, without_toxic

DOCS = "doc_id long, text string, score int"


def test_marginals_equal_those_over_all_labelings():
    rng = np.random.default_rng(0)
    field = LineField(np.zeros(1 + 5), rng.normal(size=(2, 2)))
    field.weights = rng.normal(size=6)
    columns, bounds = np.arange(6)[:, None], np.array([0, 4, 4, 5, 6])
    p, _ = field.marginals(columns, bounds)
    weight = {y: np.exp(sum(field.weights[i] * y[i] for i in range(4)) + sum(field.change[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=4)}
    want = [sum(w for y, w in weight.items() if y[i]) / sum(weight.values()) for i in range(4)]
    assert np.allclose(p[:4], want) and np.allclose(p[4:], 1 / (1 + np.exp(-field.weights[4:])))


def test_label_model_recovers_hidden_classes():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.2
    votes = np.stack([np.where(truth, rng.random(20_000) < hit, rng.random(20_000) < 0.03) for hit in (0.8, 0.7, 0.6, 0.75)], axis=1)
    patterns, at = np.unique(votes @ (1 << np.arange(4)), return_inverse=True)
    model = LabelModel(4).fit(patterns, np.bincount(at), np.zeros((len(patterns), 2)))
    assert ((model.posterior[at] > 0.5) == truth).mean() > 0.96


def test_held_out_documents_are_told_apart_and_every_row_is_scored(rows):
    good = "The quiet river runs past the old mill and on to the sea.\nNobody knows number {} of its many bends."
    bad = "BUY!! NOW!! {} $$$ ### | WIN | WIN | WIN\n### $$$ %%% CHEAP!! CHEAP!!"
    data = [(i, (bad if i % 3 == 0 else good).format(i) + (" You idiot, you pathetic clown." if i % 4 == 1 else ""), i) for i in range(400)]
    odd = [(1000, None, 0), (1001, "", 0), (None, good, 0), (1, data[1][1], 0)]
    labels = rows([(i, int(i % 3 != 0), int(i % 4 == 1)) for i in range(400)], "doc_id long, quality int, toxic int")
    for score, column, truth in ((quality_scores, "quality", lambda i: i % 3 != 0), (toxicity_scores, "toxic", lambda i: i % 4 == 1)):
        got = score(rows(data + odd, DOCS), labels).collect()
        assert len(got) == len(data) + len(odd) and all(0 <= r.score <= 1 for r in got), column
        held = [r for r in got if r.held_out and r.doc_id < 1000]
        assert {r.doc_id for r in held} == {i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2}
        assert sum(r.predicted == truth(r.doc_id) for r in held) > 0.95 * len(held), column
        assert score(rows([], DOCS), labels).collect() == []
        assert len(score(rows(odd, DOCS), labels.where("false")).collect()) == len(odd)


def test_toxic_rows_go_by_their_own_text(rows):
    """The insults are made up for the test."""
    toxic, clean = "You idiot, you pathetic clown. You are scum.", "A quiet morning by the sea."
    data = [(i, toxic if i % 4 == 0 else clean, "web") for i in range(200)]
    odd = [(None, None, "a"), (None, toxic, "b"), (None, clean, None), (42, toxic, "c"), (42, clean, "d"), (1, "", "e"), (3, clean * 20_000, "f"), (3, clean * 20_000 + toxic * 9, "g")]
    labels = rows([(i, int(i % 4 == 0)) for i in range(0, 200, 2)], "doc_id long, toxic int")
    docs = rows(data + odd, "doc_id long, text string, votes string")
    kept = without_toxic(docs, labels)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if toxic not in (r.text or ""))
    assert without_toxic(docs.where("false"), labels).collect() == []
