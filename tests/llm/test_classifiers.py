"""Both classifiers learn made-up labels and judge documents they were not fitted to."""

import numpy as np

from stowage.llm import quality_model, toxicity


def table(spark, bad_word, n=400):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in rng.integers(0, 300, rng.integers(20, 120))]
        if i % 3 == 0:
            for at in rng.integers(0, len(words), 6):
                words[at] = bad_word(words[at])
        rows.append((i, " ".join(words), int(i % 3 == 0), "clash"))
    docs = spark.createDataFrame(rows + [(n, None, 0, None), (n + 1, "", 0, None), (n + 1, "", 0, None)],
                                 "doc_id long, text string, label int, score string")
    labels = docs.where(f"doc_id < {n} and doc_id % 5 != 0").select("doc_id", "label")
    return docs, labels, {r[0]: r[2] for r in rows if r[0] % 5 == 0}


def accuracy(scores, held_out):
    found = {r.doc_id: r.score for r in scores}
    assert all(0 <= s <= 1 for s in found.values()) and len(scores) == 403
    return np.mean([(found[i] >= 0.5) == y for i, y in held_out.items()])


def test_quality(spark):
    docs, labels, held_out = table(spark, lambda w: f"{w}###")
    model = quality_model.fit_quality(docs, labels)
    assert accuracy(quality_model.score_quality(docs, model).collect(), held_out) > 0.95
    kept = quality_model.keep_quality(docs, model, 0.5)
    assert kept.columns == docs.columns and 0 < kept.count() < 403
    untaught = quality_model.fit_quality(docs, labels.limit(0))
    assert {round(r.score, 6) for r in quality_model.score_quality(docs, untaught).collect()} == {0.5}
    assert quality_model.score_quality(docs.limit(0), model).count() == 0


def test_toxicity(spark):
    docs, labels, held_out = table(spark, lambda w: "dimwit" if w < "w2" else "dimwits,")  # a made-up insult list
    net = toxicity.fit_toxicity(docs, labels)
    assert accuracy(toxicity.score_toxicity(docs, net).collect(), held_out) > 0.95
    untaught = toxicity.fit_toxicity(docs, labels.limit(0))
    assert max(r.score for r in toxicity.score_toxicity(docs, untaught).collect()) < 0.5
    assert toxicity.score_toxicity(docs.limit(0), net).count() == 0


def test_a_text_is_as_toxic_as_its_worst_window(monkeypatch):
    net, rng = toxicity.ToxicityNet(), np.random.default_rng(6)
    net.weights["out"] *= 50  # an untaught network whose windows differ widely
    texts = [b" ".join(b"w%d" % k for k in rng.integers(0, 300, n)) for n in (0, 1, 31, 32, 33, 56, 57, 500, 2_000)]
    whole = net.scores(iter(texts))
    for text, score in zip(texts, whole):
        words = text.split()
        starts = range(0, max(1, len(words) - toxicity.WINDOW + toxicity.STRIDE), toxicity.STRIDE)
        windows = [b" ".join(words[k:k + toxicity.WINDOW]) for k in starts]
        assert np.isclose(score, max(net.scores(iter(windows))), atol=1e-5)
    monkeypatch.setattr(toxicity, "PIECE_WINDOWS", 3)
    monkeypatch.setattr(toxicity, "BATCH_WORDS", 200)
    assert np.allclose(net.scores(iter(texts)), whole, atol=1e-5)
    # Repeating a text adds windows but no new kind of passage.
    period = b" ".join(texts[7].split()[:480])
    twice, often = net.scores(iter([b" ".join([period] * n) for n in (2, 200)]))
    assert np.isclose(twice, often, atol=1e-5)
