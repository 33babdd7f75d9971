"""The n-gram model against a plain count of the same texts."""

import math
import re
from collections import Counter

from stowage.llm import ngram_model
from stowage.llm.common import FREE_SHUFFLES


def plain_scores(rows, prior):
    words = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None]
    one, two = Counter(), Counter()
    for _, text, trains in rows:
        if trains:
            w = words(text)
            one.update(w)
            two.update(zip([None, *w], w))
    n, v = sum(one.values()), len(one)
    for doc_id, text, _ in rows:
        w, base, score = words(text), 0, 0
        for a, b in zip([None, *w], w):
            root = (one[b] + 0.5) / (n + 0.5 * (v + 1))
            base += math.log10(root)
            score += math.log10((two[a, b] + prior * root) / (one[a] + prior))
        yield doc_id, len(w), sum(one[x] > 0 for x in w), n, base, score


def test_scores_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "spread", lambda *_: 5)
    rows = [(i, f"The cat {i % 3} sat\ton the É mat{i % 7}. " * (i % 4), i % 5 != 1) for i in range(40)]
    rows += [(40, None, True), (41, "", False), (42, "unseen words only", False), (43, "the the the", None), (0, rows[0][1], True),
             (44, "long " * 30_000, True)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, trains boolean, score string")
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in ngram_model.score_texts(docs, prior=20.0).collect())
    want = sorted(plain_scores(rows, 20.0))
    assert len(found) == len(want)
    for f, w in zip(found, want):
        assert f[:4] == w[:4]
        assert math.isclose(f[4], w[4], rel_tol=1e-9) and math.isclose(f[5], w[5], rel_tol=1e-9)


def test_longer_context_matches_a_plain_count(spark):
    texts = ["a b c a b d", "a b c", "", "x b c a", "b c a b c"]
    one, two, three = Counter(), Counter(), Counter()
    for text in texts:
        w = [None, *text.split(), None]
        one.update(w[1:])
        two.update(zip(w, w[1:]))
        three.update(zip(w, w[1:], w[2:]))
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, trains boolean")
    for row in ngram_model.score_texts(docs, prior=2.0, order=3).collect():
        w, score = [None, *texts[row.doc_id].split(), None], 0
        for i in range(1, len(w)):
            chance = (one[w[i]] + 0.5) / (sum(one.values()) + 0.5 * (len(one) + 1))
            chance = (two[w[i - 1], w[i]] + 2 * chance) / (one[w[i - 1]] + 2)
            if i > 1:
                chance = (three[w[i - 2], w[i - 1], w[i]] + 2 * chance) / (two[w[i - 2], w[i - 1]] + 2)
            score += math.log10(chance)
        assert math.isclose(row.score, score, rel_tol=1e-9)


def test_empty_and_untrained_tables(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, trains boolean")
    row = ngram_model.score_texts(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == row.base_score
    assert ngram_model.score_texts(docs.limit(0)).count() == 0


def test_shuffle_files_are_freed_once_the_result_is_stored(spark, monkeypatch):
    used, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def noted(df, *args):
        used.append(spark.conf.get(FREE_SHUFFLES, None))
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    before = spark.conf.get(FREE_SHUFFLES, None)
    docs = spark.createDataFrame([(1, "made up text", True), (2, "made up", False)], "doc_id long, text string, trains boolean")
    assert ngram_model.score_texts(docs, order=3).count() == 2
    assert used == ["true"]
    assert spark.conf.get(FREE_SHUFFLES, None) == before
