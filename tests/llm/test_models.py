"""Classifiers, toxic passages, token counts and the language model on small made-up texts.

The insults are invented words.
"""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagloom.llm import language_model, quality_classifier, token_counts, toxicity
from tagloom.llm.samples import sampled_ids

WORDS = ["the", "river", "runs", "slowly", "past", "old", "houses", "and", "quiet", "gardens", "in", "spring"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def auc(score: np.ndarray, label: np.ndarray) -> float:
    good, bad = score[label == 1], score[label == 0]
    return float(np.mean(good[:, None] > bad[None, :]) + np.mean(good[:, None] == bad[None, :]) / 2)


def test_quality_is_learnt_from_positives_and_unlabelled_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        good = rng.random() < 0.7
        text = prose(rng, rng.randint(5, 80))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good)))
    documents = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    positives = spark.createDataFrame([(r[0],) for r in rows[:600] if r[2]], "doc_id long")
    model = quality_classifier.train(documents, positives)
    assert model.prior == pytest.approx(0.7, abs=0.1)
    scores = {r.doc_id: r.quality_score for r in quality_classifier.with_quality(documents, model).collect()}
    held_out = rows[600:]
    assert auc(np.array([scores[r[0]] for r in held_out]), np.array([r[2] for r in held_out])) > 0.99
    assert np.mean([(scores[r[0]] >= 0.3) == r[2] for r in held_out]) > 0.97
    assert scores[5000] == scores[5001] and 0 <= scores[5000] <= 1


def test_quality_without_positives_keeps_everything(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = quality_classifier.train(documents, spark.createDataFrame([], "doc_id long"))
    assert quality_classifier.with_quality(documents, model).first().quality_score > 0.99


def plain_passages(scores: list[float]) -> set[tuple[int, int]]:
    """All maximal stretches: the best one (shortest on ties), then those of what lies to its sides."""
    sums = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(sums, default=(0.0, 0, 0, 0), key=lambda s: (round(s[0], 9), s[1]))
    if best[0] <= 1e-9:
        return set()
    a, b = best[2], best[3]
    right = {(x + b, y + b) for x, y in plain_passages(scores[b:])}
    return {(a, b)} | plain_passages(scores[:a]) | right


def test_passages_are_all_maximal_stretches():
    rng = random.Random(4)
    for _ in range(200):
        weights = {i: rng.uniform(0.1, 3) for i in range(25) if rng.random() < 0.4}
        found = toxicity.passages(list(weights), list(weights.values()), cost=0.7)
        expected = plain_passages([weights.get(i, -0.7) for i in range(25)])
        assert {(p.begin, p.end) for p in found} == expected


def test_passages_stay_close_to_the_insults():
    rng = random.Random(5)
    stems = pa.array(["blork", "houses", "zgrump"])
    model = toxicity.ToxicityModel(stems, np.array([5.0, 1.0, 6.0]), decay=1.5, near_decay=2.0)
    clean = [w for w in WORDS if w != "houses"]
    words = [rng.choice(clean) for _ in range(400)]
    words[200:208] = "you are a zgrumpf and a blorkhead zgrumpfling".split()
    # A faintly suspicious word a long way off belongs to no insult.
    words[120] = words[290] = "houses"
    found, evidence = model.find(pa.array([" ".join(words), " ".join(clean), None]))
    assert [(p.begin, p.end) for p in found[0]] == [(203, 208)] and found[1:] == [[], []]
    words[350] = "zgrumpf"
    found, more = model.find(pa.array([" ".join(words)]))
    assert [(p.begin, p.end) for p in found[0]] == [(203, 208), (350, 351)] and more[0] > evidence[0]


def test_log_odds_equal_a_plain_calculation(spark):
    rng = random.Random(6)
    rows = [(" ".join(rng.choice([*WORDS, "zgrumpf"]) for _ in range(rng.randint(0, 40))), i % 3 // 2) for i in range(60)]
    words = {kind: [w for text, toxic in rows if toxic == kind for w in text.split()] for kind in (0, 1)}
    found = {r.stem: r.log_odds for r in toxicity.stem_odds(spark.createDataFrame(rows, "text string, toxic int")).collect()}
    assert found.keys() == {w[:n] for w in words[0] + words[1] for n in range(3, 9) if len(w) >= n}
    for stem, log_odds in found.items():
        times = {kind: sum(w.startswith(stem) for w in own) for kind, own in words.items()}
        prior = 1000 * sum(times.values()) / (len(words[0]) + len(words[1]))
        odds = [(times[k] + prior) / (len(words[k]) + 1001 - times[k] - prior) for k in (0, 1)]
        assert log_odds == pytest.approx(math.log(odds[1] / odds[0]))


def test_toxic_documents_are_found(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        words = prose(rng, rng.randint(20, 200)).split()
        toxic = i % 6 == 0
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Zgrumpf!", "zgrumpfling", "blorkhead"]))
        rows.append((i, " ".join(words), int(toxic)))
    documents = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(9999, None), (0, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    assert all(stem.startswith(("zgr", "blo")) for stem in model.stems.to_pylist())
    found = {r.doc_id: r for r in toxicity.with_toxicity(documents, model).collect()}
    assert all((found[r[0]].toxicity >= 0.7) == r[2] for r in rows[600:])
    assert found[5000].toxicity == found[5001].toxicity < 0.1 and found[5000].toxic_passages == []
    passage = found[rows[600][0]].toxic_passages[0]
    assert 0 <= passage.begin < passage.end


def test_toxicity_without_toxic_labels_is_low(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    model = toxicity.train(documents, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert all(r.toxicity < 0.7 for r in toxicity.with_toxicity(documents, model).collect())


def test_samples_are_bounded_and_repeat(spark):
    rows = spark.range(100).select((F.col("id") % 60).alias("doc_id"), (F.col("id") % 2).alias("label"))
    first = sampled_ids(rows, 20).collect()
    assert len(first) == 20 == len({r.doc_id for r in first}) and first == sampled_ids(rows.repartition(7), 20).collect()


ODD = [None, "", " ", "Hello WORLD, it's 1234 o'clock!!", "a<|endoftext|>b <|startoftext|>c <|startoftext|>", "e\u0301 é ＡＢ ǅ İ",
       "x\u00a0y\u3000z\u2028q", "naïve café 北京 🙂🙂", "\x00\x1f \x85", "don't DON'T we're", "word " * 3000]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    letters = "abcXYZé<|>'_.,!? \n\t0123ßñ\u0301"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(80)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(documents, path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        token_counts.WordPieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_words_get_the_tokens_they_have_alone(vocabulary):
    rng = random.Random(12)
    letters = "abcXYé'!?.0123\u00a0\u2003\x1c\x00ß北"
    words = ["", "'s", "\u00a0x", "x\u00a0", "!!a", *["".join(rng.choice(letters) for _ in range(rng.randint(0, 9))) for _ in range(9000)]]
    subwords = language_model.subwords(vocabulary)
    tokens, begins = subwords.tokens(words)
    for word, a, b in list(zip(words, begins, begins[1:]))[::7]:
        assert tokens[a:b].tolist() == subwords.tokens([word])[0].tolist(), repr(word)


def test_gradient_matches_differences(vocabulary):
    n = language_model.subwords(vocabulary).n_tokens
    rng = np.random.default_rng(3)
    spelling = language_model.Spelling.of(np.zeros(0, int), np.zeros(0, int), np.ones(n + 1), np.ones(n))
    texts = pa.array([" ".join(rng.choice(WORDS, 40)), "a a b", None])
    windows = language_model.Windows.of(language_model.tokenized(texts, vocabulary, spelling), n - 1)
    part = next(windows.parts(50))
    vectors = language_model.embeddings(n).astype(np.float64)
    flat = language_model.Head().flat().astype(np.float64) + rng.normal(0, 0.1, len(language_model.Head().flat()))
    exact, _ = language_model.gradient(language_model.Head.of(flat), part, vectors)
    for place in [*rng.choice(512, 8), 513, 520, 544]:
        step = np.zeros(len(flat))
        step[place] = 0.02
        up, down = (language_model.gradient(language_model.Head.of(x), part, vectors)[1] for x in (flat + step, flat - step))
        assert exact[place] == pytest.approx((up - down) / 0.04, rel=0.03, abs=2e-4)


def test_chances_of_next_tokens_sum_to_at_most_one(vocabulary):
    n = language_model.subwords(vocabulary).n_tokens
    pairs = np.array([n * n + 4, n * n + 5])
    before, tokens = np.zeros(n + 1), np.zeros(n)
    before[n], tokens[4], tokens[5], tokens[7] = 10, 6, 3, 1
    spelling = language_model.Spelling.of(pairs, np.array([6, 3]), before, tokens)
    total = spelling.of_words(np.arange(n), np.arange(n + 1)).sum(dtype=float)
    assert total == pytest.approx(1, abs=1e-3)


def test_rare_spellings_are_kept_in_a_large_corpus(spark, vocabulary):
    language_model.ensure_checkpoint_dir(spark)
    words = [("zyxomark", 2), ("qwubblefritz", 3), ("once", 1)]
    small, large = (
        language_model.spelling_of(spark.createDataFrame([*words, ("the", n)], "word string, count long"), vocabulary)
        for n in (10, 10_000_000_000)
    )
    assert len(small.pairs) > 4 and small.pairs.tolist() == large.pairs.tolist()


def test_attention_learns_from_every_text(spark, vocabulary):
    language_model.ensure_checkpoint_dir(spark)
    untrained = language_model.Head().flat()
    for text in ("the river runs past the river", "old houses and old gardens", "in spring in spring"):
        texts = spark.createDataFrame([(text,)] * 3, "text string")
        model = language_model.train(texts, language_model.word_counts(texts).checkpoint(), vocabulary)
        assert not np.allclose(model.head.flat(), untrained)


def test_texts_are_scored_without_any_to_learn_from(spark, vocabulary):
    language_model.ensure_checkpoint_dir(spark)
    documents = spark.createDataFrame([(1, "the river runs"), (2, None)], "doc_id long, text string")
    words = language_model.word_counts(documents.limit(0)).checkpoint()
    model = language_model.train(documents.limit(0), words, vocabulary)
    found = {r.doc_id: r for r in language_model.scored(documents, words, model, vocabulary).collect()}
    assert [(found[i].n_tokens, found[i].n_known, found[i].base_score) for i in (1, 2)] == [(4, 0, 0), (1, 0, 0)]
    assert found[1].score < found[2].score < 0


def test_language_model_scores(spark, vocabulary):
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(200)] + [None, "", "Unseen zebra zebra"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learnt = documents.where("doc_id < 150")
    words = language_model.word_counts(learnt).checkpoint()
    model = language_model.train(learnt, words, vocabulary, most_common=20)
    found = {r.doc_id: r for r in language_model.scored(documents, words, model, vocabulary).collect()}
    counts: dict[str, int] = {}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    for word in (w for t in tokens[:150] for w in t):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert (model.train_tokens, model.distinct) == (total, len(counts))
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert found[i].score < 0
    held_out = range(150, 200)
    assert sum(found[i].score for i in held_out) > 1.2 * sum(found[i].base_score for i in held_out)
    assert found[200].score == found[201].score
