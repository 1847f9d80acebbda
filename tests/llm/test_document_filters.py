"""Text statistics, quality rules, the rule ensemble and source mixing on small made-up rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wattlake.llm.quality_rules import judge_quality
from wattlake.llm.rule_ensemble import fit_rule_ensemble, with_features
from wattlake.llm.source_mixture import mix_sources

SCHEMA = "doc_id long, text string, n_words string"


def _texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(["the ", "of ", "a\n", "b#|", "é\u00a0", "\x0b", "  ", "x "]) for _ in range(n)) for n in range(0, 90, 3)]
    return [None, "", " \n\t ", "one", "a b c a b c a b c", "a b c d a b c", *made, "the cat sat on it. " * 400, "word " * 3000]


def _plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_base_statistics_match_a_plain_count(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, None, "repeated")], SCHEMA)
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == _plain_statistics(texts[r.doc_id])
        assert r.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_drop_symbols(spark):
    rng = random.Random(1)
    prose = " ".join(rng.choice(["the", "of", "river", "stone", "walked", "under", "and", "bright"]) for _ in range(80))
    docs = spark.createDataFrame([(1, prose, ""), (2, prose.replace(" ", "### "), "")], SCHEMA)
    assert dict(judge_quality(docs).where("true").select("doc_id", "kept").collect()) == {1: True, 2: False}
    assert judge_quality(docs.where("false")).count() == 0


def test_rule_ensemble_separates_and_survives_odd_labels(spark):
    rng = random.Random(2)
    words = ["the", "of", "river", "stone", "walked", "under"]
    rows = [(i, " ".join(rng.choice(words) + ("%%" if i % 3 == 0 else "") for _ in range(30)), int(i % 3 != 0)) for i in range(240)]
    labelled = with_features(spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, quality int"))
    ensemble = fit_rule_ensemble(labelled, "quality", "doc_id", trees=4)
    wrong = labelled.where((ensemble.score() >= 0.5).cast("int") != F.col("quality"))
    assert wrong.count() == 0
    assert labelled.where(ensemble.score().isNull()).count() == 0
    only_good = fit_rule_ensemble(labelled.where("quality = 1"), "quality", "doc_id")
    assert labelled.select(only_good.score()).first()[0] > 0.99
    assert fit_rule_ensemble(labelled.where("false"), "quality", "doc_id").rules == ()


def test_mixture_meets_its_targets(spark):
    rng = random.Random(4)
    sizes = {"b": 100, "a": 400, None: 50, "": 30, "c": 0}
    rows = [(i, s, rng.randint(1, 20) if s != "c" else None, "old") for s, n in sizes.items() for i in range(n or 2)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, size long, target string")
    mixed = mix_sources(docs, "doc_id", "source", "size", weights=(3, 1, 2), total_share=1.5, max_epochs=2)
    found = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("source_size").alias("stated"), F.first("target").alias("target"),
        F.sum("taken").alias("taken"), F.max(F.col("taken") - 2 * F.col("size")).alias("excess")).collect()}
    total = sum(r.size for r in found.values())
    limits = {s: 2 * found[s].size for s in found}
    weights = dict(zip(["", "a", "b", "c", None], (3, 1, 2, 3, 1)))
    targets, open_sources = {}, set(found)
    while open_sources:  # share by weight; whoever exceeds its limit stops there
        left = 1.5 * total - sum(targets.values())
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > limits[s]}
        targets |= {s: limits[s] for s in full} if full else {s: unit * weights[s] for s in open_sources}
        open_sources = open_sources - full if full else set()
    for source, r in found.items():
        assert r.stated == r.size and r.excess <= 0
        assert abs(r.target - targets[source]) < 1e-6 and abs(r.taken - r.target) <= 0.5
    assert mixed.count() == len(rows) + 5
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(
        docs.repartition(7), "doc_id", "source", "size", (3, 1, 2), 1.5, 2).collect(), key=str)
    assert mix_sources(docs.where("false"), "doc_id", "source", "size", (1,)).count() == 0


def test_other_languages_and_long_texts_are_kept(spark):
    polish = "Stary most nad rzeką prowadził do małego miasta gdzie mieszkali rybacy oraz kupcy".split()
    rng = random.Random(4)
    text = " ".join(rng.choice(polish) + rng.choice(["", "m", "ch"]) for _ in range(70))
    long = " ".join(rng.choice(["the", "of", *(f"word{i}" for i in range(1500)), *["the"] * 60]) for _ in range(60_000))
    docs = spark.createDataFrame([(1, text, "pl"), (2, text, "en"), (3, text, None), (4, long, "en-GB")],
                                 "doc_id long, text string, lang string")
    kept = dict(judge_quality(docs, lang="lang").select("doc_id", "kept").collect())
    assert kept == {1: True, 2: False, 3: False, 4: True}
