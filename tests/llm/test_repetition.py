"""Repeated passages and periodic runs equal brute-force versions on small texts."""

import random
from collections import Counter

import pytest

from wattlake.llm.periodic_runs import collapse_runs, find_runs
from wattlake.llm.repeated_passages import front_code, front_decode, merge_runs, remove_repeats


def repeats_removed(texts, length):
    """What is left of every text, and its longest removed spans."""
    held = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if held[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        begins = [i for i in sorted(gone) if i - 1 not in gone]
        ends = [i + 1 for i in sorted(gone) if i + 1 not in gone]
        yield list(zip(begins, ends)), bytes(b for i, b in enumerate(t) if i not in gone)


def runs_of(words, least=6, exponent=4):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(least, exponent * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def passages(seed, alphabet, count):
    """Made-up texts that share passages, some within one text."""
    draw = random.Random(seed)
    pool = ["".join(draw.choices(alphabet, k=draw.randrange(20, 90))) for _ in range(8)]
    return ["".join(draw.choice([draw.choice(pool), "".join(draw.choices(alphabet, k=draw.randrange(1, 40)))])
                    for _ in range(draw.randrange(6))) for _ in range(count)]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh \n", "äöé–x"])
def test_repeats_equal_brute_force(spark, alphabet):
    texts = [*passages(len(alphabet), alphabet, 60), None, "", "a" * 200, "ab" * 70, "short", "twice" * 12, "twice" * 12]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(5)
    got = {r["doc_id"]: ([(s["begin"], s["end"]) for s in r["spans"]], bytes(r["kept"])) for r in remove_repeats(docs, length=40).collect()}
    want = repeats_removed([(t or "").encode() for t in texts], 40)
    assert got == dict(enumerate(want))


def test_repeats_of_odd_rows(spark):
    long = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, long), (None, long), (1, long), (1, long[::-1]), (None, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in remove_repeats(docs, length=32).collect())
    assert got == [(0, 0, 0), (0, len(long), 0), (0, len(long), 0), (1, len(long), 0), (1, len(long), len(long))]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_front_coded_runs_merge_in_order():
    draw = random.Random(1)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randrange(12))) for _ in range(draw.randrange(30))) for _ in range(11)]
    merged = list(merge_runs([((n, s, i) for n, s in front_decode(*front_code(run))) for i, run in enumerate(runs)]))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    for (_, one, _), (shared, other, _) in zip(merged, merged[1:]):
        assert one[:shared] == other[:shared] and (one[shared:shared + 1] != other[shared:shared + 1] or one == other)
    assert list(merge_runs([])) == []


def periodic_texts(seed):
    """Made-up word sequences with stretches that repeat, one inside the other."""
    draw = random.Random(seed)
    for _ in range(250):
        size, kinds = draw.choice([0, 1, 7, 40, 200, 700, 700]), draw.choice([1, 2, 3, 60, 60])
        words = [str(draw.randrange(kinds)) for _ in range(size)]
        for _ in range(draw.randrange(4)):
            if size > 8:
                start, period = draw.randrange(size), draw.randrange(1, size // 4)
                for i in range(start + period, min(size, start + draw.randrange(3 * period, 9 * period + 1))):
                    words[i] = words[i - period]
        yield words


def test_runs_equal_brute_force(spark):
    texts = list(periodic_texts(3))
    docs = spark.createDataFrame([(i, " \n\t".join(words) + " ", 0) for i, words in enumerate(texts)], "doc_id long, text string, runs int")
    found = 0
    for row in collapse_runs(docs).collect():
        words = texts[row["doc_id"]]
        runs = runs_of(words)
        found += sum(period >= 8 for _, _, period in runs)
        assert [tuple(r) for r in row["runs"]] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert found > 20


def test_runs_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a a a a a a"), (1, None), (1, None), (2, " \n"), (3, "é x " * 8)], "doc_id long, text string")
    got = sorted(((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()))
    assert got == [(0, [(0, 6, 1)], "a"), (1, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 8, 1)], "é x")]
    assert collapse_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_runs(None, 10, exponent=2)
