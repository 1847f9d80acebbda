"""Near duplicates, packing, languages, vectors, archives and pages against plain versions on made-up rows."""

import hashlib
import os
import random
import time
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattlake.llm import byte_language_id, page_extraction, url_rules, vector_search, warc_archive
from wattlake.llm.queries import URL_RULES, tokenizer_json
from wattlake.llm.sequence_packing import TextEncoder, best_fit, empty_bins, pack_pieces, token_pieces
from wattlake.llm.shingle_join import may_link, near_duplicates, token_bits, without_near_duplicates
from wattlake.sources.workspace import run_folder


def _near_copies():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(1000, None), (1001, ""), (1002, "\n "), (1003, "a b"), (1004, "A  b"), (1005, "a b c")]
    for group in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([6, 9, 14, 30, 80, 250]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    return rows


def _plain_components(rows):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


def test_near_duplicates_match_all_pairs(spark):
    rows = _near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    expected = _plain_components(rows)
    assert found == expected
    kept = without_near_duplicates(docs.union(docs.limit(3)).withColumn("size", F.lit("x")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root for _, root in expected.values()})


@pytest.mark.parametrize("length", [40, 260])
def test_many_copies_around_the_threshold(spark, length):
    """One large group whose members link with its centre, with each other only, or just miss every link (made up)."""
    rng = random.Random(length)
    words = [f"w{i}" for i in range(length)]
    rows = []
    for doc in range(220):
        copy = list(words)
        for _ in range(rng.randint(0, 1 + length // 22)):
            copy[rng.randrange(length)] = rng.choice(["one", "two"])
        rows.append((doc, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = _plain_components(rows)
    assert len({root for _, root in expected.values()}) > 5
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_bits_rule_out_only_pairs_that_differ_too_much():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for _ in range(2000):
        size, other_size = rng.integers(1, 600, 2)
        common = rng.integers(0, min(size, other_size) + 1) if rng.random() < 0.5 else int(0.9 * min(size, other_size))
        tokens = rng.integers(0, 2**64, size + other_size - common, dtype=np.uint64)
        one, other = tokens[:size], tokens[size - common:]
        linked = 100 * common >= 75 * len(tokens)
        possible = may_link(token_bits(one), len(one), token_bits(other), len(other))
        assert possible or not linked
        ruled_out += not possible
        assert common > size / 2 or size < 20 or not possible
    assert ruled_out > 1000


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json()


def test_fast_encoding_equals_the_tokenizer(tokenizer):
    encoder, rng = TextEncoder(tokenizer), random.Random(6)
    alphabet = [chr(c) for c in (*range(0x250), 0x2019, 0x4E2D, 0x1F600)] + list(" \n\tab's1,") * 30
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 15)))
        assert encoder.ids(text).tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_complete(spark, tokenizer):
    rows = [(1, None, 5), (2, "", 6), (3, "long text " * 3000, 7), (3, "long text " * 3000, 7)] + [(i, "some words " * (i % 90), 8) for i in range(4, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    packed = pack_pieces(token_pieces(docs, "text", tokenizer).persist()).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    encoder = TextEncoder(tokenizer)
    for doc, text, _ in rows[:3] + rows[4:20]:
        pieces = packed[packed.doc_id == doc].drop_duplicates("piece").sort_values("piece")
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == [*encoder.ids(text or ""), 0]
        assert (pieces.length[1:] == 2048).all()
    assert pack_pieces(token_pieces(docs.where("false"), "text", tokenizer)).count() == 0


def test_local_search_empties_bins():
    lengths = np.random.default_rng(0).integers(600, 1100, 3000)
    start = best_fit(lengths, 2048)
    better = empty_bins(lengths, start, 2048)
    assert np.bincount(better, weights=lengths).max() <= 2048
    assert better.max() < start.max()


def test_language_model_learns_and_marks_unknown(spark):
    rng = random.Random(7)
    parts = {"aa": ["lo", "mi", "ra"], "bb": ["sch", "tz", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang)
            for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, score string")
    model = byte_language_id.fit_language_model(docs.where("doc_id < 80"), "text", "score", "doc_id")
    found = {r.doc_id: r for r in byte_language_id.identify_languages(docs, "text", model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows)
    assert {found[i].lang_pred for i in (900, 901)} == {"und"}


def test_language_model_gradient():
    rng = np.random.default_rng(0)
    steps = rng.integers(0, 256, (5, 3))
    reader = byte_language_id.Direction.random(4, rng)
    reader.table, reader.recurrence = reader.table.astype(float), reader.recurrence.astype(float)
    trace: list = []
    reader.states(steps, trace)
    slopes = np.ones((5, 4, 3))
    gradient = reader.gradients(steps, trace, slopes)[1]
    base = reader.recurrence.copy()
    for at in [(0, 0), (5, 1), (11, 3)]:
        ends = []
        for sign in (1, -1):
            reader.recurrence = base.copy()
            reader.recurrence[at] += sign * 1e-2
            ends.append(float(reader.states(steps).sum(dtype=float)))
        assert abs((ends[0] - ends[1]) / 2e-2 - gradient[at]) < 1e-2


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(230)]
    odd = [(300, None), (350, [1.0, None]), (400, [float("nan")]), (450, [float("inf"), 1.0]), (None, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn(
        "vector", vector_search.whole_numbers(F.col("embedding")))
    found = vector_search.top_k(table, "vec_id", "vector", F.col("vec_id") % 50 == 0)
    expected = []
    for q, query in rows[::50]:
        best = sorted((-int(np.dot(np.array(query) * 256, np.array(v) * 256)), i) for i, v in rows if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.top_k(table.where("false"), "vec_id", "vector", F.lit(True)).count() == 0


def test_blocks_of_similar_vectors_are_skipped(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-200, 200, (16, 12))
    rows = [(i, (centres[i % 16] + rng.integers(-9, 10, 12)).tolist()) for i in range(1600)]
    stored = vector_search.build_blocks(spark.createDataFrame(rows, "id long, vector array<long>"), "id", "vector", 20).collect()
    blocks = [np.frombuffer(b["vectors"], "<i8").reshape(b["size"], b["dims"]) for b in stored]
    vectors = np.array([v for _, v in rows])
    scores = vectors[:50] @ vectors.T
    bounds = vector_search.block_bounds(vectors[:50], blocks)
    assert (bounds >= np.array([(vectors[:50] @ b.T).max(axis=1) for b in blocks]).T).all()
    assert (bounds < np.sort(scores, axis=1)[:, -6:-5]).mean() > 0.7


def test_archives_round_trip(spark):
    pages = [(1, "http://a.org/", "x" * 150), (2, None, "x" * 150), (3, "http://b.org", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u", "\r\n\r\nWARC/1.1\r\n é" * 200_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc_archive.archive_pages(spark, table, run_folder(spark, "warc"))
    chunks = warc_archive.read_chunks(archives, chunk_bytes=100_000).persist()
    bodies = {}
    for r in chunks.orderBy("record_id", "chunk").collect():
        bodies[r.record_id] = bodies.get(r.record_id, b"") + r.data
        assert hashlib.sha256(bodies[r.record_id]).hexdigest() == r.digest_so_far and len(r.data) <= 100_000
    found = {r.record_id: r for r in warc_archive.record_summary(chunks).collect()}
    for page, _, html in pages:
        body, r = (html or "").encode(), found[f"<urn:page:{page}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:1>") if page == 2 else ("response", None))
        assert bodies[r.record_id] == (b"" if page == 2 else body)


def test_url_rules(spark):
    urls = {"http://A.Example.ORG/es/1": "example.org/es/", "http://example.org/en/12?x": "example.org/en/1", "x://shop.com/fr/": "com/fr/",
            "http://notcom/fr/": None, "http://b.org/x": "org/", "http://b.org": None, "nothing": None, "": None, None: None}
    table = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    rows = {r.url: r for r in url_rules.judge_urls(table, "url", URL_RULES).collect()}
    assert {u: r.rule for u, r in rows.items()} == urls
    assert rows["http://A.Example.ORG/es/1"].host == "a.example.org" and rows[None].host == rows["nothing"].path == ""
    assert all(r.verdict in ("allow", "block") for r in rows.values())
    mined = url_rules.mine_rules(spark.createDataFrame(
        [(["ads", "x"], "block"), (["ads", "y"], "block"), (["news", "y"], "allow"), (None, "allow"), (["x"], None)],
        "tokens array<string>, verdict string"), "tokens", "verdict")
    assert ([["ads"]], "block") in [(r.antecedent, r.verdict) for r in mined.collect()]


def _plain_rules(rows, support, confidence):
    """The narrowest sure rules on token sets, from every combination of tokens."""
    tokens = sorted({t for held, _ in rows for t in held})
    sure = {}
    for size in range(1, len(tokens) + 1):
        for wanted in combinations(tokens, size):
            verdicts = [v for held, v in rows if set(wanted) <= set(held)]
            for verdict in set(verdicts):
                share = verdicts.count(verdict) / len(verdicts)
                if verdicts.count(verdict) < support * len(rows) or share < confidence:
                    continue
                if not any(set(w) < set(wanted) and v == verdict and s >= share for (w, v), s in sure.items()):
                    sure[wanted, verdict] = share
    return {(wanted, verdict, round(share, 9)) for (wanted, verdict), share in sure.items()}


@pytest.mark.parametrize("seed", range(3))
def test_mined_rules_equal_a_search_of_all_combinations(spark, seed):
    rng = random.Random(seed)
    rows = [([t for t in "abcde" if rng.random() < 0.5], rng.choice(("allow", "block"))) for _ in range(25)]
    rows = [(held + ["f"] * ("a" in held), "block" if {"b", "c"} <= set(held) else verdict) for held, verdict in rows]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), "tokens", "verdict", 0.1, 0.7)
    found = {(tuple(sorted(wanted)), r.verdict, round(r.confidence, 9)) for r in mined.collect() for wanted in product(*r.antecedent)}
    assert found == _plain_rules(rows, 0.1, 0.7)


def test_urls_that_share_many_tokens(spark):
    shared = "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    urls = [f"http://a.example.org/es/{shared}/{i}" for i in range(200)] + [f"http://b.net/{shared}", "http://b.net/partaa", "http://b.net/other"]
    judged = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", URL_RULES)
    verdicts = {r.url: (r.rule, r.verdict) for r in judged.collect()}
    assert len(verdicts) == judged.count() == len(urls)
    assert [verdicts[u] for u in urls[-3:]] == [(None, "block"), (None, "block"), (None, "allow")]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc_archive.archive_pages(spark, pages, run_folder(spark, "warc"))
    for result in (url_rules.judge_urls(pages, "url", URL_RULES), page_extraction.extract_text(pages), warc_archive.read_chunks(archives)):
        assert result.count() == 0


def test_page_text(spark):
    framed = "<nav>Menu</nav><article><h1>T&amp;C</h1><p>a <b>b\n c<br>d<p>e</article><div class='comments'>no</div><script>'<p>x'</script>"
    assert page_extraction.text_blocks(framed) == (["T&C", "a b c d", "e"], True)
    open_pages = [(i, f"http://h.org/p/{i}", f"<div>Site name</div><div>Story {i}</div><div>All rights</div>") for i in range(3)]
    table = spark.createDataFrame([(9, None, None), (8, "u", framed), *open_pages], "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_extraction.extract_text(table).collect()}
    assert found[9] == "" and found[8] == "T&C\n\na b c d\n\ne"
    assert all(f"Story {i}" in found[i] for i in range(3))
    assert page_extraction.without_frame(["Site", "Story 1", "End"], ["Site", "Story 2", "End"]) == ["Story 1"]
    assert "TOKENIZER_DIR" in os.environ


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}</body>", "<div class='layout sidebar-right'>{}</div>", "<form id='page'><nav>Menu</nav>{}</form>",
    "<div class='widget'><nav>Menu</nav>{}</div><p>End</p>", "<main><h1>Top</h1><div class='notice'>{}</div></main>",
    "<html><head><meta charset='utf-8'><body>{}", "{}<aside><article>A longer text about something else</article></aside>"])
def test_no_article_is_taken_for_frame(page):
    article = "<article><h2 id='search'>Search</h2><section id='related-work'>Earlier work</section><div class='share'>Send</div></article>"
    blocks, named = page_extraction.text_blocks(page.format(article))
    assert named and [b for b in blocks if b != "Top"] == ["Search", "Earlier work"]


def test_form_around_a_page_without_article():
    page = "<form><div class='menu'>Home</div><p>What the page is about</p></form><p>End</p>"
    assert page_extraction.text_blocks(page) == (["What the page is about", "End"], False)


WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge".split()


def _site(stories):
    """Pages without article markup: 15 lines of frame around three of a story (made up)."""
    frame = [f"<div>Menu {w}</div>" for w in WORDS] + ["<div>Terms</div>", "<div>Contact</div>", "<div>Imprint</div>"]
    return ["".join([*frame[:12], *(f"<div>The {part} of {story}</div>" for part in ("rise", "life", "end")), *frame[12:]]) for story in stories]


def test_long_frames_and_copies(spark):
    pages = [(i, f"http://h.org/{i // 3}?copy={i % 3}", page) for i, page in enumerate(p for p in _site(WORDS[:4]) for _ in range(3))]
    pages += [(50 + i, f"http://alone.org/a?{i}", _site(["moss"])[0]) for i in range(2)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n\n") for r in page_extraction.extract_text(table).collect()}
    assert all(found[i] == [f"The {part} of {WORDS[i // 3]}" for part in ("rise", "life", "end")] for i in range(12))
    assert len(found[50]) == len(found[51]) == 18


def test_copies_with_a_changed_line_keep_their_article():
    frame, story = ["Menu", "Terms", "Contact"], ["A long story about the sea", "and all who sailed on it"]
    page, copy, other = [*frame, *story, "Seen by 10"], [*frame, *story, "Seen by many"], [*frame, "Something else entirely"]
    assert page_extraction.without_frame(page, copy, other) == [*story, "Seen by 10"]


def test_neighbours_reach_over_task_borders(spark):
    """Each page is alone in its task or among copies of itself."""
    stories = [story for story in WORDS[:4] for _ in range(4)]
    pages = [(i, f"http://h.org/{i:02}", page) for i, page in enumerate(_site(stories))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {r.page_id: r.text.split("\n\n") for r in page_extraction.extract_text(table).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {i: [f"The {part} of {story}" for part in ("rise", "life", "end")] for i, story in enumerate(stories)}


def _articles(host, lines_of_pages):
    """Pages whose markup names the article (made up)."""
    return [(f"http://{host}/{i:02}", f"<nav>Menu</nav><article>{''.join(f'<p>{line}</p>' for line in lines)}</article>")
            for i, lines in enumerate(lines_of_pages)]


def test_articles_lose_what_most_of_the_site_shares_at_their_ends(spark):
    stories = [[f"Title {w}", "Summary", f"How {w} came to the north", f"And how {w} left it again"] for w in WORDS]
    notice = ["Subscribe to our letter", "Share this"]
    pages = _articles("notices.org", [["News", *story, *notice] for story in stories[:-1]] + [["News", *notice]])
    pages += _articles("small.org", [[*story, *notice] for story in stories[:3]])
    pages += _articles("quotes.org", [[*story, "A proverb"] if i in (4, 5, 6, 7, 8) else story for i, story in enumerate(stories)])
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = [r.text.split("\n\n") for r in page_extraction.extract_text(table).orderBy("page_id").collect()]
    assert found[:11] == stories[:11] and found[11] == ["News", *notice]
    assert found[12:15] == [[*story, *notice] for story in stories[:3]]
    assert found[15:] == [[*story, "A proverb"] if i in (4, 5, 6, 7, 8) else story for i, story in enumerate(stories)]


def test_versions_of_an_article_keep_its_text(spark):
    story = ["A long story about the sea", "and all who sailed on it", "Some came back"]
    pages = _articles("versions.org", [[*story, f"Told by {w}"] for w in WORDS])
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n\n") for r in page_extraction.extract_text(table).collect()}
    assert found == {i: [*story, f"Told by {w}"] for i, w in enumerate(WORDS)}


def test_languages_without_examples_and_in_large_numbers(spark):
    docs = spark.createDataFrame([(i, f"some text {i}", f"l{i % 210}") for i in range(420)], "doc_id long, text string, lang string")
    nothing = byte_language_id.fit_language_model(docs.where("false"), "text", "lang", "doc_id")
    found = byte_language_id.identify_languages(docs.limit(3), "text", nothing).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 3
    many = byte_language_id.fit_language_model(docs, "text", "lang", "doc_id")
    assert len(many.languages) == 210
    assert byte_language_id.identify_languages(docs, "text", many).where("score > 0").count() == 420


def test_texts_that_share_an_id_keep_their_links(spark):
    one, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    rows = [(1, one), (5, one), (5, other), (7, other + " end"), (8, "something else"), (9, other)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (5, 1), (5, 1), (7, 1), (8, 8), (9, 1)]


def test_packed_corpus_holds_tokens_of_every_copy(spark, tokenizer):
    docs = spark.createDataFrame([(i, "web", f"Text number {i}. " * 20) for i in range(4)], "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    rows = corpus_pipeline.pack(spark, mixed, "").collect()
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows) > 4
    encoder = TextEncoder(tokenizer)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*encoder.ids(f"Text number {r.doc_id}. " * 20), 0] for r in rows)


def test_one_worker_tokenises_and_packs(spark, tokenizer):
    docs = spark.createDataFrame([(i, 0, "some words " * (i % 90)) for i in range(200)], "doc_id long, copy int, text string")
    packed = corpus_pipeline.pack(spark, docs, "")
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert packed.dtypes == pack_pieces(token_pieces(docs, "text", tokenizer), in_place=True).dtypes
    assert packed.count() == 200


def test_local_search_tries_every_bin_and_pair():
    lengths = np.random.default_rng(11).integers(400, 900, 300)
    better = empty_bins(lengths, best_fit(lengths, 2048), 2048)
    assert np.bincount(better, weights=lengths).max() <= 2048 and better.max() + 1 <= 101


def test_pieces_packed_in_place_fill_as_many_sequences(spark):
    draw = random.Random(8)
    lengths = [draw.randrange(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece long, length long").repartition(3)
    rows = pack_pieces(pieces, capacity=100, group_pieces=400, in_place=True).collect()
    assert sorted(r["piece"] for r in rows) == list(range(3000))
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(held))]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 100
    dealt = pack_pieces(pieces, capacity=100).select("sequence_id").distinct().count()
    assert len(sequences) <= 1.02 * dealt


@pytest.mark.parametrize("body, blocks", [
    ("<p title=it's>Hello</p><p>that's more</p><p>last</p>", ["Hello", "that's more", "last"]),
    ("<p title=it's>Hello</p>", ["Hello"]),
    ("<!--><p>Hi</p><!-- x --><p>there</p>", ["Hi", "there"]),
    ("<p title = 'a > b' data-x=\"c > d\">One</p><p a='>two</p>", ["One", "two"]),
])
def test_quotes_open_values_only_after_an_equals_sign(body, blocks):
    found, _ = page_extraction.text_blocks(f"<article>{body}</article>")
    assert found == blocks


def _longest_common(left, right):
    lengths = [0] * (len(right) + 1)
    for x in left:
        row = [0]
        for j, y in enumerate(right):
            row.append(lengths[j] + 1 if x == y else max(lengths[j + 1], row[j]))
        lengths = row
    return lengths[-1]


def test_common_lines_are_as_many_as_can_be():
    rng = random.Random(4)
    for _ in range(500):
        left, right = ([str(rng.randint(0, 4)) for _ in range(rng.randint(0, 14))] for _ in range(2))
        found = sorted(page_extraction.common_lines(left, right))
        rest = iter(right)
        assert len(found) == _longest_common(left, right) and all(left[i] in rest for i in found)


def test_long_pages_take_time_in_proportion():
    started = time.process_time()
    blocks, _ = page_extraction.text_blocks("<article>" + "<p>a <b>b</b>" * 100_000)
    assert blocks == ["a b"] * 100_000
    equal = ["line"] * 20_000
    assert len(page_extraction.common_lines(["x", *equal], [*equal, "x"])) == 20_000
    assert time.process_time() - started < 20
