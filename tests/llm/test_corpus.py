"""Quality rules, classifier, mixing, page extraction, vector search and the whole pipeline on small made-up inputs."""

import random

import numpy as np
import pytest

from connwatch.llm import mixing, page_wrappers, quality_model, quality_rules, vector_search

GOOD = "The committee met on Monday and agreed on a new plan for the harbour. Work begins in spring."


def test_line_rules(spark):
    texts = [GOOD + "\nNobody spoke against it, though some had doubts.", "Home | News | Sport | Weather | Travel | Money | Work | Arts",
             "word " * 50, GOOD + "\nThis site uses cookies.", "", None, "too short."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert [rows[i]["kept"] for i in range(7)] == [True, False, False, True, False, False, False]
    assert rows[3]["kept_text"] == GOOD
    assert (rows[2]["n_words"], rows[2]["n_repeat_words"], rows[2]["word_chars"]) == (50, 50, 200)
    assert rows[1]["n_symbols"] == 7
    cleaned = quality_rules.clean_documents(docs.withColumn("kept", docs["text"]))
    assert cleaned.columns == ["doc_id", "text", "kept"]
    assert {r["doc_id"]: (r["text"], r["kept"]) for r in cleaned.collect()} == {0: (texts[0],) * 2, 3: (GOOD, texts[3])}
    assert quality_rules.clean_documents(docs.limit(0)).count() == 0


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 25))
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_classifier_is_right_on_held_out_documents(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        good = rng.random() < 0.6
        words = rng.choices(["the", "harbour", "plan", "agreed", "spring", "on", "new"], k=40)
        rows.append((i, " ".join(words) if good else "!! ".join(w.upper() for w in words)))
        labels.append((i, int(good)))
    rows += [(1000, ""), (1001, None)]
    docs, known = (spark.createDataFrame(rows, "doc_id bigint, text string"),
                   spark.createDataFrame(labels, "doc_id bigint, quality int"))
    truth = dict(labels)
    scored = quality_model.score_quality(docs, known).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    aside = [r for r in scored if r["held_out"] and r["doc_id"] in truth]
    assert len(aside) > 80
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in aside]) > 0.97
    assert {r["score"] for r in quality_model.score_quality(docs, known.limit(0)).collect()} == {0.5}


def expected_targets(sizes):
    """Raise all targets by weight and give what passes three times a source's size to the others, until none does."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        for s in over or list(open_):
            target[s] = 3 * sizes[s] if over else level * weight[s]
            open_.discard(s)
            left -= target[s]
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), rng.choices(["a", "b", "c", "é", None], [70, 20, 8, 1, 1])[0])
            for i in range(3000)] + [(5000, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    source_of, target, taken = {r[0]: r[2] for r in rows}, expected_targets(sizes), {}
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(target[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.03)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_thinly_spread_sources_meet_their_targets(spark):
    rows = [(i, "w " * 60, "thin" if i % 21 == 0 else "big") for i in range(6300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix_sources(docs, docs_per_shard=2).collect()
    thin = [r for r in found if r["doc_id"] % 21 == 0]
    assert thin[0]["target"] == 3 * 300 * 60
    assert sum(r["taken"] for r in thin) == pytest.approx(thin[0]["target"], rel=0.01)
    assert min(r["taken"] for r in thin) > 0
    assert sum(r["taken"] for r in found) == pytest.approx(6300 * 60, rel=0.01)


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(9)
    rows = [(g, f"s{i}", float(rng.randint(0, 1000)), rng.randint(0, 60)) for g in range(30) for i in range(6)]
    seats = {g: rows[g * 6][3] for g in range(30)}
    votes = spark.createDataFrame([(g, s, v, seats[g]) for g, s, v, _ in rows], "g int, source string, vote double, n int")
    found = {(r["g"], r["source"]): r["quota"] for r in
             mixing.sainte_lague(votes, "g", votes["n"].cast("bigint")).collect()}
    for g in range(30):
        own = [(s, v) for h, s, v, _ in rows if h == g]
        held = {s: 0 for s, _ in own}
        for _ in range(seats[g]):
            best = max(own, key=lambda x: (x[1] / (2 * held[x[0]] + 1), [-ord(c) for c in x[0]]))[0]
            held[best] += 1
        assert held == {s: found[g, s] for s, _ in own}


PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p {{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a><li>News</ul></nav><!-- <p>old</p> --><div class="cookie-notice"><p>We use cookies</div>
<{tag}><h2>Title {n}</h2><p>First &amp; <b>second</b>&nbsp;part<br>of {n}.<p>More{extra}</p><form>Name</form></{tag}>
<aside>Ad</aside><section id="comments-{n}"><p>Nice!</p></section><footer>&copy; us</footer><script>"<p>x</p>"</script>"""


def test_article_text_of_each_host(spark):
    pages = [(n, f"http://h{n % 2}.org/{n}", PAGE.format(n=n, tag=["article", "main"][n % 2], extra="<ul><li>a<li>b</ul>" * (n > 3)))
             for n in range(8)]
    odd = [(20, "http://h0.org/x", None), (21, None, "<p>Only text here, no article.</p>"), (22, "", ""), (23, "http://z", "<")]
    frame = spark.createDataFrame(pages + odd, "page_id bigint, url string, html string")
    rows = {r["page_id"]: r for r in page_wrappers.extract_text(frame).collect()}
    for n in range(8):
        text = f"Title {n}\nFirst & second part of {n}.\nMore" + "\na\nb" * (n > 3)
        assert (rows[n]["text"], rows[n]["n_chars"]) == (text, len(text))
    assert (rows[20]["text"], rows[22]["text"]) == ("", "")
    assert rows[21]["text"] == "Only text here, no article."
    assert page_wrappers.extract_text(frame.limit(0)).count() == 0


def texts_of(spark, htmls):
    rows = [(n, f"http://h.org/{n}", html) for n, html in enumerate(htmls)]
    found = page_wrappers.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_template_text_inside_articles_goes(spark):
    page = "<body><article id='{w}'><p>Story {w} is told here.</p><p>Share this story</p><p>By {w}</p></article>"
    words = ["one", "two", "three", "four", "five", "six"]
    assert texts_of(spark, [page.format(w=w) for w in words]) == [f"Story {w} is told here.\nBy {w}" for w in words]
    assert texts_of(spark, [page.format(w="one")] * 6) == ["Story one is told here.\nShare this story\nBy one"] * 6


@pytest.mark.parametrize("pages", [4, 6, 40])
def test_headings_that_articles_share_stay(spark, pages):
    page = ("<body><header><h1>Site</h1></header><article><header><h1>Title {n}</h1><p>Menu</p></header><p>Story {n} begins.</p>"
            "<h2>Background</h2><h3>In short</h3><p>It was {n}.</p><h2>What next</h2><p>Then {n} more, they say.</p>"
            "<h2>Services</h2><p>Share this story</p></article>")
    own = "Title {n}\nStory {n} begins.\nBackground\nIn short\nIt was {n}.\nWhat next\nThen {n} more, they say."
    fixed = "\nServices\nShare this story" if pages < page_wrappers.LEAST_PAGES else ""
    assert texts_of(spark, [page.format(n=n) for n in range(pages)]) == [own.format(n=n) + fixed for n in range(pages)]


def test_each_page_is_read_by_its_own_layout(spark):
    assert texts_of(spark, ["<article><p>A</p></article><p>x</p>", "<main><p>B</p></main>", "<div class=content><p>C</div>",
                            "<p>D</p>", "<article><nav>Menu</nav></article><main><p>E</p></main>"]) == list("ABCDE")


@pytest.mark.parametrize("around", ["<body class='no-sidebar'>{}", "<div class='content has-sidebar'>{}</div>",
                                    "<form action=/>{}</form>", "<div class='popup-ready'>{}</div>"])
def test_boilerplate_names_around_the_article(around):
    html = around.format("<article><p>The whole story.</p></article><div class=sidebar>Ad</div>")
    assert page_wrappers.article_blocks(page_wrappers.read_page(html))[1][0][1] == "The whole story."


def test_wrappers_do_not_grow_with_the_pages(spark):
    def longest(n):
        rows = [(f"http://h.org/{i}", f"<article><h2 id='{chr(97 + i % 26)}{chr(97 + i // 26)}'>T{i}</h2><p>Text {i}</p><p>Fixed")
                for i in range(n)]
        found = page_wrappers.infer_wrappers(spark.createDataFrame(rows, "url string, html string")).collect()
        return [len(r["wrapper"]) for r in found]
    assert longest(20) == longest(300) == [3]


def test_merged_wrappers_make_differences_optional():
    one, two = [[x, False] for x in ("<a", "+<p", "/<a")], [[x, False] for x in ("<a", "<h", "+<p", "/<a")]
    assert page_wrappers.merge(one, two) == [["<a", False], ["<h", True], ["+<p", False], ["/<a", False]]


@pytest.mark.parametrize("sizes", [{}, {"nodes_per_shard": 60, "queries_per_task": 20}])
def test_nearest_vectors(spark, sizes):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:160] = x[7]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] + [1.0] * 15), (3004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20, **sizes).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert len(found) == 75
    hits = 0
    for q, got in found.items():
        scores = x.astype(np.float64) @ x[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))).tolist() if i != q][:20]
        hits += len(set(order) & {v for v, _ in got})
        assert all(abs(scores[v] - s) < 1e-9 for v, s in got)
    assert hits / (20 * 75) >= 0.95
    assert [v for v, _ in found[100]] == [7, *range(101, 120)]
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0), 20).count() == 0


def test_pipeline_keeps_clean_documents_and_columns(spark, small):
    import corpus_pipeline
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.run(spark, small).count() > 100
