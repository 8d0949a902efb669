"""Trained operators: held-out accuracy on the corpus tables, and odd rows made up here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barwise.llm import jobs
from barwise.llm.html_extraction import learn_labeller, main_text, marked_labels, page_blocks
from barwise.llm.language_id import language_of, learn_languages
from barwise.llm.toxicity import learn_toxicity, with_features


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_language_of_held_out_documents(spark):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(folder("sf0.01/documents.parquet")).collect()}
    held = [r for r in jobs.language_id(spark, folder("sf0.01")).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) > 0.95 * len(held)


def test_language_of_odd_texts(spark):
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 34 !", None), (4, "½ ² ①", None)], "doc_id long, text string, lang string")
    assert learn_languages(odd) is None
    trained = learn_languages(spark.createDataFrame([(1, "ab ab", "x"), (2, "zz zz", "y")], odd.schema), steps=50)
    for network in (None, trained):
        assert {tuple(r.f) for r in odd.select(language_of(F.col("text"), network).alias("f")).collect()} == {("und", 0.0)}


def test_toxicity_of_held_out_documents(spark):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(folder("sf0.1/labels.parquet")).collect()}
    rows = [r for r in jobs.toxicity(spark, folder("sf0.1")).collect() if r.held_out and r.doc_id in toxic]
    bad, good = ([r.score for r in rows if toxic[r.doc_id] == label] for label in (1, 0))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert wins > 0.95 * len(bad) * len(good)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "You IDIOT, 1d1ot", "y")], "doc_id long, text string, words string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    for known, score in ((labels, 1.0), (labels.limit(0), 0.0)):
        lexicon, model = learn_toxicity(docs, known)
        rows = model.score(with_features(docs, lexicon)).collect()
        assert [r.score for r in rows] == [score, score]
    row = with_features(docs, []).where("document.doc_id = 2").first()
    assert row.insults > 0 and row.aimed > 0 and row.revealed > 0 and row.document.words == "y"


def test_main_text(spark):
    # Pages made up for this test.
    page = (
        "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld<br>line.<p>Second"
        "\n  one.</p><form><label>Mail</label></form><div id=comments><p>Nice post!</p></div></article><footer>&copy; 2020</footer>"
    )
    odd = [None, "", "no tags at all", "<p>", page.replace("article", "section"), page]
    table = spark.createDataFrame([(i, h, "u") for i, h in enumerate(odd)], "page_id long, html string, text string")
    labeller = learn_labeller(spark.read.parquet(folder("sf0.01/pages.parquet")))
    texts = [r.t for r in table.select("page_id", main_text(F.col("html"), labeller).alias("t")).orderBy("page_id").collect()]
    assert texts[0] == texts[1] == texts[3] == ""
    assert texts[5] == "A & B First bold line. Second one."
    assert texts[4] == texts[5]
    assert learn_labeller(table.where("page_id < 3")).weights.shape == (10, 2)


def test_main_text_under_layout_classes(spark):
    # Pages made up for this test.
    page = (
        "<html class='has-banner'><body id=top class='single no-sidebar'><nav class=menu><a href=/>Home</a></nav>"
        "<{0} class='post comments-open' id=share-7><h1>Title {1}</h1><p>First line {1}.</p><p>Second one.</p>"
        "<div class=comments><a href=/>Reply</a></div></{0}><footer>About us</footer></body></html>"
    )
    pages = [page.format(tag, i) for i in range(20) for tag in ("article", "main")]
    pages += [h.replace("<main", "<div class=with-sidebar><main").replace("</main>", "</main></div>") for h in pages]
    assert all(marked_labels(page_blocks(h)).tolist() == [0, 1, 1, 1, 0, 0] for h in pages)
    table = spark.createDataFrame([(h,) for h in pages], "html string")
    given = spark.read.parquet(folder("sf0.01/pages.parquet"))
    for labeller in (learn_labeller(table), learn_labeller(given)):
        texts = {r.t for r in table.select(main_text(F.col("html"), labeller).alias("t")).collect()}
        assert texts == {f"Title {i} First line {i}. Second one." for i in range(20)}


def test_blocks_after_an_open_head_and_with_formulas():
    # Pages made up for this test.
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>off</noscript><style>p{}</style>\n"
    for end in ("</head><body>", "<body>", "</head>", ""):
        for text in ("<p>One.</p>Two.", "One.<p>Two.", "<b>One.</b><div>Two.</div>"):
            assert [b[0] for b in page_blocks(head + end + text)] == ["One.", "Two."]
    formula = (
        "<math><semantics><mrow><mi>x</mi><mo>=</mo><msup><mn>2</mn><mi>n</mi></msup></mrow>"
        "<annotation encoding='application/x-tex'>x=2^n</annotation></semantics></math>"
    )
    assert [b[0] for b in page_blocks(f"<article><p>Let {formula} hold.</p><p>So.</p></article>")] == ["Let x=2n hold.", "So."]


def test_comments_and_asides_inside_an_article(spark):
    # A page made up for this test.
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h1>A title.</h1><p>The first paragraph is long enough to be read.</p>"
        "<aside><h3>About us</h3><p>We write about things every day of the week.</p></aside><p>The second one is, too.</p>"
        "<section class=comments><h3>3 comments</h3><div><p>I liked this a lot, thank you for writing it.</p></div>"
        "<div><p>Me too! It was very long and very good.</p></div><p>No, I don't agree with any of you.</p></section></article>"
    )
    table = spark.createDataFrame([(page,)], "html string")
    text = main_text(F.col("html"), learn_labeller(spark.read.parquet(folder("sf0.01/pages.parquet"))))
    assert table.select(text).first()[0] == "A title. The first paragraph is long enough to be read. The second one is, too."


def test_very_long_words_and_many_open_tags(spark):
    assert [b[0] for b in page_blocks("<div>" * 100_000 + "x" + "</p></span>" * 100_000 + "y")] == ["x", "y"]
    words = [("a" * 1_000_000,), ("1" * 1_000_000,), ("you f00l, h3llo 1a 2b2 3c3d x1",)]
    rows = with_features(spark.createDataFrame(words, "text string"), ["fool"]).collect()
    assert [r.disguised > 0 for r in rows] == [False, False, True]
