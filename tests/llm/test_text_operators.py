"""Scoring, extraction and license scans on made-up texts."""

from importlib.resources import files

import time

import numpy as np
import pytest

from reelscope.llm import licenses, main_text, quality, toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("You 1D10T, 3rd wоrthless! cl0wn") == " you idiot 3rd worthless clown "
    assert toxicity.fold(None) == toxicity.fold(" \n") == "  "


def test_disguised_words_meet_their_entries():
    words = toxicity.Lexicon(((" ass ", 5.0), (" b4 ", 5.0), (" idiot", 5.0), (" shit ", 5.0)))
    once = toxicity.density("idiot", words)
    for text in ("1d10t", "$h1t", "a$$", "a55!", "b4", "idi0t5", "an 1diot"):
        assert toxicity.density(text, words) == once > 0, text
    assert toxicity.density("455 $5 4.5", words) == 0.0


def test_exceptions_spare_a_match():
    words = toxicity.Lexicon(((" scum", 5.0),), exceptions=(" scumble ",))
    assert toxicity.density("a scumble of paint", words) == 0.0 < toxicity.density("you scum", words)


def test_many_exceptions_equal_a_pairwise_check():
    lexicon = toxicity.Lexicon((("ab", 1.0), ("ba", 2.0), ("a a", 4.0)), ("aba", " ab a", "b ab"))
    rng = np.random.default_rng(5)
    for _ in range(200):
        text = "".join(rng.choice(list("ab "), 60))

        def spans(phrase):
            return [(i, i + len(phrase)) for i in range(len(text)) if text.startswith(phrase, i)]
        spared = [s for phrase in lexicon.exceptions for s in spans(phrase)]
        expected = sum(w for phrase, w in lexicon.weights for a, b in spans(phrase) if not any(c <= a and b <= d for c, d in spared))
        assert toxicity._weight(text, lexicon) == expected


def test_toxicity_learns_and_scores(spark):
    # Made-up labels: texts with the invented word "grobnik" count as toxic.
    rows = [(i, f"plain words number{i % 50} here" + " grobnik" * (i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "grobnik")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = toxicity.toxicity(docs, labels).toPandas()
    assert len(got) == 403 and (got[got.doc_id < 400].sort_values("doc_id").predicted.to_numpy() == [y for *_, y in rows]).all()
    assert (got[got.doc_id >= 900].predicted == 0).all() and got.score.between(0, 1).all()
    assert (toxicity.toxicity(docs, labels.limit(0)).toPandas().predicted == 0).all()


def test_grades_are_ordered(spark):
    # Made-up grades: 0 shouted, 1 with signs, 2 plain.
    forms = (str.upper, lambda t: t.replace(" ", "% "), str)
    docs = spark.createDataFrame(
        [(i, forms[i % 3](f"some words about topic{i} in a sentence"), "x") for i in range(300)] + [(400, None, "x"), (401, " ", "x")],
        "doc_id long, text string, expected string")
    graded = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(5, None)], "doc_id long, grade int")
    model = quality.train_grades(docs, graded)
    assert (np.diff(model.thresholds) > 0).all()
    got = quality.grade_texts(docs, model).toPandas().set_index("doc_id")
    held = got.loc[200:299]
    assert (held.expected_grade.round() == held.index % 3).mean() > 0.95
    assert got.loc[[400, 401], "pass_chance"].tolist() == [0, 0]
    assert (quality.grade_texts(docs, quality.train_grades(docs, graded.limit(0))).where("doc_id < 300").toPandas().pass_chance == 1).all()


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = main_text.Labeller()
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, mask = main_text.padded([rng.random((4, main_text.INPUTS)), rng.random((2, main_text.INPUTS))])
    y = rng.integers(0, 2, mask.shape).astype(float)

    def loss():
        p = model.chance(x, mask)
        return -(np.where(y == 1, np.log(p), np.log(1 - p)) * mask).sum() / mask.sum()
    grad = model.gradients(x, mask, y)
    for name in ("xf", "hf", "cb", "hb", "out"):
        at = np.unravel_index(np.abs(grad[name]).argmax(), grad[name].shape)
        step = 1e-2
        model.p[name][at] += step
        up = loss()
        model.p[name][at] -= 2 * step
        assert abs((up - loss()) / (2 * step) - grad[name][at]) < 0.02 * abs(grad[name][at]) + 1e-5
        model.p[name][at] += step


def test_main_text_of_a_cluttered_page(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site name</header>
      <nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head &amp; tail</h1><p>First <b>bold</b>\n  line of the story, with more words in it.<p>Second&nbsp;one is here too, and it goes on.
      </article><aside class="sidebar"><p>Related</p></aside><section class="comments"><p>Nice post</p></section><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(pages, main_text.train_labeller(pages)).collect()}
    assert got[1].text == "Head & tail\n\nFirst bold line of the story, with more words in it.\n\nSecond one is here too, and it goes on."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""


def test_licenses(spark):
    filler = "the work of this and that is in a text with any words " * 20
    rows = [(1, filler + "Released under the MIT License."), (2, filler), (3, None),
            (4, "Licensed under the Apache License, Version 2.0.\n" * 3 + filler),
            (5, "This work was licensed under the GNU General Public License, version 3."), (6, "released from the license office")]
    got = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "MIT", 2: None, 3: None, 4: "Apache-2.0", 5: "GPL-3.0", 6: None}


def test_block_vectors_use_whole_texts_and_keep_names_apart():
    def vector(name, text="some words"):
        return main_text.vectors([main_text.Block(("<div", name), text, 0)])[0]
    for name, other in (("text", "social"), ("news", "widget"), ("intro", "ads")):
        assert (vector(name) != vector(other)).any(), (name, other)
    assert (vector("post", "word " * 500 + "end") != vector("post", "word " * 500 + "cookies")).any()


def test_main_text_in_unknown_layouts(spark):
    # Made-up pages: stories and what surrounds them use different words.
    rng = np.random.default_rng(4)
    story, around = ("river stone walked evening village carried the old garden, bread. window quiet".split(),
                     "subscribe cookies login share follow newsletter accept offer click account menu sale".split())

    def say(words, n):
        return " ".join(rng.choice(words, n))
    known = [(i, "u", f"<body><nav>{say(around, 9)}</nav><article><p>{say(story, 60)}</article><footer>{say(around, 20)}</footer>") for i in range(60)]
    model = main_text.train_labeller(spark.createDataFrame(known, "page_id long, url string, html string"))
    for name in ("text", "news", "intro", "prose", "copy-block", "zone7"):
        told = [say(story, n) for n in (30, 80, 45)]
        page = (f"<body><div class=topbar><p>{say(around, 12)}</p></div><div class='{name}'>" + "".join(f"<p>{t}</p>" for t in told)
                + f"</div><div class=teaserbox><p>{say(around, 15)}</p></div>")
        assert main_text.main_texts([page], model) == ["\n\n".join(told)], name


def test_license_names_and_versions_must_match():
    scan = licenses.Notices(*licenses.templates()).scan

    def names(text):
        return [n[0] for n in scan(text, 0.8)]
    assert names("Released under the GNU General Public License") == ["GPL-1.0-or-later"]
    assert names("Released under the BSD License") == ["LicenseRef-BSD"]
    assert names("Licensed under CC BY 3.0") == ["CC-BY-3.0"] and names("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0"]
    assert names("Licensed under the Apache License, Version 2.0 or the MIT License, at your option.") == ["Apache-2.0", "MIT"]
    assert names("Licensed under the MIT License or the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert names("Released under the MIT License. " + "other words " * 50 + "Licensed under CC BY-SA 4.0.") == ["MIT", "CC-BY-SA-4.0"]
    assert names("Licensed under CC BY 4.0. Mit besten Grüßen") == ["CC-BY-4.0"]
    assert names("SPDX-License-Identifier: MPL-2.0") == ["MPL-2.0"]


def test_short_license_forms():
    scan = licenses.Notices(*licenses.templates()).scan
    for text, license in {
        "License: MIT": "MIT", "## License\n\nMIT\n": "MIT", "This project is MIT licensed.": "MIT", "The MIT License (MIT)": "MIT",
        "Apache License, Version 2.0": "Apache-2.0", "Licence: GPLv3": "GPL-3.0"}.items():
        assert [n[0] for n in scan(text, 0.8)] == [license], text
    for text in ("She studied at MIT and got a license. MIT professors agreed.", "the license MIT gave", "License: see the file", "MIT"):
        assert not scan(text, 0.8), text


def test_full_license_texts_are_told_apart():
    notices, texts = licenses.templates()
    scan = licenses.Notices(notices, texts).scan
    for f in (files("reelscope.llm") / "license_texts").iterdir():
        whole = f.read_text("utf-8")
        found = scan("some words before it " * 9 + whole.replace(" any ", " each ") + "and after it " * 9, 0.8)
        assert f.name[:-4] in [n[0] for n in found if n[1] > 0.9], (f.name, found)
        assert {n[0] for n in found} <= {f.name[:-4]}, (f.name, found)


def test_alignment_is_rising():
    assert licenses.align("a x b y c".split(), "a b c".split()) == [(0, 0), (2, 1), (4, 2)]
    assert licenses.align("c b a".split(), "a b c".split()) in ([(0, 2)], [(1, 1)], [(2, 0)])


STORY = ["The river rose in the night, and by morning it had reached the old mill.", "Nobody in the village had seen it so high before.",
         "They carried what they could up the hill and waited for the rain to end."]


def _made_up_page(before: str = "", body: str = "<body>", article: str = "<article>", form: bool = False) -> str:
    """A made-up page with a menu, an article and a footer."""
    told = "<h1>The flood</h1>" + "".join(f"<p>{t}</p>" for t in STORY)
    inside = (f"{before}<header>My site</header><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>"
              f"{article}{told}</article><aside class=sidebar><p>Most read</p></aside><footer>Copyright us</footer>")
    return f"<html>{body}{f'<form id=aspnetForm action=/>{inside}</form>' if form else inside}"


@pytest.fixture(scope="module")
def page_labeller(spark, sf_medium):
    return main_text.train_labeller(spark.read.parquet(f"{sf_medium}/pages.parquet"))


@pytest.mark.parametrize("page", [
    _made_up_page(), _made_up_page("<svg-icon name=menu></svg-icon>"), _made_up_page("<svg/><svg width='1' />"),
    _made_up_page("<svg><text>Logo</text></svg>"), _made_up_page(body='<body class="header-fixed sidebar-right">'),
    _made_up_page(article='<article class="post share-enabled tag-news comments-open">'), _made_up_page(form=True),
    _made_up_page('<img alt="a > b"><p title=">">')])
def test_article_is_whole_whatever_wraps_it(page_labeller, page):
    assert main_text.main_texts([page], page_labeller) == ["\n\n".join(["The flood", *STORY])]


@pytest.mark.parametrize("broken", ['<a "', "<a x='", "<!", "<div>", "<svg ", "<p class=\"", "</", "<"])
def test_broken_markup_takes_time_in_proportion(broken):
    begun = time.process_time()
    main_text.blocks(broken * (1_000_000 // len(broken)))
    assert time.process_time() - begun < 30
