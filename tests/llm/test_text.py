"""License scan, languages, extraction, chat format, token counts and decontamination."""

from __future__ import annotations

import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from icuflow.llm import language, queries
from icuflow.llm.chat import format_conversations, format_turn, parse_turns, read_back
from icuflow.llm.decontamination import find_contamination
from icuflow.llm.html_text import AGREEMENT, PRIOR, article_elements, extract_text, main_text, marginals, parse_page, train_page_model
from icuflow.llm.language import identify_languages, train_language_model
from icuflow.llm.licenses import NOTICES, PHRASES, LicenseScanner, Notice, scan_licenses
from icuflow.llm.token_counts import PieceCounter, automaton, count_tokens
from tests.support import data_dir


def test_license_places_and_edits(spark):
    texts = {
        1: "Released under the MIT License. Again: UNDER THE MIT-LICENSE!",
        2: "This work is licenced under the GNU General Public Licence, version 3.",
        3: "Apache License, Version 2.0, CC BY-NC",
        4: "The mitten was under the license plate.",
        5: None,
        6: "filler " * 50_000 + "Releasd under the MIT licence",
        7: "Released under the BSD License",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    base = {i: [(p["label"], p["first_word"]) for p in r["phrases"]] for i, r in rows.items()}
    assert base == {1: [("mit", 1), ("mit", 6)], 2: [], 3: [("apache-2", 0), ("cc-by-nc", 5)], 4: [], 5: [], 6: [], 7: []}
    notices = {i: [(p["label"], p["first_word"], p["edits"]) for p in r["notices"]] for i, r in rows.items()}
    assert notices[2] == [("gpl-3", 3, 2)] and notices[6] == [("mit", 50_000, 2)] and not notices[4] + notices[5] + notices[7]
    assert rows[5]["n_words"] == 0 and rows[6]["n_words"] == 50_005


def test_edits_in_the_name_of_a_license():
    scanner = LicenseScanner(PHRASES, NOTICES, 0.08)

    def labels(text: str) -> list[tuple[str, int]]:
        ((_, _, _, hits),) = scanner(1, text.encode())
        return [(label, edits) for label, _, _, edits, _ in hits]

    assert labels("Permission is hereby granted, free of chage, to any person obtaining a copy") == [("mit", 1)]
    assert labels("Licensed under the Apche License, Version 2.0") == [("apache-2", 1)]
    assert labels("subject to the terms of the Mozila Public License") == [("mpl-2", 1)]
    assert labels("GNU Afero General Public License, GNU Leser General Public License") == [("agpl-3", 1), ("lgpl", 1)]
    assert labels("licensed under the GNU Genral Public License version 3") == [("gpl-3", 1)]
    assert labels("redistribution and use in source and binry forms with or without modification") == [("bsd", 1)]
    # Few edits away, but other licenses.
    assert labels("Released under the MPL license. Licensed under CC BY-ND 4.0. Licensed under the Elastic License, Version 2.0") == []
    for notice in NOTICES:
        assert labels(notice.text) == [(notice.label, 0)]


def test_other_versions_and_names_are_other_licenses():
    scanner = LicenseScanner(PHRASES, NOTICES, 0.08)

    def labels(text: str) -> set[str]:
        ((_, _, exact, hits),) = scanner(1, text.encode())
        return {hit[0] for hit in exact + hits}

    for text in (
        "Licensed under the GNU General Public License version 2", "Licensed under the GNU General Public License, version 2.3",
        "Licensed under the Apache License, Version 1.0", "Licensed under the Apache License, Version 1.1 ",
        "subject to the terms of the Mozilla Public License Version 1.1", "subject to the terms of the Mozilla Public License, v. 1.1",
        "Released under the MIT-0 license", "Released under the MITRE license", "GNU Affero General Public License, version 1",
    ):
        assert labels(text) == set(), text
    assert labels("subject to the terms of the Mozilla Public License, v. 2.0. Licensed under the Apache Licence, version 2.0") == {"mpl-2", "apache-2"}
    assert labels("Released under the MIT license 2024. GNU Affero General Public License version 3") == {"mit", "agpl-3"}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_search_equals_a_plain_scan_of_edit_distances():
    rng = random.Random(6)
    notice = Notice("x", "permission is granted to any person")
    scanner = LicenseScanner({}, (notice,), 0.1)
    for _ in range(150):
        letters = list(notice.text)
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randrange(2)] = rng.choice(["", "e", " ", "is"])
        words = ["an", "any", *"".join(letters).split(), "person", "to"]
        spans = [" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        least = min(edit_distance(notice.text, s) for s in spans if abs(len(s) - len(notice.text)) <= 3) if spans else 9
        ((_, _, _, hits),) = scanner(1, " ".join(words).encode())
        assert [hit[3] for hit in hits] == ([least] if least <= 3 else []), words


def test_every_one_of_many_adjacent_notices_is_found():
    scanner = LicenseScanner(PHRASES, NOTICES, 0.08)
    ((_, _, _, hits),) = scanner(1, b"Released under thi MIT license. Released under the MIT license. Released undr the MIT license.")
    assert [hit[:4] for hit in hits] == [("mit", 0, 4, 1), ("mit", 5, 9, 0), ("mit", 10, 14, 1)]
    ((_, words, exact, hits),) = scanner(2, b"released under thi mit license, under the mit license " * 20_000)
    assert words == 180_000 and [hit[1] for hit in hits] == [9 * i for i in range(20_000)]
    assert [hit[1] for hit in exact] == [9 * i + 5 for i in range(20_000)]


def test_languages_of_held_out_documents(spark):
    truth = queries.read(spark, data_dir("sf0.01"), "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, data_dir("sf0.01")).where("held_out").join(truth, "doc_id")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_sample_is_bounded_without_ids(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(language, "train_ftrl", lambda examples, classes: sizes.append(len(examples)) or np.zeros((language.BUCKETS + 1, classes)))
    for key in ("CAST(NULL AS LONG)", "id % 3"):
        docs = spark.range(3000).selectExpr(f"{key} AS doc_id", "concat('text ', id) AS text", "if(id % 2 = 0, 'en', 'de') AS lang")
        train_language_model(docs.union(docs.where("text = 'text 8'").crossJoin(spark.range(500)).drop("id")), per_language=50)
    assert all(50 <= size <= 80 for size in sizes), sizes  # four fifths of at most 100


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 34!", None), (5, "", "de")],
        "doc_id long, text string, lang string",
    )
    rows = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, train_language_model(docs)).collect()}
    assert rows[3] == rows[4] == rows[5] == ("und", 0.0) and rows[1][0] == "en" and rows[2][0] == "de"
    untaught = identify_languages(docs, train_language_model(docs.where("lang IS NULL"))).collect()
    assert {r["lang_pred"] for r in untaught} == {"und"}


# Made-up pages whose layouts differ from those that the model is trained on.
PAGES = [
    ("", ""),
    (None, ""),
    ("<p>Only a paragraph with &lt;some&gt; words &amp; signs, long enough to read.</p>",
     "Only a paragraph with <some> words & signs, long enough to read."),
    ("<body><header><h1>Site</h1></header><div id=content><h1>Title</h1><p>First   part<br>goes on <b>bo</b>ld.<p>Second part.</div>"
     "<div class='sidebar'><p>Other stories you may like to read today</p></div><form><p>Write to us</p></form></body>",
     "Title First part goes on bold. Second part."),
    ("<main><p>An article text of some length stands here.</p><section class=comments><p>I do not agree with this text at all, "
     "and I say so at length.</p><p>Me neither, it is a long story.</p></section></main><div class='cookie-notice'>We use cookies</div>",
     "An article text of some length stands here."),
    ("<article><ul><li>one<li>two</ul><script>var a='<p>no</p>'</script><aside>Advert</aside><p>three", "one two three"),
]


WRAPPERS = [
    "header-fixed", "nav-open", "sidebar-right", "sticky-nav", "menu-closed", "banner-top", "login-enabled", "headerStuck", "popup-free", "navy-menu-3",
    "page search-on", "widget", "comments-12 zzz",
]


@pytest.mark.parametrize("name", WRAPPERS)
def test_a_wrapper_may_have_any_name(name):
    text = "<h1>A title</h1><p>The first paragraph of a page, which has no article element.</p><p>And a second one of some length.</p>"
    around = "<div class='siteHeader'><p>Our site, the best there is</p></div>{}<div id=pageFooter><p>All rights reserved by us</p></div><textarea>Write here</textarea>"
    model = np.array(list(PRIOR.values())), AGREEMENT
    for page in (f"<div class='{name}'>{around.format(text)}</div>", around.format(f"<div class='{name}'><div>{text}</div></div>"), f"<form>{around.format(text)}</form>"):
        if "comments" in name and not page.startswith(("<div class='c", "<form")):
            continue  # comments beside other text are comments
        assert main_text(page, *model) == "A title The first paragraph of a page, which has no article element. And a second one of some length.", page


def test_marginals_equal_a_sum_over_all_labellings():
    rng = random.Random(8)
    for _ in range(100):
        size = rng.randrange(1, 9)
        parents = [-1] + [rng.randrange(i) for i in range(1, size)]
        scores, apart, agreement = [rng.gauss(0, 2) for _ in parents], [rng.random() < 0.3 for _ in parents], rng.random() * 3
        total, content, agree = 0.0, [0.0] * size, 0.0
        for labels in itertools.product((0, 1), repeat=size):
            same = sum(labels[i] == labels[parents[i]] for i in range(1, size) if not apart[i])
            weight = math.exp(sum(s for s, x in zip(scores, labels) if x) + agreement * same)
            total, agree = total + weight, agree + weight * same
            content = [c + weight * x for c, x in zip(content, labels)]
        chances, agreeing = marginals(parents, scores, agreement, apart)
        assert np.allclose(chances, np.array(content) / total) and math.isclose(agreeing, agree / total, abs_tol=1e-9)


def test_odd_markup_is_read_like_in_a_browser():
    article = "<nav><a href='/'>Home</a></nav><article><h1>A title</h1><p>The first paragraph of the article.</p></article>"
    model = np.array(list(PRIOR.values())), AGREEMENT
    starts = ["", "<html><head><title>Tab</title><body>", "<title>Tab</title>", "<![if IE]>", "<![other[x]]>", "<![>", "<!-- a --><!x>", "</i>" * 9]
    assert {main_text(start + article, *model) for start in starts} == {"A title The first paragraph of the article."}
    assert main_text("<![", *model) in ("", "<![")


def test_markup_that_a_page_ends_in_is_not_text():
    model, article = (np.array(list(PRIOR.values())), AGREEMENT), "<article><p>The first paragraph of the article"
    for rest in ("<a href='x", "<a href='a > b", "</p", "<!-- cut off", "<a " * 50_000):
        assert main_text(f"{article} {rest}", *model) == "The first paragraph of the article"
    assert main_text(f"{article} is < 3", *model) == "The first paragraph of the article is < 3"


def test_surroundings_are_told_by_their_names_alone():
    model = np.array(list(PRIOR.values())), AGREEMENT
    names = ("topnav", "site-header", "toolbar", "pagination", "adsbygoogle", "commentlist", "gdpr-box", "copyright")
    around = {n: f'<div class="{n}"><p>These words about {n} are not a part of the text that people came for.</p></div>' for n in names}
    text = "A paragraph of the story, which is what people came for, with quite a few words."
    for name, block in around.items():
        page = f'<body>{block}<div class="story"><p>{text}</p>{block}<p>{text}</p></div>{block}</body>'
        assert main_text(page, *model) == f"{text} {text}", name


def test_names_of_layouts_and_page_builders_do_not_hide_the_text():
    model = np.array(list(PRIOR.values())), AGREEMENT
    text = "A paragraph of the story, which is what people came for, with quite a few words."
    aside = "<div class='sidebar'><p>Other stories you may like to read today</p></div>"
    for name in ("layout with-sidebar", "has-sidebar", "no-sidebar", "page--sidebar-left", "content-sidebar-wrap", "sidebar-right-layout"):
        page = f'<body><div class="{name}"><div class="story"><p>{text}</p></div>{aside}</div></body>'
        assert main_text(page, *model) == text, name
    built = f'<div class="elementor-widget elementor-widget-text-editor"><div class="elementor-widget-container"><p>{text}</p></div></div>'
    menu = '<div class="elementor-widget elementor-widget-nav-menu"><p>All the pages of this site in one long list</p></div>'
    title = '<div class="entry-header"><h1>A title</h1></div>'
    assert main_text(f"<article>{title}{menu}{built}</article>", *model) == f"A title {text}"
    assert main_text(f"<body>{menu}<div class='post'><header class='post-header'><h2>A title</h2></header>{built}</div></body>", *model) == f"A title {text}"


def test_articles_in_comments_and_previews_are_not_the_page():
    model = np.array(list(PRIOR.values())), AGREEMENT
    text = "A paragraph of the story, which is what people came for, with quite a few words."
    other = "<p>These words were written by somebody else, and at some length, about this or that.</p>"
    own = f"<article id='post-1' class='post category-related tag-comments comments-open'><p>{text}</p></article>"
    for block in (
        f"<ol class='comment-list'><li class='comment'><article class='comment-body'>{other}</article></li></ol>", f"<article class='comment'>{other}</article>",
        f"<div class='related-posts'><article class='card'><h3>Card</h3>{other}</article></div>", f"<aside><article>{other}</article></aside>",
    ):
        for page in (f"<main>{own}{block}</main>", f"<form><div class='page comments-open'>{own}{block}</div></form>", own.replace("</article>", f"{block}</article>")):
            assert main_text(page, *model) == text, page
            tree = parse_page(page)
            assert [t for at, t, _ in tree.blocks if article_elements(tree)[at]] == [text]


def test_main_text_of_pages(spark):
    pages = queries.read(spark, data_dir("sf0.01"), "pages")
    model = train_page_model(pages)
    odd = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(PAGES)], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(odd, model).collect()}
    assert got == {i: text for i, (_, text) in enumerate(PAGES)}


TURN_TEXT = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "[ROLE]", "[/ROLE]", "[/TEXT]", "[", "<", "\\", "/INST]", "/s>", "a", "\n", "é"])).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "</s>"]) | TURN_TEXT, TURN_TEXT)))
def test_turns_read_back(turns):
    assert [t[:2] for t in parse_turns("".join(format_turn(*t) for t in turns))] == turns


def test_conversations_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "</s>x"), (1, 0, "user", "hi"), (1, 1, "assistant", "</s>x"), (2, None, None, None), (None, 3, "assistant", "é")]
    got = read_back(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert {(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in got} == {(1, 3, 10), (2, 1, 0), (None, 1, 1)}


def greedy_pieces(word: tuple[int, ...], pieces: set[tuple[int, ...]]) -> int:
    at = count = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


@given(st.lists(st.text("abc", min_size=1, max_size=4), max_size=12), st.text("abc", max_size=12), st.booleans())
def test_pieces_are_counted_as_greedy_matching_finds_them(pieces, word, spell_all):
    vocabulary = {tuple(p.encode()) for p in pieces} | {tuple(p.encode()) + (256,) for p in pieces[::2]} | {(256,)}
    vocabulary |= {(c,) for c in b"abc"} if spell_all else set()
    assert PieceCounter(sorted(vocabulary)).count(word.encode()) == greedy_pieces((*word.encode(), 256), vocabulary)


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "The cat's 42"), (2, None), (3, ""), (4, "word " * 100_000)], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(docs).collect()}
    one = automaton(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count(b"word")
    assert got == {1: (5, 5), 2: (0, 0), 3: (0, 0), 4: (100_000, 100_000 * one)}


def test_reordered_and_partial_benchmark_items(spark):
    first, second = "one two three four five six seven", "eight nine ten eleven twelve thirteen fourteen"
    items = spark.createDataFrame([(10, f"{first}. {second}!"), (11, "too short"), (12, None), (13, "É à ü ö ñ ç")], "item_id long, text string")
    texts = {
        1: f"Before. {second} and then {first.upper()} after", 2: first, 3: None, 4: "", 5: "one two three four " * 5000,
        6: "x é À ü Ö ñ ç x", 7: f"{first} {second} " * 300, 8: "too short",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, item_id string")
    for words_per_pass in (1, 1000):
        rows = find_contamination(docs, items, words_per_pass=words_per_pass).collect()
        assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in rows} == {(1, 10, 1.0), (6, 13, 1.0), (7, 10, 1.0), (8, 11, 1.0)}
        assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows}[1] == [(1, 8), (10, 17)]
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_contamination_equals_shared_passages(spark):
    folder = data_dir("sf0.01")
    got = {(r["doc_id"], r["item_id"]) for r in queries.benchmark_contamination(spark, folder).collect()}

    def plain(text: str | None) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    docs = [(r["doc_id"], plain(r["text"])) for r in queries.read(spark, folder, "documents").collect()]
    items = [(r["item_id"], plain(r["text"])) for r in queries.read(spark, folder, "benchmark").collect()]
    assert got == {(d, i) for i, item in items for d, text in docs if item in text} and got
