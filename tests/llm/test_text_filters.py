"""Quality rules, licence scan and page text against small cases built here."""

import re
import time

import pytest
from pyspark.sql import types as T

from stowage.llm import html_text, license_scan, quality_rules

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("measure", T.StringType())])


def counts_by_hand(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
    }


def test_rule_counts_match_a_plain_count(spark):
    texts = [None, "", " \n\t ", "one", "a b c a b c", "a a a a a", "x y\nx y\n\nx y", "# <b> $5 50% é z | &\v*",
             "the cat sat on the mat and the cat sat down " * 9, "A b. " * 70, "😀 b c d 😀 b c"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "one", None)]
    found = quality_rules.rate_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        want = counts_by_hand(texts[row.doc_id])
        assert {k: row[k] for k in want} == want, row.doc_id
        assert row.base_failed == (want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"])
        assert not (row.base_failed and row.kept)


def test_good_text_stays_whole(spark):
    good = " ".join(f"the word{i} of thing{i} is in place{i}" for i in range(20))
    docs = spark.createDataFrame([(1, good, "x"), (2, good.replace(" ", "### "), "x"), (None, good, None), (4, None, "x")], DOCS)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_license_notices(spark):
    rows = [(1, "Some prose here.\nReleased under the MIT License.\nMore."), (2, "RELEASED under the  MIT licence! no"),
            (3, None), (4, ""), (5, "prose before it. Licensed under CC BY-NC 4.0. and after"), (6, "word " * 5000),
            (7, "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License."),
            (7, "Licensed under the Apache License, Version 2.0.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.license): r for r in license_scan.scan_licenses(docs).collect()}
    assert set(found) == {(1, "MIT"), (5, "CC-BY-NC-4.0"), (7, "Apache-2.0"), (7, "MIT")}
    assert found[1, "MIT"].similarity == 1 and found[1, "MIT"].passage == "Released under the MIT License."
    assert found[7, "Apache-2.0"].n_passages == 2
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_wrapped_notices_and_full_licenses(spark):
    full = {name: text for name, (text,) in license_scan.full_texts().items()}
    prose = "\n".join(f"line {i} tells of thing{i} and of place{i}" for i in range(60))
    rows = [(1, f"{prose}\nThis work is licensed under the GNU General\nPublic License, version 3.\n{prose}"),
            (2, f"{prose}\nRedistribution and use in source and binary forms, with or\nwithout modification, are permitted "
                f"provided that the following conditions are met:\n{prose}"),
            (3, prose), (5, "Released under the MIT License.\n" * 2), (4, f"This code is released under the MIT License and\n{prose}")]
    names = sorted(full)
    rows += [(10 + i, f"{prose}\n{full[name]}\n{prose}") for i, name in enumerate(names)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {
        (1, "GPL-3.0"), (2, "BSD-3-Clause"), (4, "MIT"), (5, "MIT"), *((10 + i, name) for i, name in enumerate(names))}
    assert all(r.similarity == 1 for r in found)
    assert {r.doc_id: r.n_passages for r in found if r.doc_id < 10} == {1: 1, 2: 1, 4: 1, 5: 2}
    assert next(r for r in found if r.doc_id == 1)[3:] == (
        1, "This work is licensed under the GNU General\nPublic License, version 3.")


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>", ""), ("<nav>a</nav><footer>b</footer>", ""),
    ("<title>t</title><body><p>One &amp; two&nbsp;three<br>four<p>five</body>", "One & two three four five"),
    ("<nav><a href=x>Menu</a></nav><article><h1>Head</h1><p>Body <b>bo</b>ld.</p><p>Short</p></article>"
     "<aside>Side</aside><footer>&copy; Foot", "Head Body bold. Short"),
    ("<script>if (a<b) '</p>'</script><div id=main><p>Real text of some length.</p><p>More real text.</p></div>"
     "<div class='cookie-notice'>We use cookies</div>", "Real text of some length. More real text."),
    ("<article><p>Long enough story text.</p><form><button>Send</button></form><div id=comments><p>First!</p></div>"
     "</article>", "Long enough story text."),
    ("<div><ul><li>One item of the list<li>Another item</ul></div>", "One item of the list Another item"),
])
def test_main_text(page, text):
    assert html_text.main_text(page or "") == text


def _paragraphs(name, n, chars=250):
    return "".join(f"<p>{(name + str(i) + ' text ') * (chars // 10)}</p>" for i in range(n))


def _plain(markup):
    return " ".join(re.sub("<[^>]*>", " ", markup).split())


@pytest.mark.parametrize("second", [5, 3])
def test_text_in_several_wrapped_sections(second):
    one, two = _paragraphs("one", 5), _paragraphs("two", second)
    links = "<div><ul>" + "<li><a href=x>Some other page</a>" * 9 + "</ul></div>"
    page = f"<body><section><div>{one}</div></section>{links}<section><div>{two}</div></section></body>"
    assert html_text.main_text(page) == _plain(one + two)


def test_forms_around_text_and_small_forms():
    text = _paragraphs("story", 4)
    search = "<form action=find><label>Find a page</label><input name=q><button>Go</button></form>"
    whole = "<body><form id=form1><input type=hidden name=state>{}<select><option>Choice</select></form></body>"
    assert html_text.main_text(whole.format(f"<div>{text}</div>")) == _plain(text)
    assert html_text.main_text(whole.format("<article><p>Short story.</p></article>")) == "Short story."
    assert html_text.main_text(f"<body><div>{text}{search}</div></body>") == _plain(text)
    offers = [f"<form><div>{_paragraphs(name, 3)}</div><button>Order</button></form>" for name in "abcdef"]
    assert html_text.main_text("".join(offers)) == _plain("".join(offers).replace("Order", ""))


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", "<p>a b</p>", "x"), (1, "u", "<p>a b</p>", "x"), (2, None, None, None), (None, "v", "<p>c" * 2000, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars string")
    found = html_text.extract_text(pages).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 3999), (1, 3), (1, 3), (2, 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_class_names_about_a_topic_keep_their_text():
    opening = f"<p>{'A long sentence of the article. ' * 20}</p>"
    policy = f"<section class='social-policy'><p>{'Wages rose again. ' * 9}</p></section>"
    comments = f"<div class='comments-area'><p>{'I disagree. ' * 40}</p></div>"  # made-up reader comments
    found = html_text.main_text(f"<body><article>{opening}{policy}{comments}</article></body>")
    assert found == " ".join(["A long sentence of the article."] * 20 + ["Wages rose again."] * 9)


@pytest.mark.parametrize("page", [
    "<font>x " * 200_000, "<table>" + "<tr><td>x " * 100_000, "<b>x" * 100_000 + "<h2>y</h2>" * 100_000,
    "<b>x" * 100_000 + "</i>" * 100_000, "<b>" * 100_000 + "<form>a</form>" * 100_000])
def test_broken_pages_take_linear_time(page):
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 60  # quadratic work would take many minutes
