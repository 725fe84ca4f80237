"""Main texts of small sites, and licence notices by patience alignment."""

from __future__ import annotations

from strata.llm.licenses import align, find_licenses
from strata.llm.pages import extract_main_text
from tests.llm.helpers import document, documents

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>{open}<h1>Title {i}</h1>
<p>{text}<br>a &lt;b&gt; &eacute;&#33;<p>left  open
paragraph{close}<div class="comments"><p>reader says</p></div><form><input><button>Go</button></form>
<footer>imprint</footer></body></html>"""


def test_articles_are_extracted_whole(spark):
    rows = [(i, f"https://{site}.example.com/{i}", PAGE.format(i=i, text=document(i, 40), open=opening, close=closing), 1)
            for site, opening, closing in (("a", "<article>", "</article>"), ("b", '<div class="story">', "</div>"))
            for i in range(8)]
    odd = [(100, None, None, 1), (101, "no address", "", 1), (102, "https://c.example.com", "plain text", 1),
           (102, "https://c.example.com", "plain text", 1)]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string, size int")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows) + len(odd)
    for row in found:
        if row.page_id < 100:
            assert row.text == f"Title {row.page_id}\n\n{document(row.page_id, 40)} a <b> é!\n\nleft open paragraph"
        else:
            assert row.text == ("plain text" if row.page_id == 102 else "")
        assert row.n_chars == len(row.text)
    assert extract_main_text(pages.where("false")).count() == 0


def test_layout_wrappers_with_names_of_side_elements_keep_their_article(spark):
    rows = [(i, f"https://{site}.example.com/{i}", PAGE.format(
        i=i, text=document(i, 40), open=f'<div class="layout right-sidebar"><div class="related">more</div>{opening}',
        close=f"{closing}</div>")) for site, opening, closing in (
            ("a", "<article>", "</article>"), ("b", '<div class="story">', "</div>")) for i in range(8)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 16
    for row in found:
        assert row.text == f"Title {row.page_id}\n\n{document(row.page_id, 40)} a <b> é!\n\nleft open paragraph"


def page_rows(spark, layout, words=30, notice=""):
    rows = [(i, "https://a.example.com", layout.format(i=i, text=document(i, words), notice=notice)) for i in range(8)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_pages_of_one_paragraph_keep_their_headline(spark):
    layout = "<body><div class=a>menu</div><div class=b><h1>Title {i}</h1><p>{text}</p></div><div class=c>end</div></body>"
    for row in extract_main_text(page_rows(spark, layout)).collect():
        assert row.text == f"Title {row.page_id}\n\n{document(row.page_id, 30)}"


def test_a_form_around_the_page_keeps_its_text(spark):
    layout = ('<body><form id="aspnetForm"><div class=a>menu</div><div class=b><h1>Title {i}</h1><p>{text}</p></div>'
              '<div class=c>end</div></form></body>')
    for row in extract_main_text(page_rows(spark, layout)).collect():
        assert row.text == f"Title {row.page_id}\n\n{document(row.page_id, 30)}"


def test_repeated_text_is_no_slot_however_long(spark):
    layout = "<body><div class=a><p>{notice}</p></div><div class=b><h1>Title {i}</h1><p>{text}</p></div></body>"
    for row in extract_main_text(page_rows(spark, layout, notice=document(99, 300))).collect():
        assert row.text == f"Title {row.page_id}\n\n{document(row.page_id, 30)}"


def test_alignment_recurses_between_anchors():
    text, notice = [9, 1, 2, 2, 3, 8, 4, 5], [1, 2, 7, 2, 3, 4, 6, 5]
    pairs = align(text, notice)
    assert pairs == sorted(pairs) and all(text[i] == notice[j] for i, j in pairs)
    assert [text[i] for i, _ in pairs] == [1, 2, 2, 3, 4, 5]
    assert align([], [1]) == [] and align([1, 1], [1, 1]) == [(0, 0), (1, 1)]


def test_notices_are_found_where_they_stand(spark):
    notice = "This work is licensed under a Creative Commons Attribution 4.0 International License."
    changed = "this work is LICENSED under the Creative Commons   Attribution 4.0 International license"
    rows = [(1, f"é {document(1, 30)} {notice} {document(2, 30)}"), (2, changed), (3, document(3, 500)), (4, None), (5, ""),
            (2, changed)]
    found = find_licenses(documents(spark, rows)).where("license = 'CC-BY-4.0'").collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 2]
    first = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][first.start:first.end] == notice.rstrip(".") and first.coverage == 1
    assert find_licenses(documents(spark, [])).count() == 0


def test_notices_are_told_apart_by_name_variant_and_version(spark):
    texts = {
        "Released under the BSD License.": ["BSD"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"], "Released under the ISC License.": ["ISC"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "Released under the Foo License.": [],
    }
    found = find_licenses(documents(spark, list(enumerate(texts)))).collect()
    assert {text: sorted(r.license for r in found if r.doc_id == i) for i, text in enumerate(texts)} == texts
