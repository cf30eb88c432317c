"""Archives and text extraction of small pages built here."""

import gzip
import time

import pytest

from ledgerflow.llm import warc
from ledgerflow.llm.wrappers import extract_text, host_wrappers, main_text

PAGES = "page_id bigint, url string, html string, text string"


def archived(n):
    return [warc.record({"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{i}>"}, b"HTTP/1.1 200 OK" + warc.END
                        + b"page %d" % i * 50) for i in range(n)]


def ids(found):
    return [x.fields["WARC-Record-ID"] for x in found if isinstance(x, warc.Record)]


def test_reader_recovers_after_damage():
    # The damage is made up for the test.
    plain = archived(5)
    for parts, whole in ((plain, b"".join), ([warc.members(r) for r in plain], b"".join)):
        data = bytearray(whole(parts))
        assert len(ids(warc.read_archive(bytes(data)))) == 5
        start = len(parts[0]) + len(parts[1])
        data[start + len(parts[2]) // 2] ^= 0xFF
        found = list(warc.read_archive(bytes(data)))
        assert ids(found) == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
        assert [x for x in found if not isinstance(x, warc.Record)] == [(start, start + len(parts[2]))]


def test_members_are_plain_gzip():
    data = bytes(range(256)) * 70_000
    packed = warc.members(data)
    assert packed[-1] == 0 and gzip.decompress(packed) == data


def test_archive_round_trip(spark, tmp_path):
    pages = [(4, "http://a/x", "same\r\nWARC/1.1\r\n"), (2, None, "same\r\nWARC/1.1\r\n"), (3, "u", None), (9, "u", ""),
             (5, "u", "é" * 5000), (None, "u", "lone")]
    warc.write_pages(spark.createDataFrame([(*p, "x") for p in pages], PAGES), str(tmp_path / "w"))
    out = {r["page_id"]: r for r in warc.read_pages(spark, str(tmp_path / "w")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in out.items()} == {
        4: ("revisit", 2), 2: ("response", None), 3: ("response", None), 9: ("revisit", 3), 5: ("response", None),
        None: ("response", None)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (out[page_id]["payload_bytes"], out[page_id]["payload_digest"]) == (len(data), warc.base32_sha1(data))
    assert bytes(out[5]["payload"]).decode() == "é" * 5000


def page(paragraphs, tag="article"):
    return (f"<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><{tag}><h1>Head &amp; "
            + "line</h1>" + "".join(f"<p>Text <b>number</b> {p}.<br>More" for p in paragraphs)
            + f"</{tag}><script>x='</p>'</script><div id=comments>First!</div><footer>End</footer></body></html>")


def test_main_text(spark):
    want = lambda n: " ".join(["Head & line", *(f"Text number {p}. More" for p in range(n))])
    rows = [(1, "http://a.b/1", page(range(3))), (2, "http://a.b/2", page(range(5))), (3, "http://c/", page(range(2), "div")),
            (4, None, None), (5, "bad", ""), (6, "http://a.b/6", "plain words"), (7, "http://a.b/7", "<p>open <a href='x")]
    out = {r["page_id"]: r for r in extract_text(spark.createDataFrame([(*r, "x") for r in rows], PAGES)).collect()}
    assert [out[i]["text"] for i in (1, 2, 3, 4, 5, 6)] == [want(3), want(5), want(2), "", "", "plain words"]
    assert len(out) == 7 and out[1]["n_chars"] == len(want(3))


def test_containers_around_the_article_are_no_side_matter(spark):
    body = "<h1>Head</h1><p>" + "word " * 40
    want = ("Head " + "word " * 40).strip()
    side = "<div class=sidebar>Latest</div><div id=comments>First!</div>"
    rows = [(1, f"<body class='single has-sidebar'><article>{body}</article>{side}"),
            (2, f"<div class='content with-sidebar'>{body}</div>{side}"), (3, f"<div class='!mt-4'>{body}</div>{side}"),
            (4, f"<form id=page><div class='sidebar right'>{body}</div>{side}</form>")]
    out = extract_text(spark.createDataFrame([(i, f"http://h{i}/", html, "x") for i, html in rows], PAGES)).collect()
    assert {r["page_id"]: r["text"] for r in out} == dict.fromkeys(range(1, 5), want)


def test_text_is_chosen_by_all_pages_of_a_host(spark):
    words = lambda n: f"words of page {n} " * 9
    story = lambda n: f"<h1>Head {n}</h1><p>{words(n)}<p>All rights reserved.<ul><li>{words(-n)}<li>{words(n)}</ul><p>End {n}"
    text = lambda n: f"Head {n} {words(n)}{words(-n)}{words(n)}End {n}"
    rows = [(n, f"<body><div>{story(n)}</div>") for n in range(1, 30)]
    rows += [(30, f"<body><article>Teaser</article><section><p>{words(30)}</section>"), (31, rows[0][1])]
    out = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame([(i, "http://a.b/", html, "x") for i, html in rows], PAGES)).collect()}
    assert out == {n: text(n) for n in range(1, 30)} | {30: f"Teaser {words(30)}".strip(), 31: text(1)}


def test_copies_keep_their_text(spark):
    same = "<p>One long passage that all copies share.<p>And another one."
    rows = [(n, "http://a.b/", f"{same}<p>{n}", "x") for n in range(5)]
    out = extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r["page_id"]: r["text"] for r in out} == {
        n: f"One long passage that all copies share. And another one. {n}" for n in range(5)}


def test_host_wrapper_covers_every_structure(spark):
    rows = [(n, "http://a.b/", f"<p>a{'<ul><li>b</ul>' * (n == 70)}", "x") for n in range(100)]
    assert "<ul>" in host_wrappers(spark.createDataFrame(rows, PAGES)).first()["wrapper"]


def test_wrapper_has_repeats_and_options(spark):
    rows = [(1, "http://a/", "<ul><p>a<p>b</ul>", "x"), (2, "http://a/", "<ul><p>a<p>b<p>c</ul><ul>d</ul><form>x</form>", "x")]
    found = host_wrappers(spark.createDataFrame(rows, PAGES)).first()["wrapper"]
    assert found == "(<form>#text</form>)?(<ul>(#text)+</ul>)+"


def test_headings_and_labelled_sections_stay(spark):
    story = lambda n: (f"<h2>Summary</h2><p>{'short ' * n}</p><section class='search results'><h3>Method</h3><p>{'long ' * n}</section>"
                       f"<div class='social-history'>{n} years</div><div class='social links'>Follow us</div><p>All rights reserved.")
    want = lambda n: f"Summary {'short ' * n}Method {'long ' * n}{n} years"
    rows = [(n, "http://a.b/", f"<nav>Home</nav><article>{story(n)}</article>", "x") for n in range(1, 7)]
    rows.append((7, "http://alone/", f"<nav>Home</nav><article>{story(7)}</article>", "x"))
    out = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert out == {n: want(n) for n in range(1, 7)} | {7: want(7) + " All rights reserved."}


@pytest.mark.parametrize("part", ["<a ", "<div class=ad>a", '<a "', "<a '\"", "<!", "</", "<ul><li>x", "<a<", "&amp", "</div>", "<h1>", "<table><tr>"])
def test_broken_pages_finish_soon(part):
    # Made-up damage: a megabyte of the same unfinished markup.
    began = time.thread_time()
    main_text(part * (1_000_000 // len(part)), frozenset([1]), frozenset([1]))
    assert time.thread_time() - began < 10
