"""Secrets, pseudonyms, archives and main text on small made-up inputs."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import re
import urllib.parse

from nftlens.llm.html_text import extract_text, main_text
from nftlens.llm.pseudonyms import pseudonymize
from nftlens.llm.secrets import find_secrets, mask_secrets, scan_text
from nftlens.llm.warc import plan_records, read_archives, write_archives

# Credentials here are made up for the tests.
SECRET = "password = hunter2secret"


def test_secrets_inside_nested_layers():
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    for inner in (urllib.parse.quote(SECRET), urllib.parse.quote(urllib.parse.quote(SECRET)),
                  base64.b64encode(SECRET.encode()).decode(), packed, urllib.parse.quote(packed),
                  "".join(f"\\u{ord(c):04x}" for c in SECRET)):
        text = f"é before {inner} after"
        (kind, start, end, layer), = [f for f in scan_text(text) if f[0] == "assign"]
        assert layer >= 1 and 9 <= start < end <= 9 + len(inner)


def test_secrets_in_wrapped_base64():
    filler = " ".join(hashlib.sha256(bytes([i])).hexdigest()[:9] for i in range(60))
    for data in (gzip.compress(f"{filler} {SECRET} {filler}".encode()), f"{'x' * 40} {SECRET} {filler}".encode()):
        whole = base64.b64encode(data).decode()
        for width, line_end in ((64, "\n"), (76, "\r\n"), (76, "\n  ")):
            block = line_end.join(whole[i:i + width] for i in range(0, len(whole), width))
            for before, after in (("", ""), ("key: ", " end"), ("-----BEGIN DATA-----\n", "\n-----END DATA-----"),
                                  ("averylongwordbeforetheblock\n", "\nword\n")):
                found = [f for f in scan_text(before + block + after) if f[0] == "assign"]
                assert [f[1:] for f in found] == [(len(before), len(before + block), 1)], (width, before)


def test_secrets_in_odd_long_and_joined_layers(monkeypatch):
    def kinds(data: bytes) -> list[str]:
        return [f[0] for f in scan_text(f"see {base64.b64encode(data).decode()} there")]

    for odd in ("\ufeff", "\u00a0", "\u00ad", "\f", "\U0001f469\u200d\U0001f4bb", "\x00"):
        assert kinds(f"{odd} the key of the mill: {SECRET}".encode()) == ["assign"], odd
    assert kinds(f"Schl\u00fcssel der alten M\u00fchle: {SECRET}".encode("latin-1")) == ["assign"]
    assert kinds(f"x^2 is no packed data, {SECRET}".encode()) == ["assign"]
    for pack in (gzip.compress, bz2.compress):
        assert kinds(pack(b"first") + pack(SECRET.encode())) == ["assign"]
        with monkeypatch.context() as small:
            small.setattr("nftlens.llm.secrets.STRETCH", 5000)
            small.setattr("nftlens.llm.secrets.OVERLAP", 500)
            for before in range(5480, 5510, 5):
                inner = base64.b64encode(SECRET.encode())
                for said in (SECRET.encode(), inner):
                    assert kinds(pack(b"-" * before + b" " + said + b" " + b"." * 20_000)) == ["assign"]


def test_plain_secrets_keep_their_places(spark, documents, odd_texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    for docs in (documents, odd_texts):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in find_secrets(docs).collect():
            text = texts[r.doc_id]
            want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
            want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
            want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
            assert sorted(want) == sorted((s.kind, s.start, s.end) for s in r.secrets if s.layer == 0)
        assert mask_secrets(docs).count() == docs.count()
    masked = mask_secrets(spark.createDataFrame([(1, f"a {SECRET} b"), (2, None)], "doc_id long, text string"))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["a [secret] b", None]


def test_pseudonyms_keep_formats_and_links(spark, odd_texts):
    # Made-up personal data.
    values = ["4041894974608795", "+1 (743) 555-3824", "152.143.123.131", "1987-02-28", "123-45-6789",
              "ann.lee@mail.example.com"]
    docs = spark.createDataFrame([(i, f"x {v}, y {v}. Version 2.0.1 of 7.") for i, v in enumerate(values)]
                                 + [(9, "4041894974608796 and 1987-02-30 are not valid")], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonymize(docs, "key").collect()}
    for i, value in enumerate(values):
        first, second = re.fullmatch(r"x (.+), y (.+)\. Version 2\.0\.1 of 7\.", rows[i].text).groups()
        assert first == second != value and rows[i].n_personal == 2
        if "@" not in value and value.count(".") != 3:
            assert re.sub(r"\d", "0", first) == re.sub(r"\d", "0", value)
    assert rows[9].text == "4041894974608796 and 1987-02-30 are not valid"
    many = spark.range(3000).selectExpr("id", "concat('10.0.', id div 250, '.', id % 250) as text")
    assert pseudonymize(many, "key").select("text").distinct().count() == 3000
    odd = {r.n_words: r.text for r in pseudonymize(odd_texts, "key").collect()}
    assert odd == {r.n_words: r.text for r in odd_texts.collect()}


def test_pseudonyms_of_cards_among_numbers_and_of_local_formats(spark):
    # Made-up personal data.
    card = "4465758382889437"
    spaced = "4465 7583 8288 9437"
    texts = [card, f"{card} 123", f"12 {card}", f"1234 {spaced} 77", f"{card} 4041894974608795", "31.12.1999",
             "1999-12-31", "12/31/1999", "3/4/1999", "+49 30 901820", "0049 30 901820", "030 901820", "(030) 90 18 20",
             "01 23 45 67 89", "tel. 612 345 678", "612-345-678", "+34 612 34 56 78"]
    docs = spark.createDataFrame([(i, f"x {t}, y") for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {texts[r.doc_id]: (r.text[2:-3], r.n_personal) for r in pseudonymize(docs, "key").collect()}
    new = rows[card][0]
    assert new != card and rows[f"{card} 123"][0] == f"{new} 123" and rows[f"12 {card}"][0] == f"12 {new}"
    assert rows[f"1234 {spaced} 77"][0] == f"1234 {new[:4]} {new[4:8]} {new[8:12]} {new[12:]} 77"
    assert rows[f"{card} 4041894974608795"][0].startswith(f"{new} ") and rows[f"{card} 4041894974608795"][1] == 2
    year, month, day = rows["1999-12-31"][0].split("-")
    assert rows["31.12.1999"][0] == f"{day}.{month}.{year}" and rows["12/31/1999"][0] == f"{month}/{day}/{year}"
    assert rows["+49 30 901820"][0][1:] == rows["0049 30 901820"][0][2:]
    assert all(new != old and n >= 1 for old, (new, n) in rows.items()), rows


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    nested = gzip.compress(b"WARC is only a word here").decode("latin-1")
    rows = [(5, "http://a/", "same"), (3, "http://b/\r\n", "same"), (3, "http://b/", "same"), (7, None, None),
            (8, "u", ""), (None, "u", nested), *[(100 + i, "u", f"page {i} " * i) for i in range(200)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = write_archives(pages, str(tmp_path / "archives"))
    for size in (1000, 1 << 20):
        got = read_archives(spark, files, range_bytes=size).collect()
        assert len(got) == len(rows)
        want = sorted((len(b := (h or "").encode()), base64.b32encode(hashlib.sha1(b).digest()).decode())
                      for _, _, h in rows)
        assert sorted((r.payload_bytes, r.payload_digest) for r in got) == want
        same = [r for r in got if r.payload_bytes == 4]
        assert sorted((r.record_type, r.refers_to) for r in same if r.record_type == "revisit") == [
            ("revisit", "urn:page:3")] * 2
        assert [r.record_id for r in same if r.record_type == "response"] == ["urn:page:3"]


PAGE = """<html><head><title>T</title><script>var x="</p>";</script></head><body>
<div class="cookie-notice">We use cookies and they are good for you and for the site, so accept them all now.</div>
<nav><a href=/>Home</a> <a href=/n>News</a></nav><header>The site of the town</header>
<article><h1>Flood &amp; fire</h1><p>The river rose in the night and the mill by the bridge stood in water.<p>Short.
<div class="ad">Buy a boat</div><p>It fell&nbsp;again.</article>
<section id="comments"><p>I think that this is the best article that I have read about the river in years.</p></section>
<footer>&copy; the town</footer>"""


def test_main_text_leaves_furniture_out(spark):
    want = ("Flood & fire The river rose in the night and the mill by the bridge stood in water. Short. "
            "It fell again.")
    assert main_text(PAGE) == want
    plain = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert "The river rose" in main_text(plain) and "cookies" not in main_text(plain)
    pages = spark.createDataFrame([(1, "u", None), (2, None, PAGE), (2, None, PAGE), (3, "u", "<p")],
                                  "page_id long, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in extract_text(pages).collect()) == [
        (1, 0), (2, len(want)), (2, len(want)), (3, 0)]


def test_main_text_survives_marked_wrappers_and_other_languages():
    # Made-up pages.
    one = "The river rose in the night and the mill by the bridge stood in water for nine days and nights."
    two = "It was the worst flood that the people of the town had seen, and they marked its height on a wall."
    page = ("<body>{}<nav><a href=/>Home</a></nav><p>" + one + "</p><p>" + two + "</p>"
            "<div class='sidebar'><p>This is the list of the news that the town has for you in the week to come.</p></div>"
            "{}<footer>The town</footer></body>")
    for name in ("site no-sidebar", "content-with-sidebar", "elementor-widget", "post comments-open"):
        assert main_text(page.format(f"<div class='{name}'>", "</div>")) == f"{one} {two}", name
    assert main_text(page.format("<form action=/>", "</form>")) == f"{one} {two}"
    widgets = "".join(f"<div class='x-widget x-widget-{k}'><p>{t}</p></div>" for k, t in (
        ("text", one), ("text", two), ("menu", "This is the menu of the site and it is on all of the pages that we have.")))
    assert main_text(f"<body>{widgets}</body>") == f"{one} {two}"
    polish = "Rzeka wezbrała nocą, a młyn przy moście stał przez dziewięć dni pod wodą, czego nikt nie pamiętał. " * 3
    other = f"<body><nav><a href=/>Start</a></nav><div><p>{polish}</p></div><footer>Miasto</footer></body>"
    assert main_text(other) == polish.strip()


def test_archives_deal_payloads_once(spark, capsys):
    pages = spark.range(9).selectExpr("id page_id", "'u' url", "repeat('x', int(id % 3)) html")
    plan_records(pages, "page_id", "url", "html", 0).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    dealt = [n for n in nodes if re.match(r"\(\d+\) Exchange", n.strip()) and "payload" in n]
    assert len(dealt) == 1


def test_archives_of_repeated_null_and_missing_rows(spark, tmp_path):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (None, "b", "y"), (3, None, None), (2, "c", ""),
            (5, "d", "long " * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = read_archives(spark, write_archives(pages, str(tmp_path / "odd"))).collect()
    kinds = sorted((r["record_id"], r["record_type"], r["refers_to"]) for r in got)
    assert kinds == [
        ("urn:page:", "response", None), ("urn:page:", "revisit", "urn:page:1"),
        ("urn:page:1", "response", None), ("urn:page:1:2", "revisit", "urn:page:1"),
        ("urn:page:2", "response", None), ("urn:page:3", "revisit", "urn:page:2"),
        ("urn:page:5", "response", None)]
    assert max(r["payload_bytes"] for r in got) == 1_500_000
    none = write_archives(pages.limit(0), str(tmp_path / "none"))
    assert none.collect() == [] and read_archives(spark, none).collect() == []


def test_pseudonyms_of_very_long_values(spark):
    # Made-up addresses and card numbers, far longer than real ones.
    host = ".".join(["b"] * 20_000)
    cards = " ".join(["4111 1111 1111 1111"] * 200)
    docs = spark.createDataFrame([(1, f"a@{host}"), (2, cards)], "doc_id long, text string")
    long_host, many_cards = pseudonymize(docs, "key").orderBy("doc_id").collect()
    assert long_host.text.endswith(f"@{host}") and not long_host.text.startswith("a@") and long_host.n_personal == 1
    assert "4111 1111 1111 1111" not in many_cards.text and many_cards.n_personal == 200


def test_pseudonyms_leave_amounts_and_invalid_values(spark):
    # Made-up texts.
    texts = ["a budget of 750 000 000 euros", "612 345 678 people", "card 4041894974608796 on 1987-02-30"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, _found int")
    rows = pseudonymize(docs, "key").orderBy("_found").collect()
    assert [r.text for r in rows] == texts and {r.n_personal for r in rows} == {0}
    assert pseudonymize(docs.limit(0), "key").collect() == []


def test_the_key_shows_in_no_plan(spark, capsys):
    docs = spark.createDataFrame([("1987-02-28",)], "text string")
    hidden = pseudonymize(docs, "made-up-key-0815")
    hidden.collect()
    hidden.explain("formatted")
    assert "0815" not in capsys.readouterr().out


def test_secrets_in_other_encodings():
    wide = [base64.b64encode(SECRET.encode(codec)).decode() for codec in ("utf-16-le", "utf-16-be", "utf-16")]
    form = urllib.parse.quote_plus(SECRET)
    braces = "".join(f"\\u{{{ord(c):x}}}" for c in SECRET)
    for inner in (*wide, form, braces):
        assert [f[0] for f in scan_text(f"before {inner} after")] == ["assign"], inner


def test_a_long_part_inside_unpacked_data(monkeypatch):
    monkeypatch.setattr("nftlens.llm.secrets.STRETCH", 5000)
    monkeypatch.setattr("nftlens.llm.secrets.OVERLAP", 500)
    inner = base64.b64encode(f"{'quiet words ' * 1500}{SECRET}{' more words' * 1500}".encode())
    wrapped = b"\n".join(inner[i:i + 76] for i in range(0, len(inner), 76))
    for part in (inner, wrapped):
        for before in range(0, 6000, 700):
            packed = gzip.compress(b"plain text " * (before // 11) + b"\n" + part + b"\nthe end " * 900)
            found = scan_text(base64.b64encode(packed).decode())
            assert [f[0] for f in found] == ["assign"], before


def test_main_text_of_pages_with_hidden_and_unclosed_parts():
    story = "The mill by the river was built by the first settlers, and it has been in use ever since. " * 3
    page = f"""<body><nav><a href=/>Home</a> <a href=/x>Shop</a>
      <article><h1>The old mill</h1><p>{story}</p>
      <p style="display: none">Secret offer for the readers of this page, and for them only, today.</p>
      <div hidden><p>{story.upper()}</p></div>
      <p>It grinds <span class="ad">Buy flour now!</span> the grain of the whole valley, as it did in the old days.</p>
      <section id="social-impact"><h2>Impact</h2><p>{story}</p></section>
      <section id="related-work"><p>Other mills of the valley have been closed for more than a hundred years.</p></section>
      <div class="related-posts"><p>Ten more mills that you have to see before the end of the summer this year.</p></div>
      </article></body>"""
    text = main_text(page)
    assert text.count("The mill by the river") == 6 and "Other mills" in text and "grinds the grain" in text
    assert not any(x in text for x in ("Home", "Secret offer", "THE MILL", "Buy flour", "Ten more"))
