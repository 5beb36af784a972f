"""Operators on pages and vectors against plain versions on small made-up rows."""

import base64
import gzip
import hashlib
import itertools

import numpy as np

from creatorlens.llm import main_text, vectors, warc
from creatorlens.session import run_folder

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>Title &amp; more</h1>
<p>First  line<br>goes on.<div class="ad">Buy!</div><p>Second.<form><label>Mail</label></form>
<section id="comments"><p>Nice.</p></section></article><aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_article_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<![bad <p")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.page_texts(pages).collect()}
    assert found[1] == "Title & more\n\nFirst line goes on.\n\nSecond."
    assert found[2] == found[3] == "" and len(found) == 4


STORY = "The river rose for three days, and on the fourth the old bridge gave way. Nobody was hurt, but the town was cut in two."


def test_wrappers_do_not_hide_the_article():
    article = f"<nav><a href=x>Home</a></nav><article><h1>Flood</h1><p>{STORY}</p></article><aside><article>Ten tips.</article></aside>"
    comments = f"<section id=comments><article class=comment><p>{STORY} {STORY}</p></article></section>"
    for page in (article, f"<form>{article}</form>", f'<div class="has-sidebar">{article}</div>', article + comments,
                 f'<html class="no-cookie menu-closed"><body><form>{article}{comments}</form></body></html>'):
        assert main_text.main_text(page, main_text.fit_blocks([PAGE])) == f"Flood\n\n{STORY}"
    plain = f'<div class="has-sidebar"><p>{STORY}</p></div><footer>{STORY} {STORY}</footer>'
    assert main_text.main_text(plain, main_text.fit_blocks([PAGE])) == STORY


def test_looks_and_neighbours_can_overrule_marks():
    for weights in (main_text.fit_blocks([]), main_text.fit_blocks([PAGE] * 50)):
        # The marked part is only the date line.
        beside = f'<div class="post-meta">3 May</div><div><p>{STORY}</p><p>{STORY}</p></div><nav><a href=x>Home</a></nav>'
        assert main_text.main_text(beside, weights).endswith(f"{STORY}\n\n{STORY}")
        links = "<ul>" + "<li><a href=x>More news</a></li>" * 6 + "</ul>"
        inside = f'<article><p>{STORY}</p><p class="social">{STORY * 3}</p><p>{STORY}</p><ul><li>Eggs<li>Milk</ul>{links}</article>'
        assert main_text.main_text(inside, weights) == f"{STORY}\n\n{STORY * 3}\n\n{STORY}\n\nEggs\n\nMilk"


def test_unclosed_silent_tags_do_not_silence_the_page():
    weights, article = main_text.fit_blocks([PAGE]), f"<article><p>{STORY}</p></article>"
    for before in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title><noscript><link></noscript>",
                   "<head><title>T</title><noscript><body>", "<body><div><button>Menu</div>", "<body><button>Menu",
                   "<body><div><select><option>A<option>B</div>", "<body><p><a href=x><svg><path></a></p>", "<body><svg><g>",
                   "<body><div><noscript><p>Turn on scripts.</p></div>", "<body><noscript><img>"):
        assert main_text.main_text(f"<html>{before}{article}</body></html>", weights) == STORY, before
    closed = ("<button><div>Buy</div> now</button><template><article>Card</article></template><noscript><p>Turn on scripts.</p>"
              "</noscript><svg><text>Logo</text></svg><select><option>A<option>B</select>")
    assert main_text.main_text(f"<article><p>{STORY}{closed}</p></article>", weights) == STORY


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(0)
    for _ in range(30):
        content = list(rng.normal(size=6))
        edges = [(a, b, float(rng.random())) for a, b in itertools.combinations(range(6), 2) if rng.random() < 0.5]

        def cost(keep):
            return sum(abs(c) for c, k in zip(content, keep) if (c > 0) != k) \
                + sum(w for a, b, w in edges if keep[a] != keep[b])

        best = min(map(cost, itertools.product((True, False), repeat=6)))
        assert abs(cost(main_text.minimum_cut(content, edges)) - best) < 1e-9


def test_archive_round_trip(spark):
    html = [None, "", "é", "x" * 1500, "x" * 1500, "x" * 1500, "y" * 999, "y" * 999]
    pages = spark.createDataFrame([(i, f"http://a/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = run_folder(spark, "archive-test")
    warc.write_archive(pages, path, "2024-01-01T00:00:00Z")
    found = {int(r["id"]): r for r in warc.read_archive(spark, path).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert found[i]["digest"] == hashlib.sha1(payload).hexdigest() and found[i]["length"] == len(payload)
        revisit = i in (3, 4)
        assert found[i]["kind"] == ("revisit" if revisit else "response")
        assert found[i]["refers_to"] == ("5" if revisit else None)
        assert revisit or found[i]["payload"] == payload


def test_reader_goes_on_after_damage():
    records = [warc._record({"id": i, "url": "u", "payload": b"z" * 50 * i, "refers_to": None}, "d") for i in range(4)]
    members = [gzip.compress(r) for r in records]
    members[1] = members[1][:30] + b"??" + members[1][32:]  # deliberately corrupted
    rows = list(warc.salvage(b"junk" + b"".join(members) + records[3] + records[2][:-9]))
    assert [r["kind"] for r in rows] == ["gap", "response", "gap", "response", "response", "response", "gap"]
    assert [r.get("id") for r in rows if r["kind"] != "gap"] == ["0", "2", "3", "3"]
    assert all(a["stop"] == b["start"] for a, b in zip(rows, rows[1:]))


def test_reader_takes_records_of_other_writers():
    payload = b"z" * 50
    plain = warc._record({"id": 1, "url": "u", "payload": payload, "refers_to": None}, "d")
    own = b"sha1:" + base64.b32encode(hashlib.sha1(payload).digest())
    names = [b"sha256:" + hashlib.sha256(payload).hexdigest().encode(), b"md5:" + hashlib.md5(payload).hexdigest().encode(),
             b"sha1:" + hashlib.sha1(payload).hexdigest().encode(), b"SHA-256:" + base64.b32encode(hashlib.sha256(payload).digest()),
             b"sha256:" + base64.b64encode(hashlib.sha256(payload).digest()), b"other:abc"]
    records = [plain.replace(own, name) for name in names]
    for data in (b"".join(map(gzip.compress, records)), gzip.compress(b"".join(records)), b"".join(records)):
        assert [r["kind"] for r in warc.salvage(data)] == ["response"] * 6
    wrong = plain.replace(own, b"sha256:" + b"0" * 64)  # deliberately wrong
    assert [r["kind"] for r in warc.salvage(gzip.compress(plain + wrong + plain))] == ["response", "gap", "response"]


def _table(spark):
    rng = np.random.default_rng(9)
    data = rng.normal(size=(400, 16)).astype("float32")
    data[50:90] = data[50]  # many copies of one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(1000, None), (1050, []), (1100, [float("nan")] * 16), (1150, [None] * 16), (None, rows[0][1]), rows[5]]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), data.astype(float)


def test_exact_search(spark):
    table, data = _table(spark)
    whole = np.floor(256 * data).astype(int)
    want = []
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        want += [(q, n + 1, i, score[i]) for n, i in enumerate(order)]
    assert sorted(map(tuple, vectors.nearest_exact(table, 50, 5).collect())) == want
    assert vectors.nearest_exact(table.limit(0), 50, 5).count() == 0


def test_search_along_curves(spark):
    table, data = _table(spark)
    found = vectors.nearest_along_curves(table, 20, 20).toPandas()
    hits = []
    for q, own in found.groupby("query_id"):
        score = data @ data[q]
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:20]
        hits.append(len(set(order) & set(own["vec_id"])) / 20)
        assert np.allclose(own["score"], score[own["vec_id"]])
    assert len(hits) == 20 and np.mean(hits) >= 0.9
    assert vectors.nearest_along_curves(table.limit(0), 20, 20).count() == 0
