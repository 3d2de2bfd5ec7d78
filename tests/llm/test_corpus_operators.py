"""Corpus operators against brute-force versions on small rows made up for the tests."""

import base64
import datetime as dt
import gzip
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from somnus.llm.html_text import extract_main_text
from somnus.llm.line_dedup import drop_repeated_passages
from somnus.llm.mixing import mix_sources, shuffled_shards, source_targets, taken_words
from somnus.llm.order_minhash import compared_with_edits
from somnus.llm.topk_search import top_k
from somnus.llm.url_filters import filter_captures
from somnus.llm.warc import parse_archive, read_captures, read_records, write_captures

TEXT = "doc_id long, text string"


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + "."


# Repeated passages ---------------------------------------------------------

def test_repeated_passages_stay_only_where_they_come_first(rows):
    rng = random.Random(1)
    passage, short = " ".join(sentence(rng, 20) for _ in range(3)), sentence(rng, 12)
    own = [sentence(rng, 15) for _ in range(8)]
    texts = {5: f"{own[0]}\n{passage}\n{own[1]}", 7: f"é {own[2]} {passage.upper()} {own[3]}", 9: f"{short} {own[4]}", 11: f"{short} {own[5]}",
             13: passage, 14: None, 15: "", 16: own[6] + "\n" + passage + "\n" + passage}
    got = {r.doc_id: r for r in drop_repeated_passages(rows([(i, t, "x") for i, t in texts.items()], TEXT + ", removed string")).collect()}
    assert got.keys() == texts.keys()
    for i in (5, 9, 11, 14, 15):
        assert (got[i].text, got[i].removed) == (texts[i], [])
    assert got[7].text == f"é {own[2]} {own[3]}" and got[13].text == "" and got[16].text == own[6] + "\n"
    for i, r in got.items():  # the spans lead back to the original text
        kept, at = "", 0
        for start, end in r.removed:
            kept, at = kept + texts[i][at:start], end
        assert kept + (texts[i] or "")[at:] == (r.text or "")


def test_repeats_are_cut_at_any_word_and_lines_at_any_length(rows):
    rng = random.Random(4)
    words = [[f"{name}{i}" for i in range(90)] for name in ("first", "second", "third", "fourth")]
    passage, short, line = words[0][20:58], words[0][60:90], sentence(rng, 4)  # no sentence of the passage is whole
    texts = {1: " ".join(words[0]), 2: " ".join(words[1][:40] + passage + words[1][40:]), 3: " ".join(words[2][:40] + short + words[2][40:]),
             4: f"{line}\n{' '.join(words[3])}", 5: f"own\n{line}\nlast", 6: " ".join(["again"] * 100)}
    got = {r.doc_id: r.text for r in drop_repeated_passages(rows([*texts.items()], TEXT)).collect()}
    assert got == texts | {2: " ".join(words[1]), 5: "own\nlast", 6: "again " * 35}


def test_short_lines_may_stay(rows):
    texts = {1: "Dear reader\nthis line has five words\nfirst", 2: "Dear reader\nThis line has  five words\nsecond\nsecond", 3: "Dear reader"}
    got = {r.doc_id: r.text for r in drop_repeated_passages(rows([*texts.items()], TEXT), min_line_words=5).collect()}
    assert got == texts | {2: "Dear reader\nsecond\nsecond"}


def test_repeated_rows_do_not_cut_each_other(rows):
    rng = random.Random(2)
    text = " ".join(sentence(rng, 20) for _ in range(3))
    got = drop_repeated_passages(rows([(1, text), (1, text), (None, text)], TEXT)).collect()
    assert sorted((r.doc_id or 99, r.text) for r in got) == [(1, text), (1, text), (99, "")]
    assert drop_repeated_passages(rows([], TEXT)).count() == 0


# Mixing --------------------------------------------------------------------

def fill(sizes, weights, repeats):
    """Share by weight, fix what is above its cap, share the rest again."""
    total, free, out = float(sum(sizes)), set(range(len(sizes))), {}
    while free:
        rate = (total - sum(out.values())) / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * rate > repeats * sizes[i]}
        if not over:
            return [out.get(i, weights[i] * rate) for i in range(len(sizes))]
        out |= {i: repeats * sizes[i] for i in over}
        free -= over
    return [out[i] for i in range(len(sizes))]


def mixed_documents(rows):
    rng = random.Random(4)
    sizes = {"a": 4000, "b": 60, "é": 900, None: 300, "c": 20}
    data = [(i, s, "w " * rng.choice([1, 5, 20])) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    return rows([*data, (9999, "b", None), (9999, "b", None)], "doc_id long, source string, text string")


def test_targets_are_reshared_until_none_is_above(rows):
    sizes = {"a": 5000, "b": 10, "c": 1, "d": 700, "\U0001F600": 3, "�": 40, None: 90}
    table = rows([(s, n) for s, n in sizes.items()], "source string, _size long")
    got = {r.source: r.target for r in source_targets(table, (1, 2, 3), 3).collect()}
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = dict(zip(order, fill([sizes[s] for s in order], [(1, 2, 3)[i % 3] for i in range(len(order))], 3)))
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_taken_words_come_near_the_targets(rows):
    got = taken_words(mixed_documents(rows)).collect()
    taken, target = Counter(), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 20 for s in target) and abs(sum(target.values()) - sum(r.size for r in got)) < 1e-6
    again = taken_words(mixed_documents(rows)).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_mixture_rows_and_shards(rows):
    docs = mixed_documents(rows)
    mixture = mix_sources(docs, shards=4)
    assert mixture.columns == [*docs.columns, "pass_no", "shard"]
    assert {r.shard for r in mixture.collect()} <= {0, 1, 2, 3}
    assert shuffled_shards(mixture, 4).count() == mixture.count()
    assert mix_sources(docs.limit(0)).count() == 0


# Fingerprints --------------------------------------------------------------

def test_edited_texts_and_likeness(rows):
    rng = random.Random(5)
    texts = [sentence(rng, n) for n in (400, 300, 200)] + ["", None, "é", "日本語" * 50, "x"]
    data = [(i * i - 9, t) for i, t in enumerate([*texts, texts[0]])]
    got = {r.doc_id: r for r in compared_with_edits(rows(data, TEXT)).collect()}
    for k, (i, t) in enumerate(data):
        t, after = t or "", data[(k + 1) % len(data)][1] or ""
        edited = t[:len(t) - len(t) // 2] + after[:len(t) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(t)
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[-9].fingerprint == got[data[-1][0]].fingerprint and got[data[-1][0]].near_next == 1
    assert all(got[i].near_edited > 0.25 > 0.1 > got[i].near_next for i in (-9, -8))
    one = compared_with_edits(rows([(1, "a b c")], TEXT)).collect()
    assert len(one) == 1 and one[0].near_next == 1


def test_rows_without_an_id_keep_their_fingerprint(rows):
    got = compared_with_edits(rows([(1, "a b c d"), (2, "x y"), (None, "a b c d"), (None, None)], TEXT)).collect()
    known = {r.doc_id: r for r in got if r.doc_id is not None}
    unplaced = sorted((r for r in got if r.doc_id is None), key=lambda r: -r.n_chars)
    assert known.keys() == {1, 2} and [r.fingerprint for r in unplaced] == [known[1].fingerprint, ""]
    assert all(r[c] is None for r in unplaced for c in ("edited_sha256", "edited_fingerprint", "near_edited", "near_next"))


# Archives ------------------------------------------------------------------

def test_archives_read_back_what_was_written(spark, rows, tmp_path):
    pages = [(1, "http://a.org/x", "<p>é\r\n\r\nWARC/1.1\r\n"), (2, None, "same"), (3, "http://b.org/\n", "same"), (4, "u", None), (5, "u", ""), (None, "v", "null id"), (6, "w", "x" * 100_000)]
    path = write_captures(rows(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.metadata.page_id: r for r in read_captures(spark, path, payloads=True).collect()}
    assert got.keys() == {p[0] for p in pages}
    refers = {2: 3, 4: 5}
    for page_id, _, html in pages:
        r, payload = got[page_id], (html or "").encode()
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.metadata.refers_to == refers.get(page_id) and r.response.record_type == ("revisit" if page_id in refers else "response")
        assert r.request is not None and (page_id in refers or bytes(r.response.payload) == payload)
    assert read_records(spark, path).count() == 3 * len(pages)


def test_archives_are_bounded_by_bytes(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr("somnus.llm.warc.ARCHIVE_BYTES", 4000)
    monkeypatch.setattr("somnus.llm.warc.PAGE_BYTES", (100, 1000, 1 << 31))
    sizes = [*range(0, 100, 2)] + [101, 500, 1000] * 3 + [3000, 9000]
    pages = rows([(i, "u", chr(97 + i % 26) * n) for i, n in enumerate(sizes)], "page_id long, url string, html string")
    path = write_captures(pages.coalesce(1), str(tmp_path / "w"), min_revisit_bytes=10**6)
    archives = [[r["payload_bytes"] or 0 for r in parse_archive(f.read_bytes())] for f in (tmp_path / "w").glob("*.gz")]
    assert all(sum(a) <= 4000 or len(a) == 3 for a in archives) and len(archives) < len(sizes) / 3
    assert sorted(r.response.payload_bytes for r in read_captures(spark, path).collect()) == sorted(sizes)


def test_small_payloads_may_all_be_responses(spark, rows, tmp_path):
    pages = rows([(1, "a", "xy"), (2, "b", "xy"), (3, "a", "long enough"), (4, "b", "long enough")], "page_id long, url string, html string")
    got = read_captures(spark, write_captures(pages, str(tmp_path / "w"), min_revisit_bytes=3)).collect()
    assert {r.metadata.page_id: r.metadata.refers_to for r in got} == {1: None, 2: None, 3: 4, 4: None}


def test_records_gzipped_one_by_one_are_read(rows):
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <x>\r\nContent-Length: 6\r\n\r\na: b\r\n\r\n\r\n"
    assert [r["fields"] for r in parse_archive(gzip.compress(record) * 2)] == [[("a", "b")]] * 2 == [r["fields"] for r in parse_archive(record * 2)]


# Search --------------------------------------------------------------------

def test_top_k_equals_brute_force_with_ties(rows, monkeypatch):
    monkeypatch.setattr("somnus.llm.topk_search.SEGMENT_ROWS", 60)
    monkeypatch.setattr("somnus.llm.topk_search.BLOCK_ROWS", 8)
    rng = np.random.default_rng(6)
    vectors = [(int(i), [int(x) for x in rng.integers(-3, 4, 5)]) for i in rng.permutation(200)]
    vectors += [(900, None), (901, [1, None]), (902, []), (None, [1])]
    table = rows(vectors + vectors[:5], "vec_id long, terms array<long>")
    got = defaultdict(list)
    for r in top_k(table.where("vec_id % 10 = 0"), table, k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    usable = {i: np.array(v + [0] * (5 - len(v))) for i, v in vectors if i is not None and v is not None and None not in v}
    for q in (i for i in usable if i % 10 == 0):
        best = sorted(((-int(usable[q] @ v), i) for i, v in usable.items() if i != q))[:7]
        assert got[q] == [(i, -s) for s, i in best]
    assert top_k(table.limit(0), table).count() == 0


# Page text -----------------------------------------------------------------

def test_article_without_furniture(rows):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article class="post"><header><h1>Tea &amp; <b>milk</b></h1></header><p>One<br>two&nbsp;&eacute; 3 &lt; 4
      <p class="advert">Buy<p>More <script>var a = "</p>";</script>text.<form><input>Send</form><aside>See also</aside>
      <section id="comments"><article>First!</article></section></article><!-- x --><footer>&copy; me</footer>"""
    got = extract_main_text(rows([(1, "http://a.org", page), (2, None, None), (3, "x", ""), (4, "x", "just <i>te</i>xt")], "page_id long, url string, html string"))
    assert {r.page_id: r.main_text for r in got.collect()} == {1: "Tea & milk One two é 3 < 4 More text.", 2: "", 3: "", 4: "just text"}


def test_unmarked_pages_lose_what_their_host_repeats(rows):
    rng = random.Random(7)
    frame, own = " ".join(f"menu{i}" for i in range(12)), [sentence(rng, 30) for _ in range(5)]
    pages = [(i, "https://h.org/1", f"<div>{frame}</div><div>{t}</div>") for i, t in enumerate(own)] + [(9, "https://h.org/2", f"<div>{frame}</div><div>{own[0]}</div>"),
             (10, "https://other.org/", f"<div>{frame}</div>")]
    got = {r.page_id: r.main_text for r in extract_main_text(rows(pages, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(own)) | {9: own[0], 10: frame}


def test_text_beside_a_short_article_is_judged(rows):
    rng = random.Random(8)
    frame, cited = (" ".join(f"{word}{i}" for i in range(12)) for word in ("menu", "cited"))
    quote, own = sentence(rng, 20), [sentence(rng, 30) for _ in range(4)]
    pages = [(i, "https://h.org/1", f"<div>{frame}</div><article>Teaser {i} {cited}</article><div>{t}</div>") for i, t in enumerate(own)]
    pages += [(8, "https://h.org/2", f"<article>{quote} {frame}</article>"), (9, "https://h.org/3", f"<div>{cited}</div><div>{quote}</div>")]
    got = {r.page_id: r.main_text for r in extract_main_text(rows(pages, "page_id long, url string, html string")).collect()}
    # repeats go outside articles, also where the others stand in articles, and stay within them
    assert got == {i: f"Teaser {i} {cited} {t}" for i, t in enumerate(own)} | {8: f"{quote} {frame}", 9: quote}


# URL filters ---------------------------------------------------------------

def test_rules_count_as_of_the_fetch(rows):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = rows([("bad", "domain", "Evil.org", "add", day(5)), ("bad", "domain", "evil.org", "add", day(6)), ("bad", "domain", "evil.org", "remove", day(10)),
                    ("bad", "domain", "evil.org", "add", day(20)), ("spam", "path", "ok.org/a/b", "ADD ", day(1)), ("bad", "domain", None, "add", day(1)),
                    ("bad", "domain", "twice.org", "add", day(3)), ("bad", "domain", "twice.org", "remove", day(3))],
                   "list_name string, kind string, value string, action string, listed_at timestamp")
    asked = [("http://www.evil.org/x", 4, 0), ("http://www.evil.org/x", 5, 1), ("https://u:p@EVIL.org:80", 9, 1), ("http://evil.org", 10, 0), ("http://evil.org", 25, 1),
             ("http://notevil.org", 7, 0), ("http://ok.org/a/b/c?q", 2, 1), ("http://ok.org/a/bc", 2, 0), (None, 7, 0), ("", 7, 0), ("http://twice.org", 5, 0)]
    captures = rows([(u, day(n), bool(w)) for u, n, w in [*asked, asked[1]]] + [("http://evil.org", None, False)], "url string, fetched_at timestamp, want boolean")
    got = filter_captures(captures, entries)
    assert got.count() == len(asked) + 2 and got.where(F.col("want") != F.col("is_blocked")).count() == 0
    assert filter_captures(captures, entries.limit(0)).where("is_blocked").count() == 0
