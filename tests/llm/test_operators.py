"""The corpus operators against brute force, round trips and held-out labels, on rows built here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedloom.llm import decontamination, embeddings, extraction, lm_scoring, packing, quality, repeats, sharding, simhash, warc
from feedloom.llm.frames import components, numbered
from feedloom.llm.queries import tokenizer_definition

#: Made-up texts with what real tables hold too: nulls, blanks, repeats, other scripts and one very long text.
ODD = [None, "", " \n", "a", "a", "one two", "ONE  two\nthree four", "É é… 日本語 テスト x", "ab " * 20_000, "x" * 5_000]


def documents(spark, texts, extra=True):
    rows = [(i, t, "kept", 1.5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string, score double").repartition(3)
    return df if extra else df.select("doc_id", "text")


def made_up_texts(n=60, seed=3):
    """Random prose whose documents share passages of many lengths, at many places."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(80)]
    shared = [" ".join(r.choices(words, k=r.randint(5, 40))) for _ in range(8)]
    out = []
    for _ in range(n):
        parts = [" ".join(r.choices(words, k=r.randint(0, 30))) for _ in range(3)]
        out.append(" ".join(p + " " + r.choice(shared)[r.randint(0, 9) :] for p in parts))
    return [*out, *out[:5], *ODD]


def test_numbers_have_no_gaps(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 5).alias("k")).repartition(6)
    got = Counter((r.k, r.at) for r in numbered(df, "k", "at", "test").collect())
    sizes = Counter(r.k for r in df.collect())
    assert got == Counter({(k, i): 1 for k, n in sizes.items() for i in range(n)})


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(5, 9), (9, 5), (7, 7), (200, 300), (200, 301)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {5: 5, 9: 5, 200: 200, 300: 200, 301: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sharding_moves_rows_only_into_the_new_shard(spark):
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for n in range(2, 30):
        after = sharding.jump_hash(keys, n)
        assert (after[after != before] == n - 1).all() and abs((after == n - 1).mean() - 1 / n) < 0.02
        before = after
    rows = sharding.sharded(documents(spark, ODD), "doc_id", 4).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        raw = (ODD[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        assert r.grown_shard in (r.shard, 4)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_warc_round_trip(spark, tmp_path):
    pages = [(3, "http://a/ü", "long page " * 30), (1, "http://a/2\r\nX: y", "long page " * 30), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", "WARC/1.1\r\n\r\n" * 20)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.register(spark)
    for how in ("gzip", "none"):
        path = f"file://{tmp_path}/{how}"
        records = warc.archive_records(df, "page_id", "url", "html")
        records.write.format("warc").mode("append").option("compression", how).option("splitbytes", "500").save(path)
        read = spark.read.format("warc").load(path)
        got = {r.record_id: r for r in read.collect()}
        assert len(got) == len(pages)
        for key, _, html in pages:
            r = got[f"<urn:page:{'' if key is None else key}>"]
            raw = (html or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(raw), f"sha256:{hashlib.sha256(raw).hexdigest()}")
            assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:1>") if key == 3 else ("response", None))
            assert r.payload == (None if key == 3 else raw)
        assert read.where("record_type = 'revisit'").count() == 1
        assert read.where("record_id in ('<urn:page:2>', '<urn:page:5>') and payload_bytes > 0").count() == 1
        assert spark.read.format("warc").option("payload", "false").load(path).where("payload is not null").count() == 0


def brute_repeats(rows, length):
    seen = {}
    for key, t in rows:
        b = (t or "").encode()
        for j in range(len(b) - length + 1):
            seen[b[j : j + length]] = min(key, seen.get(b[j : j + length], key))
    out = {}
    for key, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for j in range(len(b) - length + 1):
            if seen[b[j : j + length]] < key:
                gone[j : j + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        out[key] = len(b), spans, bytes(x for x, g in zip(b, gone) if not g)
    return out


@pytest.mark.parametrize(("length", "crowd"), [(30, 64), (50, 64), (27, -1), (50, -1), (50, 1)])
def test_repeats_equal_brute_force(spark, length, crowd):
    texts = made_up_texts()
    df = documents(spark, texts)
    left = repeats.without_repeats(df, length=length, crowd=crowd)
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in left.collect()}
    assert got == brute_repeats(list(enumerate(texts)), length)
    for r in repeats.without_repeats(df, length=length, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_interval_tree_has_every_common_prefix():
    assert sorted(repeats._intervals(np.array([3, 5, 5, 2, 4]), 3)) == [(3, 0, 3), (4, 4, 5), (5, 1, 3)]


def test_lm_scores_prefer_the_target(spark):
    r = random.Random(1)
    target = [" ".join(r.choices("red green blue".split(), k=30)) for _ in range(40)]
    other = [" ".join(r.choices("one two three".split(), k=30)) for _ in range(40)]
    df = documents(spark, target + other + ODD)
    rows = {x.doc_id: x for x in lm_scoring.cross_entropy_difference(df, documents(spark, target)).collect()}
    assert max(rows[i].score for i in range(40)) < 0 < min(rows[i].score for i in range(40, 80))
    assert len(rows) == 80 + len(ODD) and rows[80].n_tokens == 0 and rows[80].score == 0


def brute_losses(texts, model, every, strength=50):
    """Mean loss of each text under the word pairs of ``model``; ``every`` has all texts of both models."""
    split = [[b"", *w] if (w := (t or "").encode().lower().split()) else [] for t in texts]
    model, every = ([[b"", *w] for t in x if (w := (t or "").encode().lower().split())] for x in (model, every))
    one, two, common = Counter(x for w in model for x in w), Counter(p for w in model for p in zip(w, w[1:])), Counter(x for w in every for x in w)

    def loss(a, b):
        alone = (one[b] + len(one) * common[b] / common.total()) / (one.total() + len(one))
        return -math.log((two[a, b] + strength * alone) / (one[a] + strength))

    return [sum(map(loss, w, w[1:])) / max(1, len(w) - 1) for w in split]


@pytest.mark.parametrize("most_bits", [11, 2])
def test_lm_scores_use_every_word(spark, monkeypatch, most_bits):
    monkeypatch.setattr(lm_scoring, "BLOCK", 5_000)  # words and pairs are counted over several blocks
    monkeypatch.setattr(lm_scoring, "MOST_BITS", most_bits)  # and their counts added up in one or several levels
    r = random.Random(8)
    texts = made_up_texts() + [" ".join(f"w{r.randrange(6_000)}" for _ in range(300)) for _ in range(30)]
    target = texts[10:20] + [" ".join(f"w{r.randrange(3_000)}" for _ in range(300)) for _ in range(30)]
    rows = {x.doc_id: x for x in lm_scoring.cross_entropy_difference(documents(spark, texts), documents(spark, target)).collect()}
    assert len(rows) == len(texts)
    for name, model in (("target_loss", target), ("background_loss", texts)):
        assert [rows[i][name] for i in range(len(texts))] == pytest.approx(brute_losses(texts, model, texts + target))


def test_lm_scores_tell_rare_words_apart(spark):
    common = [f"c{i}" for i in range(3_000)]
    target = [" ".join(common)] * 3 + ["topic theme subject"]
    docs = [*target, "topic theme subject", "other strange matter"]
    rows = {x.doc_id: x.score for x in lm_scoring.cross_entropy_difference(documents(spark, docs), documents(spark, target)).collect()}
    assert rows[4] < rows[5] and rows[5] > 0


def test_quality_on_held_out_rows(spark):
    r = random.Random(2)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(300)]
    good = [" ".join(r.choices(words, k=50)) + "." for _ in range(400)]
    bad = ["!! ".join(r.choices(words, k=50)).upper() for _ in range(100)]
    texts = good + bad + ODD
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(500)] + [(500, None)], "doc_id long, quality int")
    rows = quality.quality_scores(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= x.score <= 1 for x in rows)
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 5 == 0) for x in rows)
    held = [x for x in rows if x.held_out and x.doc_id < 500]
    assert sum(x.predicted == (x.doc_id < 400) for x in held) / len(held) > 0.97
    assert {x.score for x in quality.quality_scores(documents(spark, ODD), labels.limit(0)).collect()} == {0.5}


def brute_simhash(text):
    w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_equal_brute_force(spark):
    r = random.Random(4)
    base = [r.choices("abcdefghij", k=150) for _ in range(6)]
    texts = [" ".join(b[:i] + ["z"] + b[i:]) for b in base for i in range(0, 150, 6)] + ODD
    prints = [brute_simhash(t) for t in texts]
    root = list(range(len(texts)))
    while True:
        new = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
        if new == root:
            break
        root = new
    rows = {x.doc_id: x for x in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].simhash % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component for i in range(len(texts))] == root


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_links_join_all_near_fingerprints(spark, segments):
    r = random.Random(segments)
    prints = {r.getrandbits(64) for _ in range(200)}
    center = r.getrandbits(64)
    prints |= {center ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for _ in range(400)}  # a crowd
    prints |= {p ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for p in list(prints)[:150]}
    signed = [p - (p >> 63 << 64) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed * 2], "simhash long")
    links = [tuple(x) for x in simhash.near_links(df, 2, segments).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)

    def groups(pairs):
        root = {p: p for p in signed}
        while True:
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root

    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= 2]
    assert groups(links) == groups(near)


def test_contamination_equals_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    items = [("b", texts[0][20:200]), ("a", texts[1][5:150]), ("short", "one TWO"), ("c", None), ("d", "--"), ("a", texts[2])]
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in enumerate(texts):
        w, hit, names = plain(t), set(), set()
        for name, item in items:
            p = plain(item)
            for k in range(max(1, len(p) - 9) if p else 0):
                one = p[k : k + 10]
                for at in range(len(w) - len(one) + 1):
                    if w[at : at + len(one)] == one:
                        names.add(name)
                        hit.update(range(at, at + len(one)))
        want[i] = len(w), hit, sorted(names)
    table = spark.createDataFrame(items, "item_id string, text string")
    for size in (8_000_000, 200):  # in one pass and in several
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", size)
        df = documents(spark, texts)
        rows = decontamination.contamination(df, table).collect()
        assert {r.doc_id: (r.n_words, {i for h in r.hits for i in range(h.first, h.end)}, r["items"]) for r in rows} == want
        clean = sorted(r.doc_id for r in decontamination.without_leaks(df, table).collect())
        assert clean == [i for i, x in want.items() if not x[1]]
    assert decontamination.contamination(df, table.limit(0)).where("size(hits) > 0").count() == 0


def test_benchmark_parts_are_released_in_turn(spark, monkeypatch):
    live = []

    class Counted:
        def __init__(self, part):
            self.part = part
            live.append(1)

        def destroy(self):
            live.pop()
            self.part.destroy()

        def __reduce__(self):
            return self.part.__reduce__()

    make = decontamination._passages

    def one(*args):
        assert not live
        return Counted(make(*args))

    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 200)
    monkeypatch.setattr(decontamination, "_passages", one)
    texts = made_up_texts(10)
    items = spark.createDataFrame(list(enumerate(texts[:4])), "item_id long, text string")
    for search in (decontamination.contamination, decontamination.without_leaks):
        assert search(documents(spark, texts), items).count() > 0
        assert not live


def test_packing(spark):
    from tokenizers import Tokenizer

    definition = tokenizer_definition(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_str(definition)
    texts = made_up_texts() + ["It's 5.5, isn't it... <|endoftext|> \x01 a\x01b İİ, é́."]
    rows = packing.packed(packing.token_pieces(documents(spark, texts), definition, 256, 1), 256).collect()
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces)]))[:-1]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 256 and sum(fill.values()) > 0.9 * 256 * len(fill)


def test_packing_plan_uses_every_piece():
    counts = np.random.default_rng(5).integers(0, 40, 513)
    counts[0], counts[100] = 0, 100_000
    used = Counter()
    for lengths, n in packing.packing_plan(counts):
        assert sum(lengths) <= 512 and n > 0
        for x in lengths:
            used[x] += n
    assert used == Counter({i: int(n) for i, n in enumerate(counts) if n})
    assert packing.packing_plan(np.zeros(513, int)) == []


def test_main_text():
    page = (
        "<html><head><title>T</title><style>p{}</style><body><header><h1>Site</h1></header><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies. Really.</div><article><header><h1>A head&shy;line &amp; more</h1></header>"
        "<p>First <b>bo</b>ld,\n text<br>goes on.<p>Second &lt;p&gt;. <script>var t='</p>'</script><div class=comments><p>Nice post, thanks.</div>"
        "</article><aside>More. Links.</aside><footer>&copy; me</footer>"
    )
    assert extraction.main_text(page) == "A head­line & more First bold, text goes on. Second <p>."
    bare = "<ul><li>Home<li>News<li>Help</ul>" + "<div>A longer paragraph, with some commas, and a full stop.</div>" * 3
    assert extraction.main_text(bare) == " ".join(["A longer paragraph, with some commas, and a full stop."] * 3)
    assert [extraction.main_text(x) for x in (None, "", "<", "<!-- ", "<p>", "<script>x")][:2] == ["", ""]


@pytest.mark.parametrize("icon", ["<svg/>", '<svg class="i" data-x="a>b" />', "<svg viewBox='0 0 1 1'><text>x</text></svg>"])
def test_main_text_goes_on_after_an_icon(icon):
    page = f"{icon}<article><p>Before, one. {icon}After, two.</p><p>Third, as well.</p></article>"
    assert extraction.main_text(page) == "Before, one. After, two. Third, as well."
    assert extraction.main_text(f"{page}<svg><path d=''/></svg>") == "Before, one. After, two. Third, as well."


PROSE = "A paragraph of some length, with commas, and a full stop. " * 7


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><p>{}</p></body>",
        "<body class='no-sidebar fixed-header'><article><p>{}</p></article></body>",
        "<article class='post comments-open'><p>{}</p></article>",
        "<main id=widget><p>{}</p></main>",
        "<div class='sidebar layout'><p>{}</p></div><div class=sidebar><p>More, to read.</p></div>",
        "<form id=page><div><p>{}</p></div></form>",
    ],
)
def test_names_of_furniture_never_drop_the_article(page):
    assert extraction.main_text(page.format(PROSE)) == PROSE.strip()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><p class="a"">{0}</p></article>', "{0}"),
        ("<article><p>{0}</p><p title=it's>{0}</p><p>{0}</p></article>", "{0} {0} {0}"),
        ("<article><p title='a > b'>{0}</p><p data-x=\"it's\">{0}</p></article>", "{0} {0}"),
        ('<article><div class="banner"><h1>A headline</h1></div><p>{0}</p></article>', "A headline {0}"),
        ('<article><p>{0}</p><div class="social-policy"><p>{0}</p></div></article>', "{0} {0}"),
        ('<div class="post-header"><h1>A headline</h1></div><div class="text"><p>{0}</p><p>{0}</p></div>', "A headline {0} {0}"),
        # made-up reader comments
        ("<article><p>{0}</p><p>{0}</p></article><div id=disqus_thread><p>Nice, thanks.</p></div>", "{0} {0}"),
        ("<main><p>{0}</p><p>{0}</p><div id=disqus_thread><p>Nice, thanks.</p></div></main>", "{0} {0}"),
        ("<main><h1>A headline</h1><p>{0}</p><p>{0}</p><article class=comment><p>Nice, thanks.</p></article></main>", "A headline {0} {0}"),
        ("<p>{0}</p><p>{0}</p><div class='cookie-banner'><p>We use cookies, as others do.</p></div>", "{0} {0}"),
    ],
)
def test_untidy_markup_and_names_lose_no_article_text(page, text):
    assert extraction.main_text(page.format(PROSE)) == text.format(PROSE.strip())


def test_text_that_is_all_in_named_elements_stays():
    # Made-up forum posts.
    posts = [f"Post {i}, which says a few words, and ends." for i in range(5)]
    assert extraction.main_text("".join(f"<div class=comment>{x}</div>" for x in posts)) == " ".join(posts)


def test_short_items_between_paragraphs_stay():
    items = [f"item no {i:02}" for i in range(10)]
    lists = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    table = "<table>" + "".join(f"<tr><td>{x}</td><td>{i}</td></tr>" for i, x in enumerate(items)) + "</table>"
    cells = [y for i, x in enumerate(items) for y in (x, str(i))]
    text = PROSE.strip()
    menu = "<div><ul><li><a>Home</a><li><a>News</a></ul></div>"
    for short, words in ((lists, items), (table, cells)):
        inside = " ".join([text, *words, text])
        assert extraction.main_text(f"<body>{menu}<p>{text}</p>{short}<p>{text}</p>{menu}") == inside
        assert extraction.main_text(f"{menu}<div><p>{text}</p>{short}</div>{menu}") == " ".join([text, *words])


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 64)  # the crowded group spans several blocks
    g = np.random.default_rng(6)
    center = g.standard_normal(16)
    near = center + 0.17 * g.standard_normal((250, 16))
    v = [*near.tolist(), *([near[0].tolist()] * 40), *g.standard_normal((100, 16)).tolist()]
    rows = [(i, x, i % 7 and 1) for i, x in enumerate(v)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 1), (904, v[0], None), (905, [1.0], 1), (906, [2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    use = [(i, np.array(x) / np.linalg.norm(x), k) for i, x, k in rows if i < 900 or i > 904]
    links = {i: {j for j, y, m in use if j != i and k == m and len(x) == len(y) and x @ y >= 0.93} for i, x, k in use}
    got = {r.vec_id: r for r in embeddings.linked_embeddings(df).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    found, there = sum(got[i].n_links for i in links), sum(map(len, links.values()))
    assert 0.999 * there <= found <= there
    assert all(got[i].n_links <= len(x) for i, x in links.items())
    assert got[905].component == got[906].component == 905
    assert {got[i].component for i in range(250) if i % 7 and len(links[i]) > 20} == {min(i for i in range(250) if i % 7 and links[i])}


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    definition = tokenizer_definition()
    assert repeats.without_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert sharding.sharded(none, "doc_id", 3).count() == 0
    assert lm_scoring.cross_entropy_difference(none, none).count() == 0
    assert packing.packed(packing.token_pieces(none, definition, 64, 1), 64).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.linked_embeddings(vectors).count() == 0


def test_quality_learns_from_a_bounded_sample(spark):
    r = random.Random(8)
    texts = [" ".join(r.choices(["plain", "words", "of", "prose"], k=40)) + "." if i % 2 else "$$ 99 !! " * r.randint(5, 30) for i in range(1500)]
    df = documents(spark, texts).repartition(12)
    labels = spark.createDataFrame([(i, i % 2) for i in range(1500)] * 2, "doc_id long, quality int")
    rows = quality.document_features(df.select("doc_id", "text"))
    model = quality.learned(rows, labels, sample=200)
    x = np.array([r.features for r in rows.orderBy("doc_id").collect()])
    assert ((model.score(x) >= 0.3) == (np.arange(1500) % 2 == 1)).mean() > 0.98
    assert quality.learned(rows, labels, sample=200).score(x).tolist() == model.score(x).tolist()
