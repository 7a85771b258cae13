"""The registered corpus queries, column by column, against plain Python over the stored tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from feedloom.llm import queries
from feedloom.sources.tables import read_table


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts(spark, folder, table="documents", key="doc_id", column="text"):
    """The stored texts by id, in the order of their ids."""
    return {r[0]: r[1] for r in sorted(read_table(spark, folder, table).select(key, column).collect(), key=lambda r: str(r[0]).zfill(20))}


def smallest_reachable(n, links):
    """For each of ``n`` numbers the smallest one that the links lead to."""
    low = list(range(n))

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        low[max(a, b)] = min(a, b)
    return [top(i) for i in range(n)]


def test_archived_pages(spark, folder):
    payloads = {i: (t or "").encode() for i, t in texts(spark, folder, "pages", "page_id", "html").items()}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    want = {}
    for i, p in payloads.items():
        again = len(p) >= 100 and first[p] != i
        want[i] = (len(p), hashlib.sha256(p).hexdigest(), "revisit" if again else "response", first[p] if again else None)
    got = queries.archived_pages(spark, folder).collect()
    assert len(got) == len(want)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want


def test_sharded_documents(spark, folder):
    docs = {i: (t or "").encode() for i, t in texts(spark, folder).items()}
    got = queries.sharded_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in docs.items()}
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(docs)


def test_documents_without_repeats(spark, folder):
    seen, want = set(), {}
    for i, t in texts(spark, folder).items():
        t = (t or "").encode()
        strings = [t[j : j + 50] for j in range(len(t) - 49)]
        cut = np.zeros(len(t) + 1, bool)
        for j, s in enumerate(strings):
            if s in seen:
                cut[j : j + 50] = True
        seen.update(strings)
        kept = bytes(np.frombuffer(t, np.uint8)[~cut[:-1]])
        want[i] = (len(t), int(cut.sum()), int(np.count_nonzero(cut[:-1] & ~cut[1:])), hashlib.sha256(kept).hexdigest())
    got = queries.documents_without_repeats(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want and len(got) == len(want)
    assert any(n for _, n, _, _ in want.values())


def test_document_quality(spark, data_dir):
    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir, "labels").collect()}
    got = queries.document_quality(spark, data_dir).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts(spark, data_dir))
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    held = [(r.score, labels[r.doc_id]) for r in got if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([s for s, q in held if q == x] for x in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.95


def test_near_duplicate_documents(spark, folder):
    docs = texts(spark, folder)
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    prints = []
    for t in docs.values():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().translate(lower))
        shingles = [b" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        h = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        prints.append(sum(1 << b for b in range(64) if 2 * int((h >> np.uint64(b) & np.uint64(1)).sum()) > len(h)))
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    ids = list(docs)
    want = {i: (f"{p:016x}", ids[c]) for i, p, c in zip(ids, prints, smallest_reachable(len(ids), links), strict=True)}
    got = queries.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want and len(got) == len(want)


def test_benchmark_leaks(spark, folder):
    def words(t):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)

    windows = defaultdict(set)
    for r in read_table(spark, folder, "benchmark").collect():
        if own := words(r.text):
            for j in range(max(1, len(own) - 9)):
                windows[tuple(own[j : j + 10])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    want = {}
    for i, t in texts(spark, folder).items():
        own, hit, items = words(t), set(), set()
        for n in sizes:
            for j in range(len(own) - n + 1):
                if found := windows.get(tuple(own[j : j + n])):
                    hit.update(range(j, j + n))
                    items |= found
        want[i] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    got = queries.benchmark_leaks(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == want and len(got) == len(want)
    assert any(w[-1] for w in want.values())


def test_packed_documents(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}")
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts(spark, folder).items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    sizes = {i: len(x) for i, x in ids.items()}
    for parts, size in [*((pieces[i], n) for i, n in sizes.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == size if size is not None else at <= 2048
    assert sum(sizes.values()) > 0.95 * 2048 * (len(sequences) - 1)


def test_near_duplicate_embeddings(spark, folder):
    rows = sorted(read_table(spark, folder, "embeddings").collect(), key=lambda r: r.vec_id)
    column = next(c for c, kind in read_table(spark, folder, "embeddings").dtypes if kind.startswith("array"))
    by_label = defaultdict(list)
    for i, r in enumerate(rows):
        v = r[column]
        if r.label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            by_label[r.label, len(v)].append(i)
    links = []
    for own in by_label.values():
        m = np.array([rows[i][column] for i in own], float)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        links += [(own[a], own[b]) for a, b in np.argwhere(np.tril(m @ m.T >= 0.93, -1))]
    n_links = np.bincount(np.array(links, int).ravel(), minlength=len(rows))
    low = smallest_reachable(len(rows), links)
    want = {r.vec_id: (int(n), rows[c].vec_id, c == i) for i, (r, n, c) in enumerate(zip(rows, n_links, low, strict=True))}
    got = queries.near_duplicate_embeddings(spark, folder).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want and len(got) == len(want)
