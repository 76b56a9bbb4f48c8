"""Embeddings, URLs, archives and token totals against brute force on small rows."""

from __future__ import annotations

import gzip
import hashlib
import re
from itertools import product

import numpy as np
import pytest

from stratum.llm.cap_filters import CapCode, cosine_groups
from stratum.llm.token_counts import commit_changes, deletes, inserts, revisions, token_totals
from stratum.llm.url_filter import PATTERN_RULES, SITE_RULES, judge
from stratum.llm.web_archive import assemble_captures, read_records, write_archives


def test_close_vectors_are_found_and_counted(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + rng.normal(size=24) * 0.15).tolist(), i % 2) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1), (302, None, 0), (303, [0.0] * 24, 0), (304, [None] * 24, 0), (305, [float("nan")] * 24, 0), (306, rows[0][1], None)]
    got = {r.vec_id: r for r in cosine_groups(spark, spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    whole = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 302]
    links = {i: sum(j != i and m == n and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93 for j, w, n in whole) for i, v, m in whole}
    found = sum(got[i].n_links for i in links)
    assert len(got) == len(rows) and 0.97 * sum(links.values()) <= found <= sum(links.values())
    assert all(got[i].n_links <= n for i, n in links.items())
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(302, 307))


@pytest.mark.parametrize("directions", [64, 1024, 2048])
def test_close_pairs_share_a_filter_however_many_there_are(directions):
    rng = np.random.default_rng(5)
    one, other = np.moveaxis(np.linalg.qr(rng.normal(size=(1000, 64, 2)))[0], -1, 0)
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    code = CapCode(64, directions, 0.93)
    filed = [set(zip(*(v.tolist() for v in code.exceeded(vectors)))) for vectors in (one, near)]
    assert len({row for row, _ in filed[0] & filed[1]}) > 990


def test_the_longest_site_rule_decides(spark):
    cases = {"http://WWW.Example.com/en/1?q": ("www.example.com/en/", "allow"), "https://a.example.com/en/": ("example.com/en/", "block"),
             "x://example.com/english": ("com/", "allow"), "http://notexample.com/en/": ("com/", "allow"), "http://b.net/es/#t": ("net/es/", "block"),
             "http://com": None, "http://spam-farm.example.org/": ("link farm", "block"), "no address": None, "": None}
    pages = spark.createDataFrame([*enumerate(cases), (20, None), (0, "http://com")], "page_id bigint, url string")
    rows = judge(spark, pages, SITE_RULES + PATTERN_RULES).collect()
    assert len(rows) == len(cases) + 2
    for r in rows:
        want = cases.get(r.page.url)
        assert (r.rule and (r.rule["name"], r.rule.verdict)) == want


def test_every_rule_that_fits_is_fetched(spark):
    hosts = [f"{a}{b}.example.{c}" for a, b, c in product(["spam", "link", "SPAM-", "link-", "my-link", ""], ["farm", "farms"], ["org", "com"])]
    hosts += ["casino.example.org", "porn.example.net", "www.example.com"]
    paths = ["", "/"] + [f"/{a}/{b}{c}" for a, b, c in product(["shop", "store", "Account", "user", "en", "es"], ["cart", "Basket", "login"], ["", "/", "s"])]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    rules = SITE_RULES + PATTERN_RULES
    rows = judge(spark, spark.createDataFrame([(url,) for url in urls], "url string"), rules).collect()
    assert len(rows) == len(urls)
    for r in rows:
        fits = [(rule.rank, rule.name, rule.verdict) for rule in rules if re.search(rule.pattern, r.host + r.path)]
        assert (tuple(r.rule) if r.rule else None) == max(fits, default=None), r.page.url


def test_archives_give_back_every_capture(spark, scratch):
    long = "ü" * 600
    pages = [(1, "http://a/", long), (2, "http://b/\r\nx", long), (3, None, "WARC/1.1\r\n\r\n"), (4, "http://d/", None), (4, "http://d/", "WARC/1.1\r\n\r\n"), (None, "u", "t")]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/warc")
    rows = assemble_captures(read_records(spark, f"{scratch}/warc")).collect()
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    got = sorted((str(r.metadata.page_id), r.answer.kind, r.answer.payload_digest, r.answer.payload_bytes, r.metadata.refers_to) for r in rows)
    assert got == sorted((str(i), "revisit" if i == 1 else "response", sha(t), len((t or "").encode()), 2 if i == 1 else None) for i, _, t in pages)
    assert all(r.request is not None for r in rows)
    assert {bytes(r.answer.payload).decode() for r in rows if r.answer.payload is not None} == {t or "" for _, _, t in pages}


def test_totals_follow_changes_and_ignore_repeats(spark, scratch):
    counted = lambda *rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, n_tokens bigint")
    a, b, c = ("web", "en", "v1", 10), ("web", "en", "v1", 5), (None, "fr", "v1", 7)
    commit_changes(inserts(counted(a, b, c)), scratch, 1)
    for _ in range(2):
        commit_changes(deletes(counted(c)).unionByName(revisions(counted(b), counted(("web", "en", "v1", 6)))), scratch, 2)
    assert [tuple(r) for r in token_totals(spark, scratch).collect()] == [("web", "en", "v1", 2, 16)]


def test_archive_records_have_the_headers_that_the_format_requires(spark, scratch):
    pages = [(1, "http://a.example/", "x" * 2000), (2, "http://b.example/", "x" * 2000), (3, None, None)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/w")
    archives = [gzip.decompress(bytes(r.content)).decode() for r in spark.read.format("binaryFile").load(f"{scratch}/w").collect()]
    heads = [dict(line.split(": ", 1) for line in part.split("\r\n\r\n")[0].split("\r\n")[1:])
             for archive in archives for part in archive.split("WARC/1.1")[1:]]
    assert len(heads) == 9
    assert all({"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= head.keys() for head in heads)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["WARC-Date"]) for head in heads)
    revisit, = (head for head in heads if head["WARC-Type"] == "revisit")
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/" and revisit["WARC-Refers-To-Date"] == revisit["WARC-Date"]
