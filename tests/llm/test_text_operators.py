"""Text operators against brute force, on small rows with nulls, empty and very long texts, ties and repeats.

All personal data and insults here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import byte_bpe, personal_data
from stratum.llm.components import connected_components, spanning_links
from stratum.llm.contamination import find_benchmark_text
from stratum.llm.repeated_passages import remove_repeated_passages, suffix_order
from stratum.llm.shuffles import CLEAN_UP, shuffles_deleted_after_use
from stratum.llm.simhash import fingerprint_links, simhash_groups
from stratum.llm.toxicity import score_toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], DOCS)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprints_link_exactly_within_the_distance(spark, distance):
    rng = np.random.default_rng(distance)
    prints = {int(p) for p in rng.integers(0, 2**63, 60, dtype=np.uint64)}
    for near in list(prints):
        for _ in range(6):
            flips = rng.choice(16 if rng.random() < 0.5 else 64, rng.integers(1, 6), replace=False)
            prints.add(near ^ sum(1 << int(f) for f in flips))
    values = np.array(sorted(prints), np.uint64)
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= distance, 1))
    want = dict(zip(*(x.tolist() for x in spanning_links(values.view(np.int64)[a], values.view(np.int64)[b]))))
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print bigint")
    got = connected_components(spark, fingerprint_links(rows, distance))
    assert {r.node: r.component for r in got.collect()} == want


def test_simhash_groups_keep_every_row(spark):
    prose = " ".join(f"word{i}" for i in range(300))
    texts = [(5, prose), (3, prose.upper()), (3, "other words entirely here"), (7, None), (6, " \t"), (None, prose)]
    got = sorted((str(r.doc_id), r.component_id) for r in simhash_groups(spark, documents(spark, texts)).collect())
    assert got == sorted([("5", 3), ("3", 3), ("3", 3), ("7", 6), ("6", 6), ("None", 3)])
    assert simhash_groups(spark, documents(spark, [])).count() == 0


def test_benchmark_words_match_brute_force(spark):
    rng = np.random.default_rng(4)
    say = lambda n: " ".join(rng.choice(["a", "b", "C", "é"], n))
    items = [(1, say(15)), (2, say(3)), (10, "the the the"), (None, "lone passage"), (4, None), (5, "--"), (1, say(14))]
    texts = [(i, say(int(rng.integers(0, 60)))) for i in range(30)]
    texts += [(40, f"x {items[0][1]}, y"), (41, "THE the\nthe the"), (42, None), (43, "lone-passage"), (40, "z")]
    found = find_benchmark_text(spark, documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    got = sorted((r.doc.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect())
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
    want = []
    for doc, text in texts:
        words, hits, ids = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            size = min(13, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == own[i:i + size]:
                        hits.update(range(j, j + size))
                        ids |= {str(item)} - {"None"}
        want.append((doc, len(words), len(hits), sorted(ids)))
    assert got == sorted(want)


def test_benchmark_search_takes_long_repetitive_texts(spark):
    """Tables of zeros and other filler: few different words, in all orders."""
    rng = np.random.default_rng(5)
    items = [(1, "0 " * 5_000), (2, " ".join(rng.choice(["0", "1"], 5_000)))]
    texts = [(1, "0 " * 100_000), (2, items[1][1] + " 2"), (3, "0 1 " * 50_000), (4, "0 " * 12)]
    found = find_benchmark_text(spark, documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    before = time.monotonic()
    got = {r.doc.doc_id: r for r in found.collect()}
    assert time.monotonic() - before < 30
    assert (got[1].n_hit, got[4].n_hit, got[4].item_ids) == (100_000, 0, [])
    assert "1" in got[1].item_ids and got[2].n_hit == 5_000 and "2" in got[2].item_ids


def test_benchmark_search_without_documents_or_items_and_with_other_columns(spark):
    items = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    docs = documents(spark, [(1, "one two three")]).withColumns({c: F.lit(c) for c in ("found", "doc", "n_words", "hits", "item_ids")})
    row = find_benchmark_text(spark, docs, items).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.doc.found, row.doc.doc) == (3, 2, ["1"], "found", "doc")
    assert find_benchmark_text(spark, docs.limit(0), items).count() == 0
    assert find_benchmark_text(spark, docs, items.limit(0)).first().n_hit == 0


def test_personal_spans_of_odd_texts(spark):
    texts = ["a@b.com_x@y.org", "1.2.3.4.5 256.1.1.1", "12--4111 1111-1111 1111", "é😀+49 123 45678 9", "a" * 50_000, "a@" + "b." * 20_000 + "c",
             None, "", "GB82 WEST 1234 5698 7654 32", "my SSN: 123-45-6789", "123-45-6789"]
    found = personal_data.find_personal_data(documents(spark, enumerate(texts))).orderBy("doc.doc_id").collect()
    spans = [[s for kind in personal_data.BASE_KINDS + personal_data.MORE_KINDS for s in r[kind.name]] for r in found]
    assert spans == [["email:0:7", "email:7:15"], ["ip:0:7"], ["card:4:23"], ["phone:2:17"], [], ["email:0:40003"], [], [], ["iban:0:27"],
                     ["social_security:8:19"], []]
    hidden = [r.text for r in personal_data.redact(documents(spark, enumerate(texts))).orderBy("doc_id").collect()]
    assert hidden[0] == "<EMAIL><EMAIL>" and hidden[3] == "é😀<PHONE>" and hidden[6:8] == [None, ""] and hidden[10] == texts[10]


def personal_parts(spark, texts):
    """Per text the pieces that count as personal, and the redacted text."""
    docs = documents(spark, enumerate(texts))
    names = [kind.name for kind in personal_data.BASE_KINDS + personal_data.MORE_KINDS]
    found = personal_data.find_personal_data(docs).orderBy("doc.doc_id").collect()
    cut = lambda text, span: text[int(span.split(":")[1]):int(span.split(":")[2])]
    return ([[cut(r.doc.text, s) for name in names for s in r[name]] for r in found],
            [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()])


def test_numbers_are_found_whatever_follows_them(spark):
    # Published example numbers, not real accounts or cards.
    german, british, amex, visa = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "378282246310005", "4111 1111 1111 1111"
    cases = {f"{german} Bank": [german], f"{german} BIC COBADEFF": [german], f"{british} 12 Main": [british], f"é😀 {german} {british} 7": [german, british],
             f"IT20 {german} A": [german], f"{german}1": [], f"Amex {amex} 12/27": [amex], "visa 4222222222222 12/27": ["4222222222222"],
             f"card {amex} 371449635398431": [amex, "371449635398431"], f"{visa} 12/27": [visa], f"12/27 {visa}": [visa], visa: [visa], f"{amex} 12/27": []}
    found, hidden = personal_parts(spark, cases)
    assert dict(zip(cases, found)) == cases
    assert hidden[:4] == ["<IBAN> Bank", "<IBAN> BIC COBADEFF", "<IBAN> 12 Main", "é😀 <IBAN> <IBAN> 7"]
    assert hidden[6] == "Amex <SHORT_CARD> 12/27" and hidden[9] == "<CARD_AMONG_DIGITS> 12/27"


def test_context_words_count_for_every_number_after_them(spark):
    # Numbers made up for the test.
    far = "SSN 123-45-6789" + "." * 60 + "987-65-4321"
    found, hidden = personal_parts(spark, ["SSN: 123-45-6789, 987-65-4321", "cards 1, card 378282246310005, 371449635398431", far])
    assert found == [["123-45-6789", "987-65-4321"], ["378282246310005", "371449635398431"], ["123-45-6789"]]
    assert hidden[0] == "SSN: <SOCIAL_SECURITY>, <SOCIAL_SECURITY>"


def test_token_ids_equal_the_tokenizer_librarys_and_decode_exactly(spark):
    rng = np.random.default_rng(9)
    signs = list("ab1'' '  \n\t.streVvelmd'é  ²😀-")
    texts = ["".join(rng.choice(signs, n)) for n in rng.integers(0, 80, 300)] + ["x" * 20_000, "", None]
    whole = tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    coded = byte_bpe.encode_documents(spark, documents(spark, enumerate(texts)), RANKS, decode=True)
    for r in coded.withColumn("again", byte_bpe.decode_column(spark, coded.ids, RANKS)).collect():
        text = texts[r.doc.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text) and bytes(r.decoded) == bytes(r.again) == text.encode()
        assert (r.ends or [0])[-1] == len(text.encode())


def test_suffixes_are_in_order():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 20):
        text = rng.integers(97, 97 + letters, 300).astype(np.uint8)
        keys = [text.tobytes()[i:i + 16].ljust(16, b"\0") for i in suffix_order(text, 16, np.ones(len(text), bool))]
        assert len(keys) == 300 and keys == sorted(keys)


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(7)
    blocks = ["".join(rng.choice(list("abcdé "), 40)) for _ in range(8)]
    texts = [(int(i), "".join(rng.choice(blocks, rng.integers(0, 6)))) for i in rng.integers(0, 30, 40)] + [(99, None), (98, "a" * 200), (97, "a" * 90)]
    content = [(i, (t or "").encode()) for i, t in texts]
    first = {}
    for i, t in content:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(first.get(t[k:k + 50], i), i)
    want = []
    for i, t in content:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            gone[k:k + 50] |= first[t[k:k + 50]] < i
        want.append((i, len(t), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    got = remove_repeated_passages(spark, documents(spark, texts)).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == sorted(want)


def test_passages_of_exact_length_are_found_at_the_edges_of_texts(spark):
    rng = np.random.default_rng(13)

    def text(size):
        return "".join(rng.choice(list("abcdefghij"), size))

    texts, want = [], {}
    for i in range(0, 400, 4):
        shared = text(50)
        # The whole passage at the end or start of a text, and once all but its last byte.
        texts += [(i, text(rng.integers(0, 60)) + shared), (i + 1, shared + "." + text(rng.integers(0, 60))),
                  (i + 2, shared[:49] + "!" + text(rng.integers(0, 60))), (i + 3, "?" + shared)]
        want |= {i: 0, i + 1: 50, i + 2: 0, i + 3: 50}
    got = remove_repeated_passages(spark, documents(spark, texts))
    assert {r.doc_id: r.n_removed for r in got.collect()} == want


def test_passages_of_empty_tables_missing_ids_and_clashing_columns(spark):
    assert remove_repeated_passages(spark, documents(spark, [])).collect() == []
    few = remove_repeated_passages(spark, documents(spark, [(1, "ab"), (2, "ab"), (3, None)])).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in few) == [(1, 2, 0), (2, 2, 0), (3, 0, 0)]
    # A row without an id is last; rows with the same id don't take from each other.
    rows = [(None, "x1" * 40), (5, "x1" * 40), (5, "x1" * 40), (None, "y2" * 30), (None, "y2" * 30)]
    clashing = documents(spark, rows).withColumn("node", F.lit("n")).withColumn("owner", F.lit("o")).withColumn("n_bytes", F.lit(0))
    got = remove_repeated_passages(spark, clashing).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, 60, 0), (0, 60, 0), (0, 80, 80), (5, 80, 0), (5, 80, 0)]


def test_used_shuffles_setting_is_put_back(spark):
    before = spark.conf.get(CLEAN_UP)
    with pytest.raises(ValueError), shuffles_deleted_after_use(spark):
        assert spark.conf.get(CLEAN_UP) == "true"
        raise ValueError
    assert spark.conf.get(CLEAN_UP) == before


def test_toxic_texts_are_found_in_held_out_rows(spark):
    rng = np.random.default_rng(11)
    plain, rude = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["grobble", "snarfle", "blurgh"]
    rows = [(i, " ".join([*rng.choice(plain, 60), *(rng.choice(rude, 3) if i % 5 == 0 else [])])) for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)] + [(None, 1, 1), (401, None, 1)], "doc_id bigint, quality int, toxic int")
    scored = score_toxicity(spark, documents(spark, [*rows, (900, None)]), labels).select("doc.doc_id", "scores.toxic").collect()
    held = [(r.doc_id % 5 == 0, r.toxic > 0.5) for r in scored if 401 < r.doc_id < 900]
    assert len(scored) == 601 and np.mean([a == b for a, b in held]) > 0.98


def test_pipeline_keeps_clean_rows_and_columns(spark, scratch):
    clean = " ".join(f"plain{i}" for i in range(80))
    documents(spark, [(1, clean), (2, clean), (3, "write to me@mail.example.com " + clean[::-1]), (4, None)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(20)))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id: (r.text or "")[:12] for r in docs.collect()} == {1: clean[:12], 3: "write to <EM", 4: ""}
    assert corpus_pipeline.run(spark, scratch).where(F.size("ids") >= 0).count() == 3


def test_different_texts_of_one_id_all_stay(spark, scratch):
    one, two, three = (" ".join(f"{word}{i}" for i in range(80)) for word in ("red", "green", "blue"))
    docs = documents(spark, [(5, one), (5, two), (5, two), (6, two), (2, three), (5, three), (None, one)])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, one), (5, two), (2, three), (0, one)])


def test_near_duplicates_keep_other_columns_whatever_their_names(spark, scratch):
    docs = documents(spark, [(1, "a b c d"), (2, "a b c d"), (None, "x")]).withColumns({c: F.lit(c) for c in ("print", "doc", "component")})
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.print, r.doc, r.component) for r in kept.collect()) == [
        (0, "print", "doc", "component"), (1, "print", "doc", "component")]
