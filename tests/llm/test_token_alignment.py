"""Links between the tokens of two tokenizers against a plain version that uses the tokenizer libraries alone."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratum.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]
#: Made-up texts, some of which one tokenizer can't give back.
TEXTS = ["Hello world, it's the year 2024!", "the cat and the dog and the cat", None, "", " ", "a", "A\n\n\tB   c ", "<|endoftext|> <s> </s> <0x41> plain", "▁ is no space",
         "naïve café 😀👍🏽 日本語のテキスト", "ﬁ ligature ① ½", "the the the the", "x" * 300, "the cat and the dog and the cat", "\x00\x01 control", "q" * 7 + " " * 40 + "zz", "the " * 3000 + "end"]


def plain_links(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of each text."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    plain = {b for r in (range(33, 127), range(161, 173), range(174, 256)) for b in r}
    others = iter(range(256, 512))
    byte_of = {chr(b if b in plain else next(others)): b for b in range(256)}
    grouped = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in (second.encode(text) if text else []) for p in [second.id_to_piece(i)]]
        groups, at = [], [0, 0]
        if text and all(b"".join(t for _, t in side) == (" " + text).encode() for side in (a, b)):
            while at[0] < len(a):
                taken, sizes = ([], []), [0, 0]
                while not taken[0] or sizes[0] != sizes[1]:
                    side = int(sizes[1] < sizes[0])
                    taken[side].append((a, b)[side][at[side]][0])
                    sizes[side] += len((a, b)[side][at[side]][1])
                    at[side] += 1
                groups.append(taken)
        grouped.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in grouped]
    count, most = Counter(pair for found in links for pair in found), defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(), sum(n for p, n in found.items() if count[p] == most[p[0]]),
             sum(n * count[p] for p, n in found.items()),
             hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode()).hexdigest() if g else "") for g, found in zip(grouped, links)]


@pytest.mark.parametrize("common", [1 << 20, 12, 0])
def test_links_match_the_libraries(spark, monkeypatch, common):
    """With all, few and no pairs sent to the tasks."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(token_alignment, "CHARACTERS_AT_ONCE", 500)
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row int").repartition(3)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in token_alignment.align_tokens(spark, table, *FILES).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_links(TEXTS)
    assert any(got[i][0] > 0 and got[i][2] < got[i][0] for i in got)


def test_no_texts_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "the cat"), (1, "the cat"), (1, "the cat")], "doc_id bigint, text string")
    got = token_alignment.align_tokens(spark, table, *FILES).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None"] and len({(r.n_links, r.count_sum) for r in got}) == 1 and got[0].count_sum == 3 * got[0].n_links
    assert token_alignment.align_tokens(spark, table.limit(0), *FILES).count() == 0


def test_long_runs_of_blanks_are_split_like_short_ones(spark):
    texts = ["a" + blanks * 400_000 + "b c" for blanks in (" ", "\n \t")] + ["the " * 20_000 + "end"]
    whole = token_alignment.align_tokens(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), *FILES)
    got = {r.doc_id: (r.n_a, r.n_groups) for r in whole.collect()}
    assert got[2] == (20_001, 20_001) and all(got[i][0] > 0 for i in (0, 1))
