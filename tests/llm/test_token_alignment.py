"""Token alignment against whole-text encoding and plain loops, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm import token_alignment as ta
from panelcast.workspace import cut_lineage

TEXTS = [
    None,
    "",
    " ",
    "Plain words, and a  few   spaces.\n\n  Indented\tline \n",
    "tokenization of unbelievable sesquipedalianisms " * 40,
    "Größe é 世界 \U0001f600 мир " * 9,
    "x" * 5000,
    "世界" * 700 + " end",
    "<|endoftext|> <s> </s> <unk> <0x0A>",
    "this one holds ▁ and has no tokens " * 9,
    "don't  split 123abc\t\n",
    "same text",
    "same text",
    "\x00\x1c x\x85 y z",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return ta.Tokenizers.read(os.path.join(folder, ta.A_FILE), os.path.join(folder, ta.B_FILE))


def plain(tokenizers, texts):
    """Columns of each text by encoding it whole and comparing all neighbouring tokens."""
    v = ta.Vocabularies(tokenizers)
    linked, rows = [], []
    for text in texts:
        whole = " " + text if text else ""
        a = v.a.encode(whole, add_special_tokens=False).ids
        b = v.b.encode(text) if text else []
        spelled = [b"".join(v.a_bytes[i] for i in a), b"".join(v.b_bytes[i] for i in b)]
        if spelled != [whole.encode()] * 2:
            a, b = [], []
        ends = [[sum(len(side[i]) for i in ids[: k + 1]) for k in range(len(ids))] if len(ids) < 9000 else None
                for side, ids in ((v.a_bytes, a), (v.b_bytes, b))]
        owner_a = [i for i, x in enumerate(a) for _ in v.a_bytes[x]]
        owner_b = [i for i, x in enumerate(b) for _ in v.b_bytes[x]]
        pairs = sorted(set(zip(owner_a, owner_b)))
        linked.append([(a[i], b[j]) for i, j in pairs])
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            i, j = x, y
        text = ";".join(groups)
        rows.append((len(a), len(b), len(groups), len(pairs), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    count = Counter(p for pairs in linked for p in set(pairs))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [
        (*row, sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs))
        for row, pairs in zip(rows, linked)
    ]


@pytest.mark.parametrize("range_chars", [1 << 16, 37])
def test_equals_whole_texts_whatever_the_ranges(spark, tokenizers, range_chars):
    rows = [(i if i != 5 else None, t, 1, 2) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, links int").repartition(3)
    aligned = cut_lineage(ta.align(docs, tokenizers, range_chars=range_chars))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = ta.link_counts(aligned.withColumn("sha", digest).drop("groups"), len(ta.Vocabularies(tokenizers).b_bytes))
    got = {r.key: tuple(r)[1:] for r in scored.select(
        "key", "n_a", "n_b", "n_groups", "n_links", "sha", "n_best", "count_sum").collect()}
    want = plain(tokenizers, TEXTS)
    assert len(got) == len(TEXTS)
    for i, row in enumerate(want):
        assert got[i if i != 5 else None] == row, TEXTS[i]
    assert want[9][0] == 0 and want[4][0] > 0


def test_fragments_compose_in_any_order(tokenizers):
    v = ta.Vocabularies(tokenizers)
    parts = [ta.fragment(v, *w) for w in ta.windows(" " + TEXTS[4][:300] + TEXTS[5], 11)]
    left = parts[0]
    for part in parts[1:]:
        left = ta.composed(v, left, part)
    right = parts[-1]
    for part in parts[-2::-1]:
        right = ta.composed(v, part, right)
    assert left.row() == right.row() and left.met and any(len(p.tail[0]) or len(p.tail[1]) for p in parts)


def test_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = cut_lineage(ta.align(docs, tokenizers))
    assert ta.link_counts(aligned, 32000).count() == 0
