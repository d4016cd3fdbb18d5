"""Fill-in-the-middle texts against plain string code, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from panelcast.llm import infilling as fim

TEXTS = [None, "", "a", "é世\U0001f600 b", "holds <M> itself", "<", "x<P", "<S", "long text é " * 20_000, "same", "same"]


def plain_version(key, text):
    text = text or ""
    sha = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(sha[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (n, "plain", None, None, text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return (n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
    return (n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_texts_equal_plain_strings(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("<PSM> aé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    rows = [(i or None, t, [1], "form") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra array<int>, form string")
    stored = fim.store(docs).drop("text")
    made = fim.fill_in_middle(stored).select(
        "doc_id", "infilled.n", "infilled.form", "infilled.prefix_chars", "infilled.middle_chars", "infilled.frames"
    )
    got = {r.doc_id: r for r in made.collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for key, text, *_ in rows:
        frames = [fim.Frame(f.units, bytes(f.data)) for f in got[key].frames]
        new = "".join(map(fim.unpacked, frames))
        assert (*got[key][:5][1:], new) == plain_version(key, text)
        back = fim.restored(frames, got[key].form)
        assert "".join(map(fim.unpacked, back)) == (text or "")
        assert fim.digest(back) == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("size", [1, 2, 7])
def test_frames_behave_like_strings(size):
    rng = random.Random(size)
    text = "".join(rng.choice("ab<é") for _ in range(60))
    frames = fim.packed(text, size)
    for _ in range(300):
        a, b = sorted(rng.choices(range(61), k=2))
        part = fim.cut(frames, a, b)
        assert "".join(map(fim.unpacked, part)) == text[a:b] and fim.length(part) == b - a
        word = "".join(rng.choice("ab<é") for _ in range(3))
        assert fim.find(frames, word, a) == text.find(word, a)


def test_a_cut_keeps_the_frames_it_does_not_go_through():
    frames = fim.packed("x" * 10 + "y" * 10 + "z" * 10, 10)
    part = fim.cut(frames, 5, 30)
    assert [f.data for f in part[1:]] == [f.data for f in frames[1:]] and part[0].data != frames[0].data


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(fim.store(docs)).count() == 0
