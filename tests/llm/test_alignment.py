"""Token alignment, repetition rules and hard negatives against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonescan.llm import byte_pair, queries, repetition, token_alignment
from zonescan.llm.hard_negatives import bounded_scores, hard_negatives, spanning_tree

SPECIAL_TEXTS = [
    None, "", " ", "a", "plain words here", "two  spaces", "lines\nand\n\nmore ", "tab\tand\x0bothers \t x", "mark ▁ inside",
    "<|endoftext|> is text", "</s> <s> <0x41>", "naïve 漢字かな 🙂🙂 é", "a\x00b", "plain words here", "long " * 3000 + "end",
]


def test_merge_path_finds_shared_values():
    rng = np.random.default_rng(3)
    for steps in (1, 3, 64):
        for size in (0, 1, 5, 200):
            a, b = (np.unique(rng.integers(0, 300, n)) for n in (size, 2 * size))
            at_a, at_b = token_alignment.merge_path(a, b, steps)
            shared = np.intersect1d(a, b)
            assert a[at_a].tolist() == shared.tolist() == b[at_b].tolist()


def test_alignment_equals_plain_comparison(spark):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, byte_pair.VOCAB_FILE))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=token_alignment.default_model_path())
    vocab = byte_pair.read_vocab(byte_pair.default_vocab_path())

    def piece(i: int) -> bytes:
        text = other.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if other.is_byte(i) else text.replace("▁", " ").encode()

    expected, links = {}, Counter()
    for n, text in enumerate(SPECIAL_TEXTS):
        a, b = one.encode(f" {text}", add_special_tokens=False).ids if text else [], other.encode(text or "")
        parts = [vocab.token_bytes[i] for i in a], [piece(i) for i in b]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            expected[n] = ([], [], [], [], [])
            continue
        ends = [dict(zip(np.cumsum([*map(len, p)]).tolist(), range(1, len(p) + 1))) for p in parts]
        shared = sorted(ends[0].keys() & ends[1].keys())
        at = [[e[s] for s in shared] for e in ends]
        own = [(a[i - 1], b[j - 1]) for i, j in zip(*at)]
        links.update(own)
        expected[n] = (a, b, *at, own)
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(SPECIAL_TEXTS)], "n int, text string")
    model = token_alignment.default_model_path()
    aligned = docs.select("n", token_alignment.alignment_column("text", vocab, model).alias("x"))
    for row in aligned.collect():
        assert (row.x.a, row.x.b, row.x.a_ends, row.x.b_ends) == expected[row.n][:4], SPECIAL_TEXTS[row.n]

    highest = defaultdict(int)
    for (_, b), uses in links.items():
        highest[b] = max(highest[b], uses)
    linked = token_alignment.alignment_column("text", vocab, model, token_alignment.linked_ids, token_alignment.LINKS)
    scored = token_alignment.score_links(docs.select("n", linked.alias("links")), "n")
    assert {r.n: (r.n_best, r.count_sum) for r in scored.collect()} == {
        n: (sum(links[p] == highest[p[1]] for p in e[4]), sum(links[p] for p in e[4])) for n, e in expected.items() if e[4]
    }


def test_rare_links_are_looked_up_too(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", 3)
    rows = [(1, [(1, 1, 5), (2, 1, 1)]), (2, [(1, 1, 2), (3, 2, 1)])]
    linked = spark.createDataFrame(rows, f"n int, links {token_alignment.LINKS}")
    assert {tuple(r) for r in token_alignment.score_links(linked, "n").collect()} == {(1, 5, 36), (2, 3, 15)}


def _repetition(text: str, least: int) -> tuple:
    """Measures of a text by comparing every pair of places."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    windows = Counter(tuple(words[i : i + 3]) for i in range(n - 2))
    repeated = {i + k for i in range(n - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    covered, longest = set(), 0
    for i in range(n):
        best = 0
        for j in set(range(n)) - {i}:
            same = 0
            while max(i, j) + same < n and words[i + same] == words[j + same]:
                same += 1
            best = max(best, same)
        if best >= least:
            covered |= set(range(i, i + best))
            longest = max(longest, best)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = re.findall(r"[#*$%&|<>]", text)
    return n, sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(repeated), len(covered), longest


def test_repetition_equals_plain_search(spark):
    rng = random.Random(5)
    texts = ["", " \n", "one", "a " * 30, "x y z x y z", "a\na\n a\na", "é é é\x85é", "a b c d a b c d e a b c d"]
    texts += [" ".join(rng.choices("abc#é\n", k=rng.randrange(60))) for _ in range(100)]
    docs = spark.createDataFrame([(t,) for t in [None, *texts]], "text string")
    for row in docs.select("text", repetition.repetition_column("text", 4).alias("found")).collect():
        measures = tuple(row.found[m] for m in repetition.MEASURES)
        assert measures == _repetition(row.text or "", 4), row.text
        assert sum(s.stop - s.start for s in row.found.spans) == row.found.covered_words


def test_long_repetitive_text_is_measured_whole():
    found = repetition.measure(["word " * 200_000])[0].as_py()
    assert (found["n_words"], found["covered_words"], found["longest_repeat"]) == (200_000, 200_000, 199_999)


def test_rules_reject_repetition_only(spark, tmp_path):
    rng = random.Random(2)
    fresh = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    quoted = f"{fresh} {' '.join(fresh.split()[:80])}"
    texts = {1: fresh, 2: quoted, 3: "short text", 4: "same words " * 100, 5: None}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.base_failed, r.kept) for r in queries.repetition_rules(spark, str(tmp_path)).collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False), 5: (True, False)}


def test_spanning_tree_is_shortest():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 20, (40, 3)).astype(float)
    order, parent, edges = spanning_tree(vectors)
    seen = {0}
    for at in order[1:].tolist():
        assert int(parent[at]) in seen
        seen.add(at)
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    total, left, groups = 0.0, len(vectors) - 1, list(range(len(vectors)))
    for i, j in sorted(((i, j) for i in range(40) for j in range(i)), key=lambda p: distances[p]):
        if groups[i] != groups[j]:
            total, left = total + distances[i, j], left - 1
            groups = [groups[i] if g == groups[j] else g for g in groups]
    assert len(seen) == 40 and not left and edges.sum() == pytest.approx(total)


def test_bounded_scores_lose_no_candidate():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 16)) * 200
    anchors, candidates = (np.floor(centres[rng.integers(0, 5, n)] + rng.normal(size=(n, 16)) * 5) for n in (60, 500))
    low = np.quantile(anchors @ candidates.T, 0.9, axis=1)
    high = np.quantile(anchors @ candidates.T, 0.95, axis=1)
    met = 0
    for at, near, scores in bounded_scores(anchors, spanning_tree(anchors), candidates, low, high):
        exact = candidates @ anchors[at]
        assert near.tolist() == np.flatnonzero((exact >= low[at]) & (exact <= high[at])).tolist()
        assert scores.tolist() == exact[near].tolist()
        met += 1
    assert met == 60


def _negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    """Hard negatives by scoring every pair."""
    known = [(i, label, np.floor(4 * np.array(v))) for i, label, v in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, label, v in known:
        if i not in anchors:
            continue
        scored = sorted((-int(w @ v), j, other) for j, other, w in known if j != i and len(w) == len(v))
        for best, p, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best][:3]
            out |= {(i, p, rank, n, -best, -score) for rank, (score, n, _) in enumerate(fitting, 1)}
    return out


def test_hard_negatives_equal_plain_search(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(3), [rng.choice((-1.0, 0.25, 0.5, 1.5)) for _ in range(4)]) for i in range(300)]
    rows += [(900, None, [1.0] * 4), (901, 1, None), (902, 1, []), (903, 1, [None] + [9.0] * 3), (904, 1, [float("nan")] * 4)]
    rows += [(905, 2, [float("inf")] * 4), (906, 1, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    got = hard_negatives(table.where("id % 10 = 0 or id > 899"), table, scale=4)
    expected = _negatives(rows, {i for i, *_ in rows if i % 10 == 0 or i > 899})
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 50
    assert hard_negatives(table.where(F.lit(False)), table).count() == 0
    assert hard_negatives(table, table.where(F.lit(False))).count() == 0
