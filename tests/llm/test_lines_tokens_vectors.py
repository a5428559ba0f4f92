"""Line removal, token alignment and whitening against plain versions on small tables.

All texts and vectors here are made up for the tests.
"""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlab.llm import jobs, line_dedup, token_alignment, whitening
from tractlab.llm.storage import materialise

SCHEMA = "doc_id long, text string, owner long, h1 string, DROPPED int"
ODD = [None, "", "\n\n", " \t", "short", "x" * 50_000, "Ünïcödé lines, ÄÖ\r\nünïcödé lines, ÄÖ"]


def documents(spark, texts, keys=None):
    """Documents with columns whose names the operators use inside."""
    keys = range(len(texts)) if keys is None else keys
    return spark.createDataFrame([(k, t, 7, "x", 1) for k, t in zip(keys, texts)], SCHEMA)


def line_texts(seed, count):
    rng = random.Random(seed)
    lines = [f"line number {k} of the common ones" for k in range(12)] + ["tiny", "", "  "]
    made = []
    for k in range(count):
        parts = [rng.choice(lines) for _ in range(rng.randint(0, 9))] + [f"own line of text {k % 40}"]
        parts = [f"\t{p.upper()} " if rng.random() < 0.3 else p for p in parts]
        rng.shuffle(parts)
        made.append("\n".join(parts))
    return made


def plain_line_removal(rows):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    owner = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                owner[key(line)] = min(doc_id, owner.get(key(line), doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or owner[key(x)] == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("batches", "fanout"), [(1, 3), (4, 2), (7, 2)])
def test_repeated_lines_stay_in_their_first_document_only(spark, batches, fanout):
    texts = ODD + line_texts(1, 150) + ODD + ["own line of text 3"] * 3
    keys = list(range(len(texts)))
    random.Random(2).shuffle(keys)
    keys[10:13] = [None, None, 5]  # rows without a key, and a key that repeats
    found = line_dedup.drop_repeated_lines(documents(spark, texts, keys), batches=batches, fanout=fanout)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_line_removal(list(zip(keys, texts)))


def test_no_documents_give_no_lines(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_runs_are_merged_by_level_and_hold_each_line_once(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    lines = line_dedup.line_hashes(documents(spark, line_texts(3, 60)))
    held = 0
    for k in range(6):
        held += runs.add(lines.where(F.col("doc_id") % 6 <= k)).count()
    assert [len(level) for level in runs.levels] == [0, 1, 1]
    assert runs.held().count() == held == lines.select("h1", "h2").distinct().count()
    runs.drop()


@pytest.fixture(scope="module")
def models():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, models):
    """Groups by the set of shared offsets, pairs by nested loops, ids by the JSON's own library."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    first.encode_special_tokens = True
    byte_of = token_alignment._byte_characters()

    def pieces(text):
        a = [(k, bytes(byte_of[c] for c in first.id_to_token(k)))
             for k in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, bytes([int(p[1:-1], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
             for k, p in ((k, second.id_to_piece(k)) for k in second.encode(text))]
        return a, b

    aligned = []
    for text in texts:
        a, b = pieces(text) if text else ([], [])
        if any(b"".join(p for _, p in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        ends = [list(itertools.accumulate(len(p) for _, p in side)) for side in (a, b)]
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            for (k, _), end in zip((a, b)[side], ends[side]):
                groups[next(c for c in cuts if c >= end)][side].append(k)
        aligned.append((len(a), len(b), [groups[c] for c in cuts]))
    links = [Counter((p, q) for g in groups for p in g[0] for q in g[1]) for _, _, groups in aligned]
    count = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (p, _), n in count.items():
        highest[p] = max(highest[p], n)
    for (n_a, n_b, groups), found in zip(aligned, links):
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        yield (n_a, n_b, len(groups), sum(found.values()), written,
               sum(n for pair, n in found.items() if count[pair] == highest[pair[0]]),
               sum(n * count[pair] for pair, n in found.items()))


@pytest.mark.parametrize("frequent", [0, 40, 1 << 18])
def test_token_alignment_equals_shared_offsets_and_nested_loops(spark, models, frequent):
    texts = [
        "Plain words, and then some more of them.", "Plain words, and then nothing", None, "",
        "Füße, naïve café 日本語テキスト 🙂", "a <s> b <|endoftext|> c <unk>", "two  spaces\n\n\tand a tab ",
        "▁ is written like a space", "\xa0ﬁ ½", "x" * 3_000, "12345 678 9.0 don't we'll", " ", "Plain words",
        "Plain words",
    ]
    aligned = materialise(token_alignment.align_tokens(documents(spark, texts), *models), "aligned")
    counts = materialise(token_alignment.pair_counts(aligned), "counts")
    support = token_alignment.link_support(aligned, counts, frequent_pairs=frequent)
    found = aligned.join(support, "row").orderBy("doc_id").select(
        "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"
    )
    assert [tuple(r) for r in found.collect()] == list(plain_alignment(texts, models))


def test_alignment_of_no_documents(spark, models):
    aligned = materialise(token_alignment.align_tokens(documents(spark, []), *models), "aligned")
    counts = token_alignment.pair_counts(aligned)
    assert token_alignment.link_support(aligned, counts).count() == 0


def test_stretches_and_irregular_groups_at_random():
    rng = random.Random(5)
    for _ in range(300):
        last = rng.randint(1, 60)
        sides = [sorted({last, *rng.sample(range(1, last + 1), rng.randint(0, last))}) for _ in "ab"]
        cuts = sorted(set(sides[0]) & set(sides[1]))
        expected = [[sum(e <= c for e in side) for c in cuts] for side in sides]
        found = token_alignment.shared_ends(*map(np.array, sides))
        assert [x.tolist() for x in found] == expected


def test_wide_groups_pair_every_token(monkeypatch):
    a, b = np.array([1, 2, 1, 5, 5]), np.array([7, 7, 8, 9])
    ends_a, ends_b = np.array([3, 5]), np.array([3, 4])
    usual = token_alignment._linked_pairs(a, b, ends_a, ends_b)
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 3)
    merged = token_alignment._linked_pairs(a, b, ends_a, ends_b)
    assert [x.tolist() for x in usual] == [x.tolist() for x in merged]
    assert dict(zip(usual[0].tolist(), usual[1].tolist()))[(1 << 32) + 7] == 4


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, x array<long>, key string, component int")


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    rows = np.rint(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * [9000, 900, 90, 9, 400, 50] + 1e5)
    rows = rows.astype(int)
    table = [(k, r.tolist(), "a", 1) for k, r in enumerate(rows)]
    odd = [(900, None, "a", 1), (901, [], "a", 1), (902, [1, None, 3, 4, 5, 6], "a", 1), (903, [1, 2], "a", 1)]
    out = whitening.whiten(vectors(spark, table + odd), "vec_id", "x", components=6).toPandas()
    assert len(out) == 400 * 6 and (out["n"] == 400).all()
    near = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(near.T @ near / 400)
    expected = (near @ directions / np.sqrt(values))[:, ::-1]
    found = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((found * expected).sum(axis=0))
    np.testing.assert_allclose(found * signs, expected, atol=1e-8)
    shares = out.groupby("component")["explained"].first()
    np.testing.assert_allclose(shares, values[::-1] / values.sum(), rtol=1e-9)
    totals = [sum(column) for column in rows.T.tolist()]
    exact = [sum((400 * x - s) ** 2 for x, s in zip(row, totals)) for row in rows.tolist()]
    assert [int(d) for d in out.groupby("vec_id")["deviation"].first()] == exact
    assert out["identity_error"].max() < 1e-9


def test_whitening_of_constant_and_repeated_vectors(spark):
    rows = [(None, [5, 1, 3], "a", 1), (1, [5, 2, 3], "a", 1), (1, [5, 2, 3], "a", 1)]
    out = whitening.whiten(vectors(spark, rows), "vec_id", "x").toPandas()
    assert len(out) == 9 and out.loc[out["component"] == 1, "whitened"].notna().all()
    assert out.loc[out["component"] > 1, "whitened"].isna().all()
    assert out["identity_error"].max() < 1e-9
    same = whitening.whiten(vectors(spark, rows[1:]), "vec_id", "x").toPandas()
    assert len(same) == 6 and same["whitened"].isna().all() and (same["deviation"] == 0).all()
    assert whitening.whiten(vectors(spark, []), "vec_id", "x").count() == 0


def test_fixed_point_entries(spark):
    rows = [([0.5, -0.0001, float("nan")],), ([float("inf"), 1e30, None],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(whitening.fixed_point("v", 1024, 100))
    assert [r[0] for r in found.collect()] == [[612, 99, None], [None, None, None], None]


def test_jobs_return_a_row_for_each_input_row(spark, sf0001, models):
    lines = jobs.repeated_lines(spark, sf0001)
    tokens = jobs.token_alignment(spark, sf0001, os.path.dirname(models[0]))
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert lines.count() == tokens.count() == n
    assert tokens.where("n_a = 0 and groups_sha256 != ''").count() == 0
    white = jobs.whitened_embeddings(spark, sf0001)
    assert white.select("vec_id", "component").distinct().count() == white.count() > 0
