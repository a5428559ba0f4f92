"""Corpus operators against brute force, exact round trips and odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import gzip
import itertools
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlab.llm import (
    contamination,
    language,
    licences,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    urls,
    warc,
)
from tractlab.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, kept int, n_words string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def table(spark, texts):
    """Documents with two more columns whose names results use too."""
    rows = [(k, t, "en", f"s{k % 3}", 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows(spark):
    rows = [(None, "some text here", None, None, None, None), (1, None, "en", "s", 0, ""),
            (2, "", None, None, 1, None), (3, " \n\t ", "de", "s", 1, "a"),
            (4, prose(1, 5000), "en", "s", 1, "a"), (4, prose(1, 5000), "en", "s", 1, "a"),
            (5, "x" * 300_000, "en", "s", 1, "a"), (6, "one", "en", "s", 1, "a")]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))}


def brute_components(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    changed = True
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.randint(0, 9999)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    bases = [prose(k, 60 + 20 * k) for k in range(6)]
    texts = [edited(b, e, 10 * e + k) for k, b in enumerate(bases) for e in (0, 0, 1, 1, 2, 3, 4, 6, 9)]
    texts += ["two words", "Two words", "", None, "   ", "other words"]
    random.Random(4).shuffle(texts)
    found = near_duplicates.near_duplicates(
        table(spark, texts), shingle_words=size, min_percent=percent).collect()
    expected = brute_components(texts, size, percent)
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(expected))
    assert all(r["n_shingles"] == len(shingles(texts[r["doc_id"]], size)) for r in found)


def test_near_duplicates_of_odd_rows(spark):
    rows = odd_rows(spark)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(rows).collect()}
    assert len(found) == 7 and all(r["kept"] for r in found.values())
    assert found[4]["n_rows"] == 2 and found[None]["component_id"] is None
    left = near_duplicates.drop_near_duplicates(rows)
    assert left.columns == rows.columns and left.count() == 7
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(5, 5), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 140)}}


def test_quality_counts_match_their_definitions(spark):
    texts = [prose(1, 300), "ab " * 400, "line one\nline two\nline one\n\n\n", "a #b <c>", None, "",
             prose(2, 40) + " " + prose(3, 12) + " " + prose(3, 12),
             "".join(random.Random(1).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=6000))]
    found = {r["doc_id"]: r for r in quality.quality_report(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + d for i, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        assert found[k]["n_words"] == len(words)
        assert found[k]["word_chars"] == sum(map(len, words))
        assert found[k]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[k]["n_dup_lines"] == len(lines) - len(set(lines))
        assert found[k]["n_repeat_words"] == len(covered)
        assert found[k]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert [found[k]["kept"] for k in range(8)] == [True] + [False] * 5 + [False, False]
    rows = odd_rows(spark)
    assert quality.quality_report(rows).count() == 8 and quality.keep_good(rows).columns == rows.columns


def test_leaks_are_found_verbatim_and_reordered(spark):
    item = prose(50, 40)
    parts = [" ".join(item.split()[k : k + 10]) for k in range(0, 40, 10)]
    texts = [prose(1, 200) + " " + item.upper() + " " + prose(2, 50),
             " ".join([prose(3, 30), parts[2], prose(4, 9), parts[0], parts[3], prose(5, 9), parts[1]]),
             prose(6, 300) + " " + parts[0], None, "", prose(7, 20_000)]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, prose(51, 20))], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.contaminated_documents(table(spark, texts), items).collect()}
    assert set(found) == {0, 1}
    assert found[0]["coverage"] == 1.0 and found[0]["n_tiles"] == 1
    assert found[1]["coverage"] == 1.0 and found[1]["longest"] >= 10
    rows = odd_rows(spark)
    assert contamination.drop_contaminated(rows, items).count() == rows.count()
    assert contamination.drop_contaminated(rows, items.limit(0)).count() == rows.count()


def test_tiles_are_greedy_and_disjoint():
    tiles = contamination.greedy_tiles([1, 2, 3, 4, 5, 6, 7, 8], [5, 6, 7, 8, -1, 1, 2, 3, 4, 9, 1, 2, 3], 3)
    assert sorted(tiles) == [(0, 5, 4), (4, 0, 4)]


def _by_pattern(text):
    """Plain finds by the stated patterns, run as they are."""
    out = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and pii.passes_luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_plain_personal_data_equals_the_patterns():
    rng = random.Random(7)
    pieces = ["@", ".", "a", "b.c", "-", "+", " ", "1", "23", "256", "192.168.0.1", "4111 1111 1111 1111", "(", ")", "é", "x@y.zz", "+49 30 1234567"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert [tuple(s) for s in pii.plain_spans(text)] == _by_pattern(text), text
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")


def test_disguised_data_maps_back_to_the_source():
    cases = {
        "write to jane (at) example [dot] org now": "jane (at) example [dot] org",
        "mail jane at example dot org please": "jane at example dot org",
        "mail jаne@exаmple.org": "jаne@exаmple.org",
        "call plus four nine three zero one two three four five six": "plus four nine three zero one two three four five six",
        "ip １９２.１６８.０.１ ok": "１９２.１６８.０.１",
    }
    for text, wanted in cases.items():
        plain, added = pii.find_spans(text)
        assert wanted in [text[s.start : s.end] for s in added], (text, plain, added)
    for text in ("we met at the dot", "look at example.com", "one two", "", None):
        assert pii.find_spans(text) == ([], [])


def test_personal_data_of_odd_rows(spark):
    rows = odd_rows(spark)
    assert all(r["spans"] == [] for r in pii.find_personal_data(rows).collect())
    masked = spark.createDataFrame([("a b@c.de f", ), (None,)], "text string").select(pii.masked(F.col("text")))
    assert [r[0] for r in masked.collect()] == ["a <email> f", None]


def test_packing_keeps_every_text_and_all_limits(spark):
    texts = [prose(k, 1 + (k * 37) % 150) for k in range(120)] + [prose(500, 730)] * 3 + [None, "", "  lead"]
    bins = packing.pack_documents(table(spark, texts), capacity=200, per_source=2).collect()
    pieces = {}
    for b in bins:
        assert b["n_words"] == sum(b["piece_words"]) <= 200
        held = [t for t in b["texts"]]
        assert len(held) == len(set(held))
        for d, n, t in zip(b["doc_ids"], b["piece_nos"], b["texts"], strict=True):
            pieces.setdefault(d, {})[n] = t
        assert max(np.bincount([d % 3 for d in b["doc_ids"]])) <= 2
    assert {d: "".join(p[n] for n in sorted(p)) for d, p in pieces.items()} == {
        k: t or "" for k, t in enumerate(texts)}
    assert sum(len(b["doc_ids"]) for b in packing.pack_documents(odd_rows(spark)).collect()) >= 8


def test_near_copies_go_to_different_sequences(spark):
    texts = [edited(prose(k, 40), edit, k) for k in range(5) for edit in (0, 1, 2)]
    docs = table(spark, texts).withColumn("group", F.when(F.col("doc_id") < 12, F.floor(F.col("doc_id") / 3)))
    bins = packing.pack_documents(docs.coalesce(1), capacity=400, per_source=99, cluster="group").collect()
    held = [[d // 3 for d in b["doc_ids"] if d < 12] for b in bins]
    assert all(len(groups) == len(set(groups)) for groups in held)
    assert sorted(d for b in bins for d in b["doc_ids"]) == list(range(15))
    # Documents without a group may share a sequence.
    assert any(sum(d >= 12 for d in b["doc_ids"]) > 1 for b in bins)


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a.example/ä b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""),
            (5, "u\r\nX: y", "\r\n\r\n" * 5), (None, "u", "<p>é</p>"), (6, "v", "z" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), records_per_file=2)
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == 7 and all(r["verified"] for r in found.values())
    for key, _, html in rows:
        r, payload = found[f"urn:page:{'' if key is None else key}"], (html or "").encode()
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == warc.digest(payload)
        assert r["payload"] is None if r["record_type"] == "revisit" else r["payload"] == payload
    refers = {k.rpartition(":")[2]: r["refers_to"] for k, r in found.items()}
    assert refers == {"1": None, "3": "urn:page:1", "": "urn:page:1", "2": None, "4": "urn:page:2", "5": None, "6": None}
    for file in (tmp_path / "a").glob("part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_broken_archives_are_errors():
    whole = warc.record("1", "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert next(warc.read_records(whole)).block.endswith(b"payload")
    with pytest.raises(ValueError):
        list(warc.read_records(whole[:-12]))


def test_languages_are_told_apart(spark):
    def text(k, letters):
        rng = random.Random(k)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))

    rows = [(k, text(k, "abcdeé" if k % 2 else "efghaö"), "aa" if k % 2 else "bb") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 120"))
    held = docs.where("doc_id >= 120")
    found = held.select("lang", language.language_of(F.col("text"), model, docs).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang_pred"] for r in found]) > 0.95
    assert model.predict(None) == model.predict("12 3!") == ("und", 0.0)
    assert language.fit_language_model(docs.limit(0)).predict("abc") == ("und", 0.0)
    long = "abc é" * 200_000
    assert sum(len(b) for b in language.gram_buckets(long)) == 3 * len(long) - 3


def test_url_rules_and_templates(spark):
    rules = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/")]
    cases = {"http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "https://example.net/de/1#x": ("example.net", "/de/1", "net/", "block"),
             "http://x.net": ("x.net", "", None, "allow"), "http://notnet/": ("notnet", "/", None, "allow"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "a://b?c://d": ("b", "", None, "allow")}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(cases)], "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:5] for r in urls.filter_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    # One branch of the host is bad, the other good; most of both is unlabelled.
    rows = [(k, f"http://h.example/{'ads' if k % 2 else 'news'}/{k}", k % 2 == 1 if k < 60 else None) for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = urls.filter_urls(pages, [], bad=F.col("bad")).collect()
    assert all(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in found)
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_licences_in_other_wording_are_found(spark):
    from tractlab.llm.licence_texts import LICENCE_TEXTS
    mit = next(body for name, body in LICENCE_TEXTS if name == "MIT")
    texts = ["Copyright (c) 2020 Someone\n" + mit.replace("\n", "\r\n").replace('"', "“").upper(),
             "intro\nReleased under the MIT Licence\nmore", mit + " and more", None, "", "plain text"]
    found = {(r["doc_id"], r["licence"], r["scope"], r["line_no"]) for r in licences.find_licences(table(spark, texts)).collect()}
    assert found == {(0, "MIT", "document", None), (1, "MIT", "line", 1)}


def test_full_texts_of_long_licences_are_found(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    if not all((folder / name).exists() for name in names):
        pytest.skip("no licence texts on this machine")
    texts = [(folder / name).read_text(encoding="utf-8") for name in names]
    texts.append(texts[0].replace("[yyyy] [name of copyright owner]", "2020 Someone"))
    found = licences.find_licences(table(spark, texts)).where("scope = 'document'").collect()
    assert {r["doc_id"]: r["licence"] for r in found} == dict(enumerate([*names.values(), "Apache-2.0"]))


def test_repeated_passages_exact_and_fuzzy(spark):
    passage = prose(70, 80)
    texts = [prose(1, 100) + " " + passage + " " + prose(2, 100), prose(3, 30) + " " + passage + " " + prose(4, 40),
             edited(passage, 4, 1) + " " + prose(5, 200), prose(6, 400),
             prose(7, 100) + " " + " ".join(passage.split()[:30]), None, ""]
    found = {r["doc_id"]: r for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {1, 2} and all(r["other"] == 0 for r in found.values())
    assert (found[1]["start"], found[1]["end"], found[1]["other_start"], found[1]["identity"]) == (30, 110, 100, 1.0)
    assert found[2]["end"] - found[2]["start"] >= 70 and found[2]["identity"] < 1
    assert passages.repeated_passages(odd_rows(spark)).count() == 0


def test_best_chain_matches_all_predecessors():
    rng = random.Random(2)
    for _ in range(50):
        seeds = sorted({(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(25)})
        best = {}
        for here, there in seeds:
            before = [best[a, b] - passages.GAP_COST * (here - a + there - b) for a, b in best if a < here and b < there]
            best[here, there] = passages.SEED_WORDS + max([0.0, *before])
        chain = passages.chain_seeds(seeds)[0]
        cost = sum(passages.GAP_COST * (c - a + d - b) for (a, b), (c, d) in itertools.pairwise(chain))
        assert passages.SEED_WORDS * len(chain) - cost == pytest.approx(max(best.values()))


def test_a_weak_tail_does_not_hide_a_passage(spark):
    passage, entries = prose(80, 60), [prose(90 + k, 3) for k in range(4)]

    def page(seed):
        listed = " ".join(f"{prose(seed + k, 5)} {e}" for k, e in enumerate(entries))
        return f"{prose(seed + 10, 30)} {passage} {listed} {prose(seed + 11, 30)}"

    found = passages.repeated_passages(table(spark, [page(100), page(200)])).collect()
    assert [(r["doc_id"], r["start"], r["end"], r["identity"]) for r in found] == [(1, 30, 90, 1.0)]

def test_a_passage_goes_on_after_an_insertion(spark):
    words = prose(81, 98).split()
    longer = " ".join([*words[:49], prose(82, 12), *words[49:]])
    found = passages.repeated_passages(table(spark, [" ".join(words), longer])).collect()
    assert [(r["start"], r["end"], r["other_start"], r["other_end"]) for r in found] == [(0, 110, 0, 98)]
    assert found[0]["identity"] == pytest.approx(98 / 110)

def test_each_copy_of_a_passage_is_reported(spark):
    passage = prose(83, 70)
    twice = " ".join([prose(84, 40), passage, prose(85, 40), passage])
    found = passages.repeated_passages(table(spark, [passage, twice])).collect()
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in found) == [(1, 40, 110), (1, 150, 220)]

def test_fragments_in_earlier_documents_do_not_hide_a_passage(spark):
    texts, expected = [], set()
    for k in range(12):
        words = prose(300 + k, 60).split()
        texts += [f"{prose(400 + k, 30)} {' '.join(words[:45])} {prose(500 + k, 30)}",
                  f"{prose(900 + k, 30)} {' '.join(words[15:])} {prose(950 + k, 30)}"]
        expected.add((len(texts) + 1, len(texts), 20, 80))
        texts += [f"{prose(600 + k, 20)} {' '.join(words)} {prose(700 + k, 20)}",
                  f"{prose(800 + k, 20)} {' '.join(words)}"]
    found = passages.repeated_passages(table(spark, texts)).collect()
    assert {(r["doc_id"], r["other"], r["start"], r["end"]) for r in found} == expected
    assert len(found) == len(expected)


def test_a_bad_branch_deep_in_the_path_is_blocked(spark):
    rows = []
    for k in range(400):
        branch = "/a/b/c/d/bad" if k % 2 else "/a/b/c/d/good"
        rows.append((k, f"http://h.org{branch}/e{k % 7}/{k}", bool(k % 2) if k % 4 < 2 else None))
    rows.append((400, "http://h.org" + "/x" * 3_000, None))
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {r["page_id"]: r["verdict"] for r in urls.filter_urls(pages, [], bad=F.col("bad")).collect()}
    assert found == {k: "block" if k % 2 and k < 400 else "allow" for k in range(401)}


def plain_tiles(item, document, least):
    """The longest free common run again and again, found by trying every pair of starts."""
    item, document, covered = list(item), list(document), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(document)):
                n = 0
                while a + n < len(item) and b + n < len(document) and item[a + n] == document[b + n] >= 0:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return covered
        item[a : a + n], document[b : b + n], covered = [-1] * n, [-2] * n, covered + n


def test_tiles_cover_as_much_as_by_trying_every_start():
    rng = random.Random(8)
    for _ in range(150):
        letters = rng.choice([2, 4, 30])
        item = [rng.randrange(letters) for _ in range(rng.randint(0, 40))]
        document = [rng.randrange(-1, letters) for _ in range(rng.randint(0, 60))]
        document += item[10:25] + item[:12]
        tiles = contamination.greedy_tiles(item, document, 5)
        assert [t[2] for t in tiles] == sorted((t[2] for t in tiles), reverse=True)
        for a, b, n in tiles:
            assert item[a : a + n] == document[b : b + n]
        assert sum(t[2] for t in tiles) == plain_tiles(item, document, 5)


def test_repeated_tokens_are_tiled_quickly():
    start = time.process_time()
    assert contamination.greedy_tiles([7] * 1_000, [7] * 10_000) == [(0, 0, 1_000)]
    assert sum(t[2] for t in contamination.greedy_tiles([7] * 1_000, ([7] * 499 + [1]) * 20)) == 998
    assert time.process_time() - start < 5


def test_archives_made_elsewhere_are_read(spark, tmp_path):
    """A made-up archive with records that this library doesn't write itself."""

    def packed(kind, block, **fields):
        lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:x:{kind}>", **fields, "Content-Length": len(block)}
        head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in lines.items())
        return gzip.compress(f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n")

    http = {"Content_Type": "application/http; msgtype=response"}
    body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    archive = [
        packed("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields"),
        packed("request", b"GET / HTTP/1.1\r\nHost: h\r\n\r\n", Content_Type="application/http; msgtype=request"),
        packed("response", body, WARC_Target_URI="http://h/", WARC_Block_Digest=f"sha1:{warc.digest(body)}", **http),
        packed("revisit", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Payload_Digest="sha1:ABC", **http),
        packed("metadata", b"", WARC_Payload_Digest="sha1:WRONG"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(archive))
    found = {r["record_type"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert len(found) == 5
    assert bytes(found["response"]["payload"]) == b"hello" and found["response"]["payload_bytes"] == 5
    assert [found[k]["verified"] for k in ("warcinfo", "response", "revisit", "metadata")] == [None, True, None, False]
    assert found["revisit"]["payload_bytes"] is None and found["revisit"]["refers_to"] is None


def test_rare_labels_are_learned_and_scores_follow_bayes(spark):
    """300 made-up languages of one word each, seven of them with a single text."""
    rng = random.Random(3)
    words = {f"l{k:03}": "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for k in range(300)}
    rows = [(f"{word} {word}", name) for name, word in words.items() for _ in range(1 if name < "l007" else 2)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.languages) == 300
    assert all(model.predict(word)[0] == name for name, word in words.items())
    text, counts = words["l003"][:5] + words["l100"][:5], {}
    for body, name in rows:
        total = counts.setdefault(name, np.full(1 << language.BUCKET_BITS, language.SMOOTHING))
        for buckets in language.gram_buckets(body):
            np.add.at(total, buckets, 1)
    scores = {}
    for name, total in counts.items():
        share = sum(lang == name for _, lang in rows) / len(rows)
        logs = np.log(total / total.sum())
        scores[name] = np.log(share) + sum(logs[b].sum() for b in language.gram_buckets(text))
    best = max(scores, key=scores.get)
    assert model.predict(text)[0] == best
    assert model.predict(text)[1] == pytest.approx(1 / sum(np.exp(s - scores[best]) for s in scores.values()), rel=1e-3)
