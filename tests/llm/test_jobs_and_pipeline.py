"""The corpus jobs and the pipeline on small folders, with odd rows and clashing columns.

All texts, addresses and pages here are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import zlib
from base64 import b32encode

import pytest

import corpus_pipeline
from tractlab.llm import jobs, packing
from tractlab.llm.near_groups import near_groups
from tractlab.llm.words import WordHashes

CLASHING = "_id string, component_id string, key_0 int, kept string, seed long, row string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 7))) for _ in range(words))


def changed(text, every):
    return " ".join("other" if k % every == every - 1 else w for k, w in enumerate(text.split()))


ITEM = prose(900, 60)
TEXTS = [
    *(prose(k, 120 + k) for k in range(30)), prose(1, 121), changed(prose(2, 122), 60),
    prose(50, 80) + " " + ITEM + " " + prose(51, 80),
    prose(52, 90) + " write to jane.roe@example.org or +49 301 234 5678 from 192.168.0.1",
    None, "", " \n\t", "one", "spam spam spam " * 60, prose(53, 5000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    extra = ("x", "y", 3, "z", 4, "r")
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}", len(t or ""), *extra) for k, t in enumerate(TEXTS)]
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "short")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    pages = [(5, "http://a.example.net/en/x", "<p>one</p>"), (3, "https://B.Example.com/de/y?q", "<p>one</p>"),
             (4, "http://shop.net", None), (9, None, ""), (6, "no address", "é"), (7, "http://x.org/fr/a#b", "é"),
             (8, "http://x.org/de/", "<b/>"), (2, "http://notexample.com/de/", "<b>two</b>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return str(path)


@pytest.fixture(scope="module")
def no_rows(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "pages"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.limit(0).write.parquet(f"{path}/{name}.parquet")
    return str(path)


ON_DOCUMENTS = [jobs.personal_data, jobs.languages, jobs.quality_verdicts, jobs.near_duplicate_groups,
                jobs.repeated_lines]
OTHERS = [jobs.archived_pages, jobs.url_verdicts, jobs.licences, jobs.shared_passages, jobs.benchmark_leaks,
          jobs.packed_sequences]


@pytest.mark.parametrize("job", ON_DOCUMENTS)
def test_jobs_on_documents_give_a_row_for_each(spark, folder, job):
    assert sorted(r["doc_id"] for r in job(spark, folder).collect()) == list(range(len(TEXTS)))


@pytest.mark.parametrize("job", [*ON_DOCUMENTS, *OTHERS, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0


def test_span_digest_covers_plain_data(spark, folder):
    found = {r["doc_id"]: r for r in jobs.personal_data(spark, folder).collect()}[33]
    patterns = [("email", r"jane\.roe@example\.org"), ("ip", r"192\.168\.0\.1"), ("phone", r"\+49 301 234 5678")]
    spans = [(kind, *re.search(p, TEXTS[33]).span()) for kind, p in patterns]
    listed = ",".join(":".join(map(str, s)) for s in spans)
    assert found["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert (found["n_email"], found["n_ip"], found["n_card"], found["n_phone"]) == (1, 1, 0, 1)


def test_a_fifth_of_the_documents_is_held_out(spark, folder):
    for r in jobs.languages(spark, folder).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert (r["lang_pred"] == "und") == (not re.search("[a-z]", TEXTS[r["doc_id"]] or ""))


def test_longest_url_rule_decides(spark, folder):
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
             jobs.url_verdicts(spark, folder).collect()}
    assert found[5] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[3] == ("b.example.com", "/de/y", "example.com/de/", "block")
    assert found[7][2:] == ("org/fr/", "allow") and found[2][2] is None and found[8][2] is None
    assert found[9][:3] == found[6][:3] == ("", "", None)


def test_pages_equal_a_plain_count_of_payloads(spark, folder):
    found = {r["page_id"]: r for r in jobs.archived_pages(spark, folder).collect()}
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    assert found.keys() == pages.keys()
    for key, payload in pages.items():
        first = min(k for k, other in pages.items() if other == payload)
        row = found[key]
        assert row["payload_digest"] == b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_bytes"] == len(payload)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == key else ("revisit", first))


def test_near_copies_are_grouped_as_by_all_pairs():
    texts = [t or "" for t in TEXTS] + [changed(prose(3, 123), k) for k in (5, 20, 40, 80)] * 2
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    groups = near_groups(texts, WordHashes())
    assert len(links) > 5
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert (groups[a] == groups[b]) == (root[a] == root[b])


def test_near_copies_never_share_a_sequence(spark):
    texts = [changed(prose(k % 4, 60), 40 + k) for k in range(40)]
    rows = [(k, t, None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    bins = packing.pack_documents(docs, capacity=300).collect()
    assert sorted(d for b in bins for d in b["doc_ids"]) == list(range(40))
    assert all(len({d % 4 for d in b["doc_ids"]}) == len(b["doc_ids"]) for b in bins)
    assert len(bins) == 10


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, folder):
    bins = corpus_pipeline.run(spark, folder).collect()
    texts = {d: t for b in bins for d, t in zip(b["doc_ids"], b["texts"])}
    clean = set(range(30))
    assert clean <= texts.keys()
    assert not {30, 31, 32, 34, 35, 36, 37, 38} & texts.keys()
    assert "jane.roe" not in texts[33] and texts[33].startswith(prose(52, 90))


def test_every_stage_but_the_last_returns_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
