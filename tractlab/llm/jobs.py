"""Named jobs over the corpus tables, each ``(spark, folder) -> DataFrame``.

``documents`` holds ``doc_id, text, lang, source``, ``pages`` holds
``page_id, url, html``, ``benchmark`` holds ``item_id, text`` and ``embeddings``
holds ``vec_id, embedding``. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab.llm.contamination import contaminated_documents
from tractlab.llm.language import fit_language_model, language_of
from tractlab.llm.licences import find_licences
from tractlab.llm.line_dedup import drop_repeated_lines
from tractlab.llm.near_duplicates import near_duplicates
from tractlab.llm.packing import pack_documents
from tractlab.llm.passages import repeated_passages
from tractlab.llm.pii import KINDS, find_personal_data
from tractlab.llm.quality import quality_report
from tractlab.llm.storage import materialise, new_path
from tractlab.llm.token_alignment import align_tokens, link_support, pair_counts
from tractlab.llm.urls import Rule, filter_urls
from tractlab.llm.warc import read_archives, write_archives
from tractlab.llm.whitening import fixed_point, whiten
from tractlab.sources.tables import read_table

#: Hosts and paths that are always blocked or allowed.
URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report every record read back.

    Pages whose payload another page has too are revisits of the one with the
    smallest ``page_id``.
    """
    pages = read_table(spark, folder, "pages")
    path = new_path(pages, "archives")
    write_archives(pages, path)

    def page(record: str) -> Column:
        return F.nullif(F.regexp_extract(record, "([^:]*)$", 1), F.lit("")).cast("long")

    return read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
        "verified",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, plain and disguised.

    Counts per kind and the digest of the span list cover plainly written
    data; ``spans`` lists the disguised finds as well.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).alias("n_disguised"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, picked by a checksum of ``doc_id``, is held out
    from fitting, so accuracy can be measured on it.
    """
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    )
    model = fit_language_model(documents.where("not held_out"))
    return documents.select(
        "doc_id", "held_out", language_of(F.col("text"), model, documents).alias("p")
    ).select("doc_id", "held_out", "p.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by learned path template."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines that are a known licence text or notice."""
    return find_licences(read_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return repeated_passages(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a test item, with the item and its coverage."""
    documents = read_table(spark, folder, "documents")
    return contaminated_documents(documents, read_table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, compression ratios and verdict of every document."""
    return quality_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences packed from all documents, near copies kept apart."""
    return pack_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are 85% alike or more."""
    documents = read_table(spark, folder, "documents")
    return near_duplicates(documents, shingle_words=3, min_percent=85)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without lines that an earlier document has."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``tokenizers`` is the folder of both models; by default, the environment
    variable ``TOKENIZER_DIR`` names it.
    """
    models = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        read_table(spark, folder, "documents"),
        os.path.join(models, "byte_bpe_50k.json"),
        os.path.join(models, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialise(
        aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"
    )
    counts = materialise(pair_counts(aligned), "token-pairs")
    return aligned.join(link_support(aligned, counts), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened principal components of every embedding."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", fixed_point("embedding", scale=1024, offset=100_000).alias("x")
    )
    whole = F.expr("try_cast(deviation AS bigint)")
    return whiten(vectors, "vec_id", "x").withColumn("deviation", whole)
