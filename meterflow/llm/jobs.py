"""Jobs that apply each corpus operator to the whole of its table: (spark, tables_folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from . import alignment, byte_bpe, imatch, labelled, language, line_dedup, main_text, manifest, near_duplicates, packing, quality, toxicity, url_rules, warc

#: Hosts and paths that are always allowed or blocked: verdict, host, path.
LISTED_URLS = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
               ("block", "net", "/es/"), ("block", "net", "/fr/")]
TOXIC_FROM = 0.7
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(n: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def _vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives, repeated payloads as revisits, and lists what the archives hold.

    A page without an id gets a record named by its content, and a null page_id in the list.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = warc.mark_revisits(pages, "page_id", "html")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    unnamed = F.concat(F.lit("urn:page:none-"), F.md5(F.concat_ws(" ", "url", "html")))
    records = marked.select(F.coalesce(name("page_id"), unnamed).alias("record_id"), name("refers_to").alias("refers_to"),
                            F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    store = session.work_dir(spark, "warc")
    read = warc.read_warc(spark, warc.write_warc(records, store), store, with_payload=False)
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return read.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       number("refers_to").alias("refers_to"), "target_uri")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and gives digests of both."""
    vocabulary = byte_bpe.read_vocabulary(_vocabulary_file("byte_bpe_50k.tiktoken"))
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = byte_bpe.encode(docs, vocabulary).select("doc_id", "ids")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity with models that have not seen a third of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold(3) != 1)
    model = toxicity.train(labelled.sample(docs, labels, "toxic", toxicity.MAX_ROWS))
    return toxicity.score(docs, model).select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language with models that have not seen a quarter of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_file=_vocabulary_file("piece_bpe_32k.model"))
    model = language.train(docs.where(_fold(4) != 2), [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())])
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and an edited form of it, to show which edits a fingerprint survives."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return imatch.compare_edits(imatch.with_following(docs), imatch.lexicon(docs))


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(docs, "source", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by its URL; rules are mined from the quality labels of the documents that the URLs name."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    named = pages.withColumn("doc_id", F.expr("try_cast(regexp_extract(url, '://[^/]*/[^/]*/([0-9]+)', 1) AS long)"))
    return url_rules.judge(pages, LISTED_URLS, url_rules.mine(named.join(labels, "doc_id")))


def _pack(docs: DataFrame) -> DataFrame:
    """Token pieces of documents, each ended by id 0, with their places in training sequences."""
    vocabulary = byte_bpe.read_vocabulary(_vocabulary_file("byte_bpe_50k.json"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ended = byte_bpe.encode_by_library(texts, vocabulary).select("doc_id", F.concat("ids", F.lit(bytes(4))).alias("ids"))
    return packing.pack(packing.cut(ended, capacity=SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return _pack(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document by the base rules and the quality model."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    return quality.judge(docs, quality.train(labelled.sample(docs, labels, "quality", quality.MAX_ROWS // 2))).drop("text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, checked against a copy in which half of the texts may have lost their line breaks."""
    docs = _table(spark, folder, "documents")
    leaf = lambda text: manifest.leaf_digest("doc_id", "source", "lang", "n_chars", text)
    copied = F.when(_fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf("text").alias("leaf"), leaf(copied).alias("copied_leaf"))
    proved = manifest.prove(leaves, "source", "doc_id", "leaf", session.work_dir(spark, "manifest"))
    folded = proved.withColumn("folded_root", manifest.fold("copied_leaf", "path"))
    return folded.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest("path").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Aligns two tokenizers on every document, and tells how usual each document's links are in the corpus."""
    vocabulary = byte_bpe.read_vocabulary(_vocabulary_file("byte_bpe_50k.json"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, vocabulary, _vocabulary_file("piece_bpe_32k.model"))
    digests = aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    counted = alignment.with_link_counts(digests, session.work_dir(spark, "alignment"))
    return counted.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


# Stages of a corpus pipeline: (spark, docs, tables_folder) -> DataFrame.

def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    model = toxicity.train(labelled.sample(docs.select("doc_id", "text"), _table(spark, folder, "labels"), "toxic", toxicity.MAX_ROWS))
    return toxicity.score(docs, model, into="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality.train(labelled.sample(docs.select("doc_id", "text"), _table(spark, folder, "labels"), "quality", quality.MAX_ROWS // 2))
    return quality.judge(docs, model).where("kept").select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their source's boilerplate lines; n_chars follows the text."""
    cleaned = line_dedup.drop_boilerplate_lines(docs, "source", "doc_id")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id. Documents may lack an id or share one."""
    row = lambda text_md5: F.concat_ws(" ", F.col("doc_id").cast("string"), text_md5).alias("row")
    chosen = near_duplicates.near_duplicates(docs).where("first").select(row("text_md5"))
    marked = docs.select(F.struct("*").alias("doc"), row(F.md5(F.coalesce("text", F.lit("")))))
    return marked.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The plan of the training sequences: each document's token pieces and their places."""
    return _pack(docs)
