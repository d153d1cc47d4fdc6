"""The corpus operators applied to whole tables: one function of (spark, tables folder) each.

Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm import disclosure, importance, licenses, long_repeats, order_minhash, packing, quality_rules, sentence_pieces, simhash, substring_dedup, token_archive, warc
from vantage.llm.tokenizing import read_tokenizer
from vantage.session import fresh_dir, read_table

SEQUENCE_TOKENS = 2048


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and the keep-or-drop verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: four-word shingles, four bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words_each=4, max_bits=4)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with its ids' checksum."""
    digests = sequence_pieces(read_table(spark, tables_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests, SEQUENCE_TOKENS)


def sequence_pieces(docs: DataFrame, id_bytes: int = 4) -> DataFrame:
    """The ids of all documents, cut to fit sequences of 2048 tokens."""
    return packing.tokenized_pieces(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")), SEQUENCE_TOKENS, end_id=0, id_bytes=id_bytes)


def token_archive_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as a seekable archive and describe each document from its files."""
    folder = fresh_dir(spark, "token-archive")
    docs = read_table(spark, tables_dir, "documents")
    manifest = token_archive.write_archive(docs, folder, read_tokenizer(tokenizer_path("word_bpe_49k.json")), end_id=1)
    read = token_archive.read_archive(manifest, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def warc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and describe each record from the files."""
    folder = fresh_dir(spark, "warc")
    manifest = warc.write_warc(read_table(spark, tables_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    return warc.read_warc(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named in each document."""
    return licenses.scan(read_table(spark, tables_dir, "documents"))


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to pieces, decode it again, and tell whether the text came back."""
    model = sentence_pieces.PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = sentence_pieces.decode_column(sentence_pieces.encode_column(docs, model), model)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), (F.col("decoded") == F.translate("text", "▁", " ")).alias("restored"))


def order_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document, an edited copy and its neighbour."""
    rows = order_minhash.fingerprints_of_edits(read_table(spark, tables_dir, "documents"))
    return rows.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")


def repeated_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 13-word passages of earlier ones."""
    return substring_dedup.removal_digests(read_table(spark, tables_dir, "documents"), window=13)


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur elsewhere."""
    return long_repeats.removal_digests(read_table(spark, tables_dir, "documents"), window=400)


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by its likeness to the benchmark texts and rank the tenth that is drawn."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it."""
    found = disclosure.sanitise(read_table(spark, tables_dir, "documents"))
    counts = (F.size(kind).cast("long").alias(f"n_{kind}") for kind in disclosure.PATTERNS)
    digest = F.sha2(disclosure.span_list(tuple(disclosure.PATTERNS)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), disclosure.span_list(disclosure.KINDS).alias("spans"))
