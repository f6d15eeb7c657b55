"""The corpus operators applied to the whole tables of a data folder.

Each function takes a session and the folder and returns one row per document, vector, page or
piece, with digests in place of long texts and token ids.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    code_compression,
    embedding_dedup,
    html_extraction,
    language_id,
    lexical_search,
    license_scan,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    simhash_dedup,
    suffix_dedup,
)
from tillbook.llm.components import stored

#: Ends each document in packed sequences.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the documents from which no model learns."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(3)) == 1, F.lit(False))


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and each one's number of direct links."""
    groups = embedding_dedup.duplicate_groups(table(spark, folder, "embeddings"), least=0.9)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode(table(spark, folder, "documents").select("doc_id", "text"), model)
    encoded = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return sentencepiece_codec.decode(encoded, model).withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, the best match first; null and empty where it states none."""
    found = license_scan.scan(table(spark, folder, "documents").select("doc_id", "text"))
    best = F.get("licenses", F.lit(0))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), F.col("licenses.license").alias("licenses"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that the corpus has earlier."""
    cut = suffix_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetition per document, and whether it passes the quality rules."""
    docs = table(spark, folder, "documents")
    measured = docs.select("doc_id", quality_rules.text_measures(docs.text).alias("m"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.select("doc_id", *[F.col("m")[c].alias(c) for c in counts], quality_rules.passes(F.col("m")).alias("passes"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("passes")).drop("passes")


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.Space | None:
    """The latent space fitted to the labelled documents that aren't held out."""
    return quality_classifier.fit(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labels of other documents."""
    docs = table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    scored = quality_classifier.score(docs, quality_model(spark, folder))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = html_extraction.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learnt from the documents that aren't held out."""
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out()))
    return language_id.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 4096."""
    return pack_texts(table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    tokens = packing.tokenize(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    pieces = stored(packing.cut(tokens), "pieces")  # texts are tokenised once; later steps read this narrow table
    return packing.pack(pieces, pieces.where(F.col("length") < packing.WINDOW).count())


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    groups = simhash_dedup.duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as eight codebook indices, with its error and the total error of its label."""
    codes, books = code_compression.compress(table(spark, folder, "embeddings"))
    codes = stored(codes, "codes")  # read twice: for the totals per label and for the rows
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    coded = codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left")
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, how often by kind, and a digest of the certain kinds' spans."""
    found = personal_data.find(table(spark, folder, "documents").select("doc_id", "text"))
    certain = [name for name, kind in personal_data.KINDS.items() if kind.certain]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in certain]
    return found.select("doc_id", *counts, F.sha2(places(of(certain)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share the most telling words with each benchmark text."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
