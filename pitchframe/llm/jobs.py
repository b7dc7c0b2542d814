"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

The folder holds ``documents`` (doc_id, text, lang, source) and ``embeddings``
(vec_id, embedding) as ``<name>.parquet``.  Vocabulary files are looked up in
the folder that the environment variable TOKENIZER_DIR names, unless a path
is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm import alignment, bpe, exact_search, language, line_dedup, mixing, near_duplicates, nearest, personal_data, quality_rules, secrets, token_counts, whitening
from pitchframe.sources.tables import read_table

HELD_OUT_FOLDS = 5


def _vocabulary(name: str, path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column, label) -> Column:
    """Comma-joined kind:start:end of an array of spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", label(s), s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def count_document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number of vocabulary pieces of each whole document: doc_id, n_tokens."""
    pieces = token_counts.read_pieces(_vocabulary("piece_bpe_32k.model", model_file))
    return token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), pieces)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the basic spans, and all spans.

    Basic kinds are email, ip, card and phone; ``spans`` also lists addresses
    with a user name and announced account numbers.
    """
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = personal_data.KINDS[:4]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[_count(F.col("spans"), k) for k in kinds],
                        F.sha2(_listed(base, lambda s: s["kind"]), 256).alias("base_sha256"),
                        _listed(F.col("spans"), lambda s: s["kind"]).alias("spans"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with target weights takes from each document, repeats counted."""
    taken = mixing.repeat_counts(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document: doc_id, class_id (its smallest doc_id), equal_texts."""
    found = near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("class").alias("class_id"), F.col("copies").alias("equal_texts"))


def encode_and_decode(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(_vocabulary("byte_bpe_50k.tiktoken", rank_file))
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = bpe.decode_ids(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth of them, by a checksum of the id, is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HELD_OUT_FOLDS)) == 0
    filters = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), filters)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding: query_id, rank, vec_id, score."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def credentials_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of the matches, all spans, and their ownership.

    A match whose value only one source holds is listed again as ``live``;
    ``n_live`` and ``n_copied`` count the matches held by one and by several.
    """
    found = secrets.find_credentials(read_table(spark, folder, "documents"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    live = F.transform(F.filter("spans", lambda s: s["live"]), lambda s: F.struct(s["start"].alias("start"), F.lit(len(secrets.PATTERNS) + 1).alias("rank"), F.lit("live").alias("kind"), s["end"].alias("end")))
    n_live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select(F.col("doc").alias("doc_id"), *[_count(F.col("spans"), k) for k in secrets.PATTERNS],
                        F.sha2(_listed(F.col("spans"), lambda s: s["kind"]), 256).alias("base_sha256"),
                        _listed(F.sort_array(F.concat(base, live)), lambda s: s["kind"]).alias("spans"),
                        n_live.alias("n_live"), (F.size("spans") - n_live).alias("n_copied"))


def exact_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest whole-number inner products of every hundredth embedding: query_id, rank, vec_id, score."""
    return exact_search.exact_top(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that stand, equal or nearly equal, earlier in the corpus: doc_id, text, lines, kept."""
    found = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "lines", "kept")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component, with the share of variance that each component explains."""
    done = whitening.whiten_vectors(read_table(spark, folder, "embeddings"))
    parts = done.select("id", "rows", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("k", "whitened"))
    return parts.select(F.col("id").alias("vec_id"), (F.col("k") + 1).alias("component"), F.col("rows").alias("n"), "deviation", "whitened",
                        F.get("explained", "k").alias("explained"), "identity_error")


def aligned_tokenizers(spark: SparkSession, folder: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary match in each document.

    ``groups_sha256`` digests the groups of tokens that cover the same bytes;
    the links between tokens that end together are scored by corpus counts.
    """
    files = alignment.Vocabularies.read(_vocabulary("byte_bpe_50k.json", byte_file), _vocabulary("piece_bpe_32k.model", piece_file))
    found = alignment.compare_tokenizers(read_table(spark, folder, "documents").select("doc_id", "text"), files)
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of each document and whether it stays, judged with its source."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"))
    return judged.select(F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
