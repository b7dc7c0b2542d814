"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage is a function of (spark, docs, folder) that returns the documents
it keeps, with the same columns; the last one returns the encoded corpus.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm import bpe, language, line_dedup, mixing, near_duplicates
from pitchframe.llm.batches import limit_transfers
from pitchframe.llm.storage import saved
from pitchframe.sources.tables import read_table


#: Languages whose documents leave the corpus.
UNWANTED_LANGUAGES: frozenset[str] = frozenset()


def drop_unwanted_languages(spark: SparkSession, docs: DataFrame, folder: str, unwanted: Collection[str] = UNWANTED_LANGUAGES) -> DataFrame:
    """Drop documents without a letter and those identified as one of the ``unwanted`` languages.

    Texts that give no evidence of a language stay, as do all texts with a
    letter if no document has a language to learn from.  ``lang`` becomes the
    language that the text gives evidence of, so that the corpus is labelled
    by what its texts are and not by what they were delivered as.
    """
    limit_transfers(spark)
    filters = language.learn_languages(docs)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), docs["text"].alias("text"))
    found = language.identify_languages(rows, filters, keep_text=True)
    has_letter = (F.col("lang_pred") != language.UNDETERMINED) | F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    refused = F.col("lang_pred").isin(*unwanted) & (F.col("score") > 0)
    lang = F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(F.col("row.lang")).alias("lang")
    columns = {"lang": lang, "text": F.col("text")}
    return found.where(has_letter & ~refused).select(*[columns.get(c, F.col("row")[c].alias(c)) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line once in the corpus; ``n_chars`` follows the new text."""
    done = line_dedup.with_unique_lines(docs)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives the text back."""
    limit_transfers(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = docs.select("doc_id", "source", "lang", F.sha2("text", 256).alias("text_sha256"), "text")
    encoded = bpe.encode_texts(texts, ranks)
    decoded = bpe.decode_ids(encoded.withColumn("token_ids", F.col("ids")), ranks)
    same = F.coalesce(F.sha2("decoded", 256) == F.col("text_sha256"), F.length("decoded") == 0)
    return decoded.select("doc_id", "source", "lang", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("language ID", drop_unwanted_languages),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is stored and read back by the next stage."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus-pipeline")
    return docs
