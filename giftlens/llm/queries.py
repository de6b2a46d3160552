"""The text-preparation jobs as functions of (spark, data_folder).

Each reads its whole table, applies one operator with production parameters
and reduces what it returns to one comparable row per document.
"""

from __future__ import annotations

import math
import os

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.byte_repeats import repeated_bytes
from giftlens.llm.lexical_search import best_matches
from giftlens.llm.line_dedup import without_common_lines
from giftlens.llm.mixing import mixed_sizes
from giftlens.llm.packing import packed_sequences
from giftlens.llm.quality import fit_quality_model, quality_verdicts
from giftlens.llm.reference_factors import repeated_passages
from giftlens.llm.secrets import KINDS, scanned
from giftlens.llm.simhash import near_duplicates
from giftlens.llm.unigram import token_counts


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_ranks(folder: str | None = None) -> bytes:
    """The rank file of the byte-pair vocabulary, from the folder that TOKENIZER_DIR names unless one is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def ranked_vocabulary(folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces of the sentence-piece vocabulary. It has ranks, not probabilities:
    these follow from Zipf's law, and single characters come last."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -math.log(rank + 2.7)) for rank, i in enumerate(ids)]


def source_weights(sources: list[str | None]) -> list[int]:
    """Weights 3, 1, 2, repeating, for the sorted sources."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to train on."""
    documents = read(spark, data_dir, "documents")
    return quality_verdicts(documents, fit_quality_model(documents, read(spark, data_dir, "labels")))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that stay once repeated 100-byte strings are gone."""
    cut = repeated_bytes(read(spark, data_dir, "documents"), window=100)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stay once passages of 50 words from earlier documents are gone."""
    return repeated_passages(read(spark, data_dir, "documents"), window=50).select("doc_id", "n_words", "n_removed", "kept_sha256", "factors")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=4, most=4)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024 tokens."""
    return packed_sequences(read(spark, data_dir, "documents"), token_ranks(), size=1024)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixed_sizes(read(spark, data_dir, "documents"), source_weights, share=1.5, most=2.0)


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, and where all of them are."""
    found = scanned(read(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda x: x["rank"] < len(KINDS))

    def written(spans) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary."""
    return token_counts(read(spark, data_dir, "documents"), ranked_vocabulary())


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that stay once lines shared by five documents are gone."""
    kept = without_common_lines(read(spark, data_dir, "documents"), min_chars=40, min_documents=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_runs(found: DataFrame) -> DataFrame:
    """Per text of ``without_repeated_phrases`` the run with the most repeats, and digests of all runs and of the text that stays."""

    def more_repeats(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
        return F.when(left != right, F.when(left > right, -1).otherwise(1)).otherwise(F.when(earlier, -1).otherwise(1))

    top = F.get(F.array_sort("runs", more_repeats), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), top=20)
