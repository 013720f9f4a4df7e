"""Named jobs over a folder of text and embedding tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from encore.llm import collocations, digests, jaccard, languages, licenses, lines, middle, mixing, nearest, packing, secrets, token_counts, toxicity
from encore.llm.tables import read_table
from encore.session import run_dir


def documents(spark, folder):
    return read_table(spark, folder, "documents")


def find_secrets(spark, folder):
    return secrets.scan_secrets(documents(spark, folder))


def find_licenses(spark, folder):
    return licenses.scan_licenses(documents(spark, folder))


def deduplicate_texts(spark, folder):
    """A new digest index filled with all documents, and what it says of each."""
    path, name = run_dir(spark, "digest_index"), f"digest_index_{uuid.uuid4().hex[:12]}"
    return digests.DigestIndex(spark, path, name).add(documents(spark, folder))


def deduplicate_lines(spark, folder):
    return lines.dedup_lines(documents(spark, folder))


def mix_to_weights(spark, folder):
    return mixing.mix_sources(documents(spark, folder)).drop("key")


def join_similar_texts(spark, folder):
    """Groups of texts linked by at least 0.9 of their three-word shingles."""
    return jaccard.similar_texts(documents(spark, folder), words=3, percent=90).drop("key", "root")


def count_tokens(spark, folder):
    return token_counts.count_tokens(documents(spark, folder), token_counts.piece_scores()).drop("key")


def pack_documents(spark, folder):
    return packing.pack_sequences(documents(spark, folder))


def score_toxicity(spark, folder):
    return toxicity.score_toxicity(documents(spark, folder), read_table(spark, folder, "labels")).drop("key")


def nearest_vectors(spark, folder):
    """The ten nearest neighbours of every hundredth vector."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def fill_gaps(spark, folder):
    """Every text rearranged for fill-in-the-middle training, as digests of the result and of the text rebuilt from it."""
    rows = middle.fill_in_middle(documents(spark, folder))
    back = middle.restored(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output"), 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def identify_text_languages(spark, folder):
    """The language of every text, learned from those whose language is known."""
    return languages.identify_languages(documents(spark, folder))


def find_collocations(spark, folder):
    return collocations.find_collocations(documents(spark, folder))
