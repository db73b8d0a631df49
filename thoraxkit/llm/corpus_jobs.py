"""Jobs that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thoraxkit.llm import byte_pairs, fingerprints, line_dedup, mixing, near_duplicates, neighbours, piece_sampling, quality, ranked_search, shard_tree, vector_search
from thoraxkit.sources.tables import table


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of what is left."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from every document."""
    docs = table(spark, tables, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, and its shard once a 25th is added."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    tree = shard_tree.regular_tree(regions=2, racks=3, shards=4)
    return shard_tree.place(docs, tree, grown=shard_tree.with_new_shard(tree, 24)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near copies that every document belongs to, and the one that stays."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs)


def best_matching_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth of them."""
    whole = vector_search.whole_components(F.col("embedding")).alias("vector")
    vectors = table(spark, tables, "embeddings").select("vec_id", whole)
    return vector_search.top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are.

    The edit replaces the second half of a text by the start of the next document,
    so the two versions share their first half.
    """
    docs = table(spark, tables, "documents").select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("range").orderBy("guest", "id")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (
        neighbours.in_ranges(docs)
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)
            ),
        )
        .select("id", "range", "guest", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "text", "edited")
    )
    printed = fingerprints.with_fingerprints(edited, {"text": "fingerprint", "edited": "edited_fingerprint"})
    return (
        printed.withColumn("next_fingerprint", F.lead("fingerprint").over(order))
        .where(~F.col("guest"))
        .select(
            F.col("id").alias("doc_id"),
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def sampled_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it spells the text again."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    vocabulary = piece_sampling.read_vocabulary()
    encoded = piece_sampling.encode_sampled(docs, vocabulary)
    return piece_sampling.decode_pieces(encoded, vocabulary).select(
        "doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
        "pieces",
        F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"),
    )


def good_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled documents; a good one has quality and isn't toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return table(spark, tables, "labels").select("doc_id", good.alias("good"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is good, from its text, source and language."""
    docs = table(spark, tables, "documents").select("doc_id", "source", "lang", "text")
    evidence = quality.fit_evidence(docs, good_labels(spark, tables))
    return quality.judge(docs, evidence).select("doc_id", *quality.RESULTS)


def byte_pair_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many byte-level tokens it has, and digests of their ids and of the decoded text."""
    tokens = byte_pairs.read_tokens()
    encoded = byte_pairs.encode_bytes(table(spark, tables, "documents").select("doc_id", "text"), tokens)
    ids = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_bytes(ids, tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def matching_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return ranked_search.search_documents(docs, table(spark, tables, "benchmark"))
