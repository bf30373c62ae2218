"""The queries of this package: each applies one operator to its whole tables, named by path."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import toxicity
from .centroids import cluster_vectors
from .language import fit_languages, identify_languages
from .mixing import mix_sources
from .near_vectors import near_vectors
from .packing import pack_pieces, token_pieces
from .perspectives import rotate_perspectives
from .repeats import remove_repeats
from .samples import bounded_sample, held_out
from .sentence_pieces import decode_pieces, encode_pieces
from .similar_texts import similar_groups
from .token_fields import count_field_tokens
from .top_k import top_inner_products
from .vectors import usable


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its word count, how many words went as repeated passages of 35 words, and a digest of the kept words."""
    out = remove_repeats(_table(spark, tables_dir, "documents"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of 4-word shingles and its group of documents with a Jaccard similarity of 0.85 or more."""
    return similar_groups(_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its predicted language, learned from the labels of three quarters of the documents."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = fit_languages(documents.where("not held_out"))
    return identify_languages(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity score, learned from the labels of three quarters of the documents."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    labels = _table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic").where("toxic in (0, 1)")
    chosen = [bounded_sample(labels.where(F.col("toxic") == label), toxicity.SAMPLE, "doc_id") for label in (0, 1)]
    labelled = documents.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # of bounded size
    totals = dict(labels.join(documents.where("text is not null").select("doc_id"), "doc_id").groupBy("toxic").count().collect())
    model = toxicity.fit_toxicity(labelled, totals=totals)
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def word_tokenizer() -> str:
    """The definition of the tokenizer word_bpe_49k.json in the folder TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return pack_pieces(token_pieces(_table(spark, tables_dir, "documents"), word_tokenizer()))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, its links by a cosine of 0.95 or more, its group, and whether it is the one that stays."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner products, in whole 256ths."""
    vectors = _table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return top_inner_products(vectors.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 50 == 0)


#: Characters at either end of a document that count as its head and tail.
HEAD = 200


def document_field_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the tokens of its head, body and tail, each token counted where most of it stands."""
    size = F.length("text")
    cuts = F.lit(0), F.least(F.lit(HEAD), size), F.greatest(F.least(F.lit(HEAD), size), size - HEAD), size
    fields = F.array(*[F.struct(F.lit(name).alias("name"), cuts[i].alias("start"), cuts[i + 1].alias("end")) for i, name in enumerate(("head", "body", "tail"))])
    return count_field_tokens(_table(spark, tables_dir, "documents"), word_tokenizer(), fields)


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered for each of its participants as the assistant."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def source_tree() -> list:
    """Domain, language and source of a document. The first digit of a source's number stands for its domain."""
    return [F.regexp_extract("source", r"\d", 0), "lang", "source"]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture with as many tokens as all documents have, half of them English, and none taken more than twice."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), source_tree(), budget=1.0, weights={1: {"en": 3.0}}, epochs=2)
    return mixed.select("doc_id", "lang", "source", "epoch")


def piece_model() -> bytes:
    """The SentencePiece model piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of its SentencePiece ids, and digests of these and of the text that they decode to."""
    model = piece_model()
    out = decode_pieces(encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"), model), model)
    return out.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector of 64 components, in whole 64ths, its cluster of 16 after three rounds, with the inertia of its cluster and of all."""
    vectors = _table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")) & (F.size("embedding") == 64))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("embedding"))
    shuffled = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(whole, k=16, rounds=3, order=[shuffled])
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    total = centroids.agg(F.sum("inertia")).first()[0]
    each = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"), digest.alias("centroid_sha256"))
    return found.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
