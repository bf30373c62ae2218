"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept. run() writes the result of every stage as Parquet and reads it
again, so that a stage is never computed twice and a failed run leaves whole stages behind.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.language import fit_languages, identify_languages
from clickflow.llm.mixing import mix_sources
from clickflow.llm.packing import pack_pieces, token_pieces
from clickflow.llm.queries import source_tree, word_tokenizer
from clickflow.llm.repeats import remove_repeats
from clickflow.llm.samples import held_out
from clickflow.llm.similar_texts import first_of_groups
from clickflow.session import run_folder

#: Share of all tokens that the mixture holds.
BUDGET = 0.9
#: Documents handed to a Python worker at once. Spark's default of 10,000 takes some 30 MB for each of several copies.
ROWS_AT_ONCE = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches from here on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    small_batches(spark)
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies: 5-word shingles, Jaccard similarity 0.8 or more."""
    small_batches(spark)
    return first_of_groups(docs, n=5, percent=80)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that occur more than once, and documents of which nothing is left."""
    small_batches(spark)
    cut = remove_repeats(docs, window=50)
    return cut.where("n_removed = 0 or n_removed < n_words").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that domains, languages and sources have equal shares as far as they go, and English three."""
    return mix_sources(docs, source_tree(), BUDGET, weights={1: {"en": 3.0}}).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all texts and pack them, with their token ids, into sequences of 2048 tokens."""
    small_batches(spark)
    return pack_pieces(token_pieces(docs, word_tokenizer(), with_ids=True))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("mixture", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in sf_dir."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
