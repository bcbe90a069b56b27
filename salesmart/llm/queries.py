"""Queries that run each corpus operator with its production settings over a full table in a `Corpus` folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import Corpus, held_out, load_default_encoder
from salesmart.llm.embedding_dedup import find_embedding_duplicates
from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.jaccard_join import find_near_duplicates
from salesmart.llm.length_buckets import pack_documents
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.line_dedup import remove_boilerplate
from salesmart.llm.relational import select_id_and_text
from salesmart.llm.token_files import read_token_bytes, write_token_files
from salesmart.llm.toxicity import TOXICITY_THRESHOLD
from salesmart.sources.scratch import create_work_folder


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, and read back each document's offset, length and checksum."""
    folder = create_work_folder(spark, "tokens")
    write_token_files(
        Corpus(spark, data_dir).table("documents"), folder, load_default_encoder()
    )
    return read_token_bytes(folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their positions, and the most restrictive category among them."""
    return scan_licenses(
        select_id_and_text(Corpus(spark, data_dir).table("documents"))
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and language spans, and whether it was held out of training."""
    corpus = Corpus(spark, data_dir)
    labelled = corpus.language_model().identify(
        select_id_and_text(corpus.table("documents"))
    )
    return labelled.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(Corpus(spark, data_dir).table("documents"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and are connected by a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(Corpus(spark, data_dir).table("embeddings"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents' token sequences into batches that need little padding."""
    return pack_documents(
        Corpus(spark, data_dir).table("documents"), load_default_encoder()
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return find_near_duplicates(Corpus(spark, data_dir).table("documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    return remove_boilerplate(
        Corpus(spark, data_dir).table("documents").select("doc_id", "source", "text")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain memberships and the sampling rate needed to meet the target domain weights."""
    corpus = Corpus(spark, data_dir)
    return corpus.mixture(corpus.table("documents")).plan()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and contributing mentions, and whether it was held out of training."""
    corpus = Corpus(spark, data_dir)
    scored = corpus.toxicity_model().score(
        select_id_and_text(corpus.table("documents"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "mentions"
    )
