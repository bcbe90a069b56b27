"""Build training batches from raw documents: filter toxicity, remove boilerplate, deduplicate, mix, and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the corpus folder, whose tables are used to fit any
models. All but the last return exactly the columns of `documents`, so other columns are dropped. Each stage's operator
defines how nulls, unusual text and duplicate rows are handled, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import DOCUMENT_COLUMNS, Corpus, load_default_encoder
from salesmart.llm.jaccard_join import drop_near_duplicates
from salesmart.llm.length_buckets import pack_documents
from salesmart.llm.line_dedup import remove_boilerplate
from salesmart.llm.toxicity import TOXICITY_THRESHOLD
from salesmart.session import get_or_create_session
from salesmart.sources.scratch import materialize, scratch_scope, create_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below the toxicity threshold. Null and empty texts pass at any typical base rate."""
    scored = (
        Corpus(spark, sf_dir).toxicity_model().score(docs.select(*DOCUMENT_COLUMNS))
    )
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines common to many sources, except from the original of a duplicated text, and update `n_chars`."""
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), spare_originals=True)
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words never match."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain weights. Texts without words are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return Corpus(spark, sf_dir).mixture(docs).resample(docs).select(*DOCUMENT_COLUMNS)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the sequences into token-budget batches."""
    return pack_documents(docs, load_default_encoder())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result stays in shared scratch space until the next is materialized."""
    docs = Corpus(spark, sf_dir).table("documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_work_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(get_or_create_session("corpus-pipeline"), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
