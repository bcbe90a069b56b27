"""Corpus tables in a directory, and the models and mixture targets that the built-in jobs derive from them.

`documents` has doc_id, text, lang, source and n_chars; `labels` has doc_id, quality and toxic for a subset of documents;
`embeddings` has vec_id, embedding and label.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.domains import DomainClassifier
from salesmart.llm.encoding import TextEncoder
from salesmart.llm.language import LanguageModel
from salesmart.llm.mixing import Mixture, compute_temperature_weights
from salesmart.llm.relational import sample_labelled_documents
from salesmart.llm.toxicity import ToxicityModel
from salesmart.sources.scratch import materialized

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "byte_bpe_50k.json"
LOW_QUALITY = "low_quality"


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def load_default_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the byte-level BPE tokenizer used by the built-in jobs, with id 0 as the end-of-document token."""
    return TextEncoder.named(TOKENIZER_FILE, tokenizer_dir)


@dataclass(frozen=True)
class Corpus:
    """A corpus stored as Parquet tables under a URI."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def language_model(self) -> LanguageModel:
        """Train the language model on the documents that are not held out."""
        return LanguageModel.train(self.table("documents").filter(~held_out()))

    def toxicity_model(self) -> ToxicityModel:
        """Train the toxicity model on the labels that are not held out."""
        return ToxicityModel.train(
            self.table("documents"), self.table("labels").filter(~held_out())
        )

    def mixture(
        self,
        documents: DataFrame,
        low_quality_weight: float = 0.05,
        max_examples: int = 20_000,
    ) -> Mixture:
        """Fit sampling rates that limit low-quality text and balance languages, for documents from any source.

        Each source is itself a mix, so targets are set by content domain rather than by source. There is one domain per
        language of high-quality text and one for all low-quality text, learned from at most `max_examples` labels.
        """
        labels = self.table("labels").select("doc_id", "quality").dropna()
        sample = sample_labelled_documents(
            self.table("documents").select("doc_id", "text", "lang"),
            labels,
            max_examples,
        )
        domain = F.when(F.col("quality") > 0, F.col("lang").cast("string")).otherwise(
            LOW_QUALITY
        )
        with materialized(sample.select("text", domain.alias("domain"))) as examples:
            classifier = DomainClassifier.train(examples)
        return Mixture.fit(
            documents,
            classifier,
            compute_temperature_weights(
                classifier, fixed={LOW_QUALITY: low_quality_weight}
            ),
        )
