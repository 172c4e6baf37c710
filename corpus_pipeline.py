"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenize a corpus.

Each stage is a function of ``(spark, docs, sf_dir)``, where `sf_dir` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last filters the
documents and preserves their columns. All stages treat null text as empty, process duplicate rows
and rows with null ids as ordinary documents, and return an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from morrow.llm.bpe import Tokenizer, round_trip
from morrow.llm.corpus import read
from morrow.llm.decontamination import drop_contaminated
from morrow.llm.exact_dedup import drop_exact_duplicates
from morrow.llm.near_dedup import drop_near_duplicates
from morrow.llm.queries import training_labels
from morrow.llm.toxicity import ToxicityModel
from morrow.session import start_session
from morrow.sources.tables import write_parquet
from morrow.sources.workspace import new_result_path, scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop those it flags; keep empty texts."""
    return ToxicityModel.fit(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are duplicates. A null id is kept only if its group has no non-null id.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each group.

    Texts with no words are always kept. A null id is kept only if its group has no non-null id.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark; keep those with no words."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of its decoded text.

    Empty documents have no tokens.
    """
    return round_trip(docs, Tokenizer.load()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `STAGES` on the documents, writing each stage's result as Parquet under `output_dir`.

    A stage's intermediate tables are released as soon as its result is written.
    """
    output_dir = output_dir or new_result_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch(spark, name):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    run_pipeline(start_session(), options.corpus, options.output)
