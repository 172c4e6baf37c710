"""Reports that run each operator on a full corpus, with digests for comparing runs.

The data directory contains ``documents.parquet`` and, for some reports, ``labels.parquet`` and
``benchmark.parquet``.
"""

import hashlib
import logging
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from morrow.llm.arrays import unpack_lists
from morrow.llm.bpe import Tokenizer, round_trip
from morrow.llm.corpus import read, stage_to_parquet, text_or_empty
from morrow.llm.decontamination import find_contamination
from morrow.llm.exact_dedup import find_exact_duplicates
from morrow.llm.language_model import LanguageModel
from morrow.llm.near_dedup import find_near_duplicates
from morrow.llm.packing import SequenceLayout, pack_documents
from morrow.llm.pii import replace_personal_data
from morrow.llm.search import SearchIndex
from morrow.llm.secret_scan import BASE_RULES, BlobLedger
from morrow.llm.sharding import assign_shards, shard_for_key
from morrow.llm.suffix_dedup import remove_repeated_substrings
from morrow.llm.toxicity import ToxicityModel
from morrow.sources.tables import write_parquet
from morrow.sources.workspace import new_result_path

NUM_SHARDS = 40
KEY_SETTING = "spark.morrow.surrogate.secret"

_logger = logging.getLogger(__name__)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document labels, excluding the third held out for evaluation."""
    return read(spark, data_dir, "labels").filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    scored = ToxicityModel.fit(docs, training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), *scored.columns[1:]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a minimum similarity of 0.75."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return round_trip(read(spark, data_dir, "documents"), Tokenizer.load()).select(
        "doc_id",
        _count(col("token_ids")).alias("n_tokens"),
        arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return 2,048-token training sequences, using the first unused id for EOS."""
    tokenizer = Tokenizer.load()
    docs = read(spark, data_dir, "documents")
    layout = SequenceLayout(end_id=tokenizer.size)
    output = output or new_result_path(spark, "sequences")
    return write_parquet(pack_documents(docs, tokenizer, layout), output)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(read(spark, data_dir, "documents"), keep="largest")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across `NUM_SHARDS` shards.

    ``grown_shard`` is its shard after adding one more. The size includes 16 bytes of framing.
    ``law`` records that the shard assignment depends only on the key.
    """
    text = text_or_empty().cast("binary")
    entries = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    return assign_shards(stage_to_parquet(entries, "entries"), NUM_SHARDS).withColumn(
        "grown_shard", new_shard
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in every text, using the key configured in `KEY_SETTING`.

    Falls back to a publicly known key if the setting is missing. That key is for testing only:
    anyone could use it to verify a guess at a surrogate's original value.
    """
    if not (key := spark.conf.get(KEY_SETTING, None)):
        _logger.warning(
            "%s is not set; the surrogates use a key that is public", KEY_SETTING
        )
        key = "public trial key"
    return replace_personal_data(read(spark, data_dir, "documents"), key.encode())


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``. Reuse a `ledger` to avoid rescans."""
    history = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = BlobLedger(spark, ledger or new_result_path(spark, "ledger")).scan(
        history
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(_count(filter_findings(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings."""
    cleaned = remove_repeated_substrings(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = SearchIndex.build(read(spark, data_dir, "documents"))
    return index.search(read(spark, data_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained with a 20% holdout.

    Documents with null ids are never held out.
    """
    docs = read(spark, data_dir, "documents")
    held_out = ifnull(_is_held_out(5), lit(False))
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _is_held_out(num_buckets: int = 3) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_buckets == 1


def _count(items: Column) -> Column:
    return size(items).cast("bigint")


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""
    ids, offsets = unpack_lists(id_lists)
    ids = ids.astype("<u4")
    digests = [
        hashlib.sha256(ids[a:b]).hexdigest() for a, b in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.string())
