"""Incremental secret scanning with a blob ledger, using only built-in Spark expressions.

A *history* has one row per version of each path, with its ``text``. A *blob* is a distinct text,
addressed by its SHA-256. The ledger records which rule versions each blob was scanned with and
where they matched, so later scans process only new blobs and apply only new rules to existing ones.
The ledger stores positions, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from morrow.llm.corpus import stage_to_parquet, aggregate_for_skew_join, text_or_empty
from morrow.sources.files import exists

# Broadcast the hashes of up to this many unscanned blobs to avoid shuffling already scanned texts.
MAX_BROADCAST_BLOBS = 2**20

_LEDGER_ENTRY_SCHEMA = (
    "struct<blob: string, versions: array<string>, "
    "matches: array<struct<version: string, start: bigint, end: bigint>>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    `pattern` must not produce empty matches. A match is reported if its capture `group` has at
    least `min_length` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule's fields, so that any change produces a new version."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens, bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\\\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


class BlobLedger:
    """An append-only Parquet dataset of scanned blobs.

    Each entry stores a blob's rule versions together with their matches, so an interrupted scan
    never marks a blob as scanned without its findings. Duplicate entries are harmless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def scan(self, history: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Update the ledger from `history` and return the findings for every input row.

        Returns the columns of `history` except ``text``, followed by ``blob`` and ``findings``,
        which replace any input columns with those names. Findings are ``kind, start, end`` (code
        points, end exclusive), sorted by start and then by position in `rules`. Null and empty
        texts have no findings. Duplicate rows and rows with null paths are preserved.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("there are no rules to scan with")
        _scan_blobs(self._unseen(history, rules), rules).write.mode("append").parquet(
            self.path
        )

        hashed_df = (
            history.drop("findings").withColumn("blob", _content_hash()).drop("text")
        )
        keyed_df = hashed_df.select(struct("*").alias("version"), "blob")
        return keyed_df.join(self._findings(rules), "blob", "left").select(
            "version.*", coalesce("findings", array()).alias("findings")
        )

    def entries(self) -> DataFrame:
        """Read the entries: ``blob``, the rule ``versions`` of one scan, and their ``matches``."""
        empty_df = (
            self.spark.range(0)
            .select(lit(None).cast(_LEDGER_ENTRY_SCHEMA).alias("entry"))
            .select("entry.*")
        )
        if not exists(self.spark, self.path):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self.path)

    def _unseen(self, history: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the distinct blobs to scan, with their ``text`` and pending rule ``versions``."""
        scanned_versions = flatten(collect_set("versions"))
        scanned = self.entries().groupBy("blob").agg(scanned_versions.alias("seen"))
        required_versions = lit([rule.version for rule in rules])

        def filter_pending(blobs: DataFrame) -> DataFrame:
            pending_versions = array_except(
                required_versions, coalesce("seen", array())
            )
            joined = blobs.join(scanned, "blob", "left").withColumn(
                "versions", pending_versions
            )
            return joined.filter(size("versions") > 0)

        texts = history.select(
            _content_hash().alias("blob"), text_or_empty().alias("text")
        )
        if exists(self.spark, self.path):
            short_hash = xxhash64("blob")
            pending = filter_pending(texts.select("blob").distinct()).select(
                short_hash.alias("short")
            )
            pending = stage_to_parquet(pending, "unseen")
            if pending.count() <= MAX_BROADCAST_BLOBS:
                texts = texts.join(
                    broadcast(pending), short_hash == col("short"), "left_semi"
                )
        return filter_pending(texts.dropDuplicates(["blob"]))

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the findings of `rules` for each blob with at least one match."""
        versions = lit([rule.version for rule in rules])
        kinds = lit([rule.kind for rule in rules])
        matches = self.entries().select("blob", inline("matches"))
        rule_index = array_position(versions, col("version"))
        indexed_matches = matches.withColumn("rule", rule_index.cast("int"))
        findings = transform(
            sort_array(collect_set(struct("start", "rule", "end"))),
            lambda match: struct(
                element_at(kinds, match["rule"]).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            ),
        )
        return aggregate_for_skew_join(
            indexed_matches.filter(col("rule") > 0), "blob", findings.alias("findings")
        )


def _content_hash() -> Column:
    return sha2(text_or_empty(), 256)


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build a ledger entry for each blob. Intermediate rows stay in the blob's partition."""
    match_cols = {f"found_{rule.version}": _extract_matches(rule) for rule in rules}
    steps = [
        _steps(rule, col(name)) for rule, name in zip(rules, match_cols, strict=True)
    ]
    exploded = blobs.withColumns(match_cols).select(
        "blob", "versions", posexplode_outer(concat(*steps)).alias("index", "step")
    )
    step = col("step")
    running_window = Window.partitionBy("blob", step["version"]).orderBy("index")
    with_offsets = exploded.withColumn(
        "end", F.sum(step["gap"] + step["length"]).over(running_window)
    )
    span = struct(
        step["version"].alias("version"),
        (col("end") - step["length"]).alias("start"),
        "end",
    )
    return with_offsets.groupBy("blob", "versions").agg(
        collect_list(when(step["counts"], span)).alias("matches")
    )


def _extract_matches(rule: Rule) -> Column:
    is_pending = array_contains("versions", rule.version)
    return when(is_pending, regexp_extract_all("text", lit(rule.pattern), 0))


def _steps(rule: Rule, matches: Column) -> Column:
    """Return each match's length and preceding gap; their running sum gives its end offset."""
    segments = arrays_zip(
        matches.alias("match"),
        F.slice(split("text", rule.pattern), 1, size(matches)).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("value"),
    )
    steps = transform(
        segments,
        lambda segment: struct(
            lit(rule.version).alias("version"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    return when(size(matches) > 0, steps).otherwise(array())
