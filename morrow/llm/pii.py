"""Replace personal data with keyed surrogates of the same kind, gender, script and format.

All mentions of an entity get the same surrogate, across spellings and documents. Surrogates are
unique per entity and never match a real entity in the corpus: joins over all entities detect
collisions, and rejected candidates are regenerated. Intermediate tables hold only keyed digests of
the real values.
"""

import hmac
from functools import partial, reduce
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    ifnull,
    isnotnull,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from morrow.llm.arrays import make_struct_array
from morrow.llm.batches import map_slabs
from morrow.llm.corpus import Corpus, materialize_for_join, stage_to_parquet
from morrow.llm.entities import ENTITY_TYPES, NamePart, find_mentions
from morrow.llm.known_names import with_known_names, keyed_word_hashes

# A format is considered exhausted after this many consecutive rounds without a new assignment.
MAX_IDLE_ROUNDS = 40

_MENTION_SCHEMA = "row bigint, start bigint, end bigint, kind string, entity binary, shape string, word bigint"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, addresses and personal numbers with surrogates.

    Covers street, e-mail, IP and MAC addresses, as well as phone, card, bank account and social
    security numbers.

    Returns one row per document: ``doc_id``, the new ``text``, ``n_entities`` and ``entities``, the
    ``kind, start, end`` of each mention in the original text (code points, end exclusive). Texts
    without mentions, including null and empty ones, are unchanged. ``n_widened`` counts mentions
    whose surrogate uses a wider format because the original format had too few distinct values.

    The result is deterministic for a given secret `key` and corpus. An entity also keeps its
    surrogate across corpora, unless it has a collision in only one of them.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    corpus = Corpus(docs)
    texts = corpus.rows.select("row", make_valid_utf8("text").alias("text"))
    mentions = stage_to_parquet(
        map_slabs(texts, partial(_detect_mentions, key), _MENTION_SCHEMA), "mentions"
    )
    entities = mentions.groupBy("entity", "kind").agg(F.min("shape").alias("shape"))
    surrogates = _assign_surrogates(stage_to_parquet(entities, "entities"), key)

    edit = struct("start", "end", "kind", "surrogate", "is_widened")
    edits = (
        with_known_names(mentions, texts, key).join(surrogates, "entity").groupBy("row")
    )
    edits = materialize_for_join(
        edits.agg(sort_array(collect_list(edit)).alias("edits"))
    )
    text_to_edit = when(isnotnull("edits"), make_valid_utf8("text"))
    rewritten_text = arrow_udf(_rewrite_texts, "string")(text_to_edit, "edits")
    applied_edits = ifnull(col("edits"), array())
    spans = transform(
        applied_edits,
        lambda e: struct(*(e[name].alias(name) for name in ("kind", "start", "end"))),
    )
    originals = corpus.rows.withColumn("text", col("original.text").cast("string"))
    return originals.join(edits, "row", "left").select(
        "doc_id",
        coalesce(rewritten_text, "text").alias("text"),
        size(spans).cast("bigint").alias("n_entities"),
        spans.alias("entities"),
        size(F.filter(applied_edits, lambda e: e["is_widened"]))
        .cast("bigint")
        .alias("n_widened"),
    )


def _assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each entity a unique surrogate, resolving collisions by smallest entity digest."""
    pending = entities
    reserved = entities.select(col("entity").alias("claim"))
    assignments = []
    idle_rounds = 0
    for attempt in count():
        schema = "surrogate string, claim binary, is_widened boolean"
        generate_udf = arrow_udf(_make_surrogate_generator(key, attempt), schema)
        candidates = pending.select(
            "entity", generate_udf("entity", "kind", "shape").alias("drawn")
        )
        available = candidates.select("entity", "drawn.*").join(
            reserved, "claim", "left_anti"
        )
        winner = F.min(struct("entity", "surrogate", "is_widened")).alias("winner")
        assigned = available.groupBy("claim").agg(winner).select("claim", "winner.*")
        assignments.append(stage_to_parquet(assigned, "surrogates"))
        pending = stage_to_parquet(
            pending.join(assignments[-1], "entity", "left_anti"), "pending"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments).drop("claim")
        idle_rounds = idle_rounds + 1 if assignments[-1].isEmpty() else 0
        if idle_rounds == MAX_IDLE_ROUNDS:
            raise ValueError(f"too many distinct values of kind {pending.first().kind}")
        reserved = reserved.union(assignments[-1].select("claim"))


def _detect_mentions(key: bytes, documents: pa.RecordBatch) -> pa.Array:
    mentions = list(find_mentions(documents["text"]))
    word_hashes = keyed_word_hashes(
        key, pa.array([m.value for _, m in mentions], pa.string())
    )
    is_non_name = np.array(
        [not isinstance(ENTITY_TYPES[m.kind], NamePart) for _, m in mentions], bool
    )
    return make_struct_array(
        row=documents["row"].take(
            pa.array([doc_index for doc_index, _ in mentions], pa.int64())
        ),
        start=pa.array([m.start for _, m in mentions], pa.int64()),
        end=pa.array([m.end for _, m in mentions], pa.int64()),
        kind=pa.array([m.kind for _, m in mentions], pa.string()),
        entity=pa.array(
            [_digest(key, m.kind, m.value) for _, m in mentions], pa.binary()
        ),
        shape=pa.array([m.shape for _, m in mentions], pa.string()),
        word=pa.array(word_hashes, mask=is_non_name),
    )


def _make_surrogate_generator(key: bytes, attempt: int):
    """Return a function that generates each entity's surrogate and its digest for `attempt`."""

    def generate_surrogates(
        entities: pa.Array, kinds: pa.Array, shapes: pa.Array
    ) -> pa.Array:
        surrogates, digests, is_widened = [], [], []
        counter = attempt.to_bytes(1 if attempt < 256 else 8)
        for entity, kind, shape in zip(
            *(x.to_pylist() for x in (entities, kinds, shapes))
        ):
            rng = Random(hmac.digest(key, entity + counter, "sha256"))
            surrogates.append(ENTITY_TYPES[kind].invent(shape, rng, attempt))
            digests.append(_digest(key, kind, surrogates[-1]))
            is_widened.append(not ENTITY_TYPES[kind].fits(surrogates[-1], shape))
        return make_struct_array(
            surrogate=pa.array(surrogates, pa.string()),
            claim=pa.array(digests, pa.binary()),
            is_widened=pa.array(is_widened, pa.bool_()),
        )

    return generate_surrogates


def _rewrite_texts(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), edit_lists.to_pylist(), strict=True)
    return pa.array(
        [text and _apply_edits(text, edits) for text, edits in pairs], pa.string()
    )


def _apply_edits(text: str, edits: list[dict]) -> str:
    parts, offset = [], 0
    for edit in edits:
        mention = text[edit["start"] : edit["end"]]
        parts += text[offset : edit["start"]], ENTITY_TYPES[edit["kind"]].render(
            edit["surrogate"], mention
        )
        offset = edit["end"]
    return "".join([*parts, text[offset:]])


def _digest(key: bytes, kind: str, value: str) -> bytes:
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]
