"""Pseudonymize PII with realistic surrogates that preserve referential integrity.

A value maps to the same surrogate across the corpus, regardless of formatting. Distinct values get distinct
surrogates, and no generated surrogate collides with a real value in the corpus. Documents without PII are never
shuffled.
"""

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.once import with_pushdown_barrier
from signalyard.llm.pii import names
from signalyard.llm.pii.kinds import (
    GENERATED_KINDS,
    END_BOUNDARY,
    GIVEN_NAME,
    PATTERN_KINDS,
    START_BOUNDARY,
    SURNAME,
    PiiKind,
)
from signalyard.operators.joins import join_lookup
from signalyard.session import as_work_table, configure_session

_PII_PATTERN = "|".join(
    f"(?:{kind.lead})(?:{kind.value})" for kind in PATTERN_KINDS.values()
)
_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 60
_SHA256_BLOCK = 64


def replace_personal_data(
    docs: DataFrame, key: bytes, count: str | None = "n_replaced"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates. If set, ``count`` names a column for the number of replacements.

    Detects email, IP and MAC addresses; phone, card, bank account and social security numbers; passwords; access keys;
    and names that follow a title or start with a common given name. Once a name is detected, its individual words are
    also replaced elsewhere in that document. Surrogates preserve format, case, script and gender.

    Surrogates are derived from ``key`` by HMAC, so reruns are deterministic and a guessed original cannot be verified
    without the key. The key can be recovered from the query plan, so protect event logs like the key itself.

    Null, empty and PII-free texts are unchanged, and long texts are scanned in full. No ID column is required.
    Duplicate rows are preserved and other columns pass through, except that an existing column named by ``count`` is
    overwritten. If two values generate the same surrogate, the one that sorts first keeps it. Empty input returns an
    empty DataFrame.
    """
    configure_session(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"))
    has_pii = F.coalesce(
        F.col("row.text").rlike(
            f"{START_BOUNDARY}(?:{_PII_PATTERN}|{names.PERSON}){END_BOUNDARY}"
        ),
        F.lit(False),
    )
    pii_docs = as_work_table(_split_at_mentions(rows.where(has_pii)))
    mentions = as_work_table(
        _classify_mentions(
            pii_docs.select(
                "number", F.posexplode("mentions").alias("place", "mention")
            )
        )
    )
    entities = (
        mentions.where(F.col("kind") != GIVEN_NAME)
        .select("kind", "identity")
        .distinct()
    )

    mapped_mentions = join_lookup(
        mentions, assign_surrogates(as_work_table(entities), key), "kind", "identity"
    )
    formatted_surrogate = _dispatch_by_kind(
        lambda kind: kind.spell(F.col("surrogate"), F.col("value"))
    )
    replacement = F.concat(
        "lead",
        F.coalesce(
            formatted_surrogate, names.substitute_given_name(F.col("value"), key)
        ),
    ).alias("replacement")
    ordered_replacements = F.sort_array(
        F.collect_list(F.struct("place", "replacement"))
    )["replacement"].alias("replacements")
    replacements_by_doc = (
        mapped_mentions.select("number", "place", replacement)
        .groupBy("number")
        .agg(ordered_replacements)
    )
    joined = pii_docs.join(replacements_by_doc, "number", "left")
    segments = F.zip_with(
        "gaps",
        F.coalesce("replacements", F.array()),
        lambda gap, surrogate: F.concat_ws("", gap, surrogate),
    )
    text = F.array_join(segments, "")

    pseudonymized = joined.select(
        F.col("row").withField("text", text).alias("row"),
        (F.size("gaps") - 1).alias("count"),
    )
    result = (
        rows.where(~has_pii).withColumn("count", F.lit(0)).unionByName(pseudonymized)
    )
    row = (
        F.col("row").withField(f"`{count}`", F.col("count").cast("long"))
        if count
        else F.col("row")
    )
    return result.select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` column to a DataFrame of distinct (``kind``, ``identity``) pairs.

    Generation is retried when a candidate collides with a real value or an assigned surrogate. After repeated
    collisions, as when a format's value space is nearly exhausted, the surrogate is lengthened by a character or a
    syllable. Only IPv4 addresses cannot be lengthened.
    """
    reserved = entities.select("kind", F.col("identity").alias("surrogate"))
    pending, assigned = entities, []
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        F.asc_nulls_first("identity")
    )
    template = _dispatch_by_kind(
        lambda kind: kind.widen(
            F.col("identity"), F.expr(f"int(draw / {_ATTEMPTS_PER_LENGTH})")
        )
    )
    inputs = {
        "model": template,
        "seed": hmac_sha256(key, F.concat_ws("\n", "kind", "draw", "identity")),
    }
    surrogate = _dispatch_by_kind(
        lambda kind: kind.draw(F.col("model"), F.col("seed"))
    ).alias("surrogate")
    for attempt in range(_MAX_ATTEMPTS):
        candidates = (
            pending.withColumn("draw", F.lit(attempt))
            .withColumns(inputs)
            .select("kind", "identity", surrogate)
        )
        combined = candidates.unionByName(reserved, allowMissingColumns=True)
        ranked = as_work_table(
            combined.withColumn(
                "won", F.row_number().over(collision_window) == 1
            ).where("identity IS NOT NULL")
        )
        assigned.append(ranked.where("won").drop("won"))
        pending = ranked.where("NOT won").select("kind", "identity")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        reserved = reserved.unionByName(assigned[-1].drop("identity"))
    raise RuntimeError(
        "the corpus holds so many values of one kind that no distinct surrogates are left"
    )


def _split_at_mentions(rows: DataFrame) -> DataFrame:
    """Assign each ``row`` a unique ID (``number``) and split its text into ``mentions`` and surrounding ``gaps``."""
    name_words = names.extract_name_words(
        F.regexp_extract_all("row.text", F.lit(f"{START_BOUNDARY}{names.PERSON}"), 0)
    )
    pattern = F.concat(
        F.concat_ws("|", F.lit(f"{START_BOUNDARY}(?:{_PII_PATTERN}"), name_words),
        F.lit(f"){END_BOUNDARY}"),
    )
    return rows.withColumn("pattern", with_pushdown_barrier(pattern)).select(
        F.monotonically_increasing_id().alias("number"),
        F.col("row").withField("text", F.lit("")).alias("row"),
        F.regexp_extract_all("row.text", F.col("pattern"), 0).alias("mentions"),
        F.split("row.text", F.col("pattern")).alias("gaps"),
    )


def _classify_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each ``mention`` into ``kind``, ``lead`` (prefix), ``value`` and ``identity`` (normalized value)."""
    mention = F.col("mention")

    def build_anchored_pattern(kind: PiiKind) -> str:
        return f"^({kind.lead})({kind.value})$"

    kind_matches = (
        F.when(mention.rlike(build_anchored_pattern(kind)), name)
        for name, kind in PATTERN_KINDS.items()
    )
    name_kind = F.when(names.is_given_name(mention), GIVEN_NAME).otherwise(SURNAME)
    return (
        mentions.withColumn("kind", F.coalesce(*kind_matches, name_kind))
        .withColumn(
            "lead",
            F.coalesce(
                _dispatch_by_kind(
                    lambda kind: F.regexp_extract(
                        mention, build_anchored_pattern(kind), 1
                    )
                ),
                F.lit(""),
            ),
        )
        .withColumn("value", F.substr(mention, F.length("lead") + 1))
        .withColumn(
            "identity",
            F.coalesce(
                _dispatch_by_kind(lambda kind: kind.identity(F.col("value"))), "value"
            ),
        )
        .drop("mention")
    )


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == name, build_expr(kind))
            for name, kind in GENERATED_KINDS.items()
        )
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message`` as a hex string."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK else key
    ).ljust(_SHA256_BLOCK, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
