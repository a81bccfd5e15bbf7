"""Format conversation turns as training text with a loss mask, and parse it back for validation."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from signalyard.llm.chat.grammar import Turn, parse, render, unescape
from signalyard.llm.support.workers import prepare_workers
from signalyard.operators.ordered import OrderedRows
from signalyard.session import as_work_table

TURNS_PER_PART = 2048
_RENDERED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped_turns": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_SUMMARIES_PER_BATCH = 4096


def format_conversations(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as text that parses back to the same turns.

    The output has ``conv_id``, ``part`` (zero-based), ``n_parts``, ``text``, ``n_escaped_turns`` and ``loss_spans``:
    the ``[start, end)`` code point offsets of the content of each turn whose role is in ``loss_roles``. A conversation
    produces one row unless it exceeds ``turns_per_part`` turns, in which case it is numbered and rendered across
    tasks. Concatenating its parts in order gives the full text.

    Turns are sorted by ``turn`` (nulls first), then by role and text. A null role or text becomes an empty string.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    prepare_workers(turns.sparkSession)
    # Wrap the id in a struct to get a null-safe join key.
    conv_key = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    keyed_turns = turns.select(
        conv_key,
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in Turn._fields),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    parts = (
        _assign_parts(keyed_turns, turns_per_part)
        .groupBy("conversation.conv_id", "part", "n_parts")
        .agg(sorted_turns)
    )

    @F.arrow_udf(from_arrow_schema(_RENDERED_SCHEMA))
    def render_parts(roles: pa.Array, texts: pa.Array) -> pa.Array:
        results = []
        for part in zip(roles.to_pylist(), texts.to_pylist()):
            text, parsed, n_escaped = render(list(map(Turn, *part)))
            results.append(
                (
                    text,
                    [
                        (start, end)
                        for turn, start, end in parsed
                        if turn.role in loss_roles
                    ],
                    n_escaped,
                )
            )
        return pa.array(results, pa.struct(_RENDERED_SCHEMA))

    formatted = parts.withColumn("result", render_parts("turns.role", "turns.text"))
    return formatted.select("conv_id", "part", "n_parts", "result.*")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn_counts = turns.groupBy("conversation").count()
    oversized = as_work_table(
        turn_counts.where(F.col("count") > turns_per_part).select("conversation")
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if oversized.isEmpty():
        return turns.withColumns(single_part_cols)
    ordered = OrderedRows.of(
        turns.join(oversized, "conversation", "left_semi"),
        ["conversation"],
        ["turn", "role", "text"],
    )
    multipart = ordered.with_position("position", "size").rows.selectExpr(
        *turns.columns,
        f"(position - 1) DIV {turns_per_part} AS part",
        f"ceil(size / {turns_per_part}) AS n_parts",
    )
    return (
        turns.join(oversized, "conversation", "left_anti")
        .withColumns(single_part_cols)
        .unionByName(multipart)
    )


def summarize_round_trip(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` into counts and digests for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``. Hashing is
    sequential, so the parts of a multipart conversation are streamed in order through a single task. Single-part
    conversations are not shuffled.
    """
    prepare_workers(formatted.sparkSession)
    multipart = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_summaries, multipart_summaries = (
        parts.select("conv_id", "text", "loss_spans").mapInArrow(
            _summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA)
        )
        for parts in (formatted.where("n_parts = 1"), multipart)
    )
    return single_part_summaries.unionByName(multipart_summaries)


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    summaries = (
        _summarize_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(summaries, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_SUMMARY_SCHEMA))
        )


def _summarize_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for (role, text), _, _ in parse(part["text"]):
            turns_digest.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_digest.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
