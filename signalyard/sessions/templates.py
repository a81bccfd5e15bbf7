"""Log template mining for session logs, and each template's correlation with session failure.

Each line is first normalized to its *shape* in one cheap pass that replaces every number with 0. Later steps run on
the much smaller set of distinct shapes. Obvious variables, such as IDs and paths, are masked with regexes, and the
rest are learned. Messages with the same token count are split on their most discriminative tokens until each group
is mostly constant, and the positions that still vary within a group are masked. Templates that differ in exactly one
token are then merged until convergence.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import is_any_of, trim_white_space
from signalyard.operators.joins import flag_matching, join_lookup, semi_join
from signalyard.operators.latest import earliest_by
from signalyard.session import as_work_table
from signalyard.sessions.logs import split_lines
from signalyard.sessions.records import FAILED_STATES, get_current_sessions
from signalyard.sources.raw import RawTables

WILDCARD = "<*>"
# Regex masking rules, applied in order: whitespace, the leading timestamp, URLs, paths, call arguments, tokens
# containing a digit, and repeated tokens.
MASKS = (
    (r"[\s\p{Z}]++", " "),
    (r"\A\d+[-/]\d+[-/]\d+[T ]\d+:\d+\S*\s*", ""),
    (r"\b[A-Za-z]++://\S++", "<url>"),
    (r"(?<!\S)/\S++", "<path>"),
    (r"(?<=\w)\([^()]++\)", f"({WILDCARD})"),
    (r"(?<![\w.-])[A-Za-z_.-]*+\d[\w.-]*+", WILDCARD),
    (r"(?<!\S)(\S++)(?: \1(?!\S)){2,}+", "$1 <repeated>"),
)
# Minimum z-score, relative to the other sessions' failure rate, for a template to count as correlated with failure.
Z_SCORE_THRESHOLD = 3.0


def count_line_shapes(logs: DataFrame) -> DataFrame:
    """Deduplicate the logs and count ``lines`` per session and ``shape``."""
    distinct_logs = earliest_by(logs, ["log_id"], ["fetched_at"])
    shapes = split_lines(F.regexp_replace("log_text", r"\d+", "0"))
    lines = distinct_logs.select("session_id", F.explode(shapes).alias("shape"))
    return lines.groupBy("session_id", "shape").agg(F.count("*").alias("lines"))


def mask_variables(line: Column | str) -> Column:
    """Trim the line, strip its leading timestamp and mask the variables matched by ``MASKS``."""
    message = trim_white_space(line)
    for pattern, replacement in MASKS:
        message = F.regexp_replace(message, pattern, replacement)
    return message


def learn_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Learn a ``template`` for each distinct non-blank ``shape``, given its ``lines`` count.

    A position is a variable only if it has at least ``min_variants`` distinct tokens; fewer indicate separate messages.
    """
    templates = as_work_table(
        shapes.withColumn("template", mask_variables("shape"))
    ).where("template != ''")
    templates = _learn_templates_by_grouping(templates, min_variants)
    while True:
        variable_positions = as_work_table(
            _find_variable_positions(
                templates.select("template").distinct(), min_variants
            )
        )
        if variable_positions.isEmpty():
            return templates
        joined = join_lookup(
            templates.withColumn("message_id", F.xxhash64("template")),
            variable_positions,
            "message_id",
        )
        templates = as_work_table(joined.select("shape", _with_wildcards("places")))


def _with_wildcards(positions_column: str) -> Column:
    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains(positions_column, position), WILDCARD).otherwise(
            token
        )

    return F.array_join(F.transform(F.split("template", " "), mask_token), " ").alias(
        "template"
    )


def _learn_templates_by_grouping(messages: DataFrame, min_variants: int) -> DataFrame:
    """Group messages by token count, split the groups iteratively, and mask each final group's ``varying`` positions.

    A group is split on its low-cardinality positions. If there are none and most positions vary, it still mixes
    several messages and is split on the varying position with the fewest distinct tokens, unless those rarely repeat.
    """
    pending = messages.withColumn(
        "grouping", F.size(F.split("template", " ")).cast("bigint")
    )
    finished = []
    is_mixed = "2 * size(varying) > length AND lines >= 2 * steadiest.variants"
    split_by = F.expr(
        f"CASE WHEN size(few) > 0 THEN few WHEN {is_mixed} THEN array(steadiest.place) END"
    )
    subgroup_key = F.expr(
        "xxhash64(grouping, filter(split(template, ' '), (word, at) -> array_contains(split_by, at)))"
    )
    while not finished or not pending.isEmpty():
        tokens = pending.selectExpr(
            "grouping", "lines", "posexplode(split(template, ' ')) AS (place, word)"
        )
        position_stats = tokens.groupBy("grouping", "place").agg(
            F.count_distinct("word").alias("variants"), F.sum("lines").alias("lines")
        )
        group_stats = position_stats.groupBy("grouping").agg(
            F.expr("count(*) AS length"),
            F.expr("max(lines) AS lines"),
            F.expr("collect_list(place) FILTER (WHERE variants > 1) AS varying"),
            F.expr(
                f"collect_list(place) FILTER (WHERE variants > 1 AND variants < {min_variants}) AS few"
            ),
            F.expr(
                "min(struct(variants, place)) FILTER (WHERE variants > 1) AS steadiest"
            ),
        )
        group_splits = group_stats.select(
            "grouping", "varying", split_by.alias("split_by")
        )
        joined = as_work_table(join_lookup(pending, group_splits, "grouping"))
        finished.append(
            joined.where("split_by IS NULL").select("shape", _with_wildcards("varying"))
        )
        pending = (
            joined.where("split_by IS NOT NULL")
            .withColumn("grouping", subgroup_key)
            .drop("varying", "split_by")
        )
    return reduce(DataFrame.union, finished)


def _find_variable_positions(messages: DataFrame, min_variants: int) -> DataFrame:
    """Find each message's positions (``places``) where at least ``min_variants`` otherwise identical messages differ.

    A token's *context* is a hash of all the other tokens in its message and their positions. It is computed by XORing
    the token's hash out of the message's combined hash, so the cost is linear in the line length.
    """
    hashed = messages.selectExpr(
        "xxhash64(template) AS message_id",
        "transform(split(template, ' '), (word, place) -> xxhash64(place, word)) AS hashes",
    ).withColumn("whole", F.expr("aggregate(hashes, 0L, (all, one) -> all ^ one)"))
    tokens = hashed.selectExpr(
        "message_id", "whole", "posexplode(hashes) AS (place, own)"
    )
    is_masked = f"own = xxhash64(place, '{WILDCARD}') AS is_masked"
    contexts = tokens.selectExpr(
        "message_id", "place", "whole ^ own AS context", is_masked
    ).where("context != 0")
    frequent_contexts = (
        contexts.groupBy("context").count().where(F.col("count") >= min_variants)
    )
    unmasked = semi_join(contexts.where("NOT is_masked"), frequent_contexts, "context")
    return unmasked.groupBy("message_id").agg(F.collect_set("place").alias("places"))


def log_message_templates(
    spark: SparkSession, data_dir: str, min_variants: int = 4
) -> DataFrame:
    """Learn message templates from the session logs and flag those correlated with session failure.

    Returns one row per ``template``: its ``lines``, ``sessions`` and ``failed_sessions`` counts, its ``failure_rate``,
    the ``lift`` over the failure rate of all sessions with logs, a ``z_score`` against sessions without the template,
    and the ``goes_with_failure`` flag. Sessions that were never polled count as not failed.
    """
    return _compute_template_failure_stats(
        RawTables(spark, data_dir), "session_logs", min_variants
    )


def diagnostic_log_templates(
    spark: SparkSession, data_dir: str, min_variants: int = 4
) -> DataFrame:
    """Learn message templates from the diagnostic logs and flag those correlated with session failure.

    The output schema matches ``log_message_templates``.
    """
    return _compute_template_failure_stats(
        RawTables(spark, data_dir), "diagnostic_logs", min_variants
    )


def _compute_template_failure_stats(
    raw: RawTables, table_name: str, min_variants: int
) -> DataFrame:
    failed_sessions = get_current_sessions(raw["livy_sessions"]).where(
        is_any_of("session_state", FAILED_STATES)
    )
    session_shapes = as_work_table(
        flag_matching(
            count_line_shapes(raw[table_name]),
            failed_sessions,
            "session_id",
            flag="failed",
        )
    )
    shapes = session_shapes.groupBy("shape").agg(F.sum("lines").alias("lines"))
    template_counts = (
        session_shapes.join(learn_templates(shapes, min_variants), "shape")
        .groupBy("template", "session_id", "failed")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("template")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("sessions"),
            F.count_if("failed").alias("failed_sessions"),
        )
    )

    total_count, failed_count = (
        session_shapes.select("session_id", "failed")
        .distinct()
        .agg(F.count("*"), F.count_if("failed"))
        .first()
    )
    base_rate = failed_count / max(total_count, 1)
    session_count = F.col("sessions")
    failure_rate = F.col("failed_sessions") / session_count
    z_score = F.try_divide(
        failure_rate - base_rate,
        F.sqrt(
            base_rate * (1 - base_rate) * (1 / session_count - 1 / max(total_count, 1))
        ),
    )
    return template_counts.withColumns(
        {
            "failure_rate": failure_rate,
            "lift": F.try_divide(failure_rate, F.lit(base_rate)),
            "z_score": z_score,
            "goes_with_failure": F.coalesce(z_score >= Z_SCORE_THRESHOLD, F.lit(False)),
        }
    )
