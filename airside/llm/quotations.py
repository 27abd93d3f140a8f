"""Reconstruct chat threads from email and forum messages by matching quoted text.

Messages have a ``message_id`` of any sortable type that increases with send time, a ``role`` and a
``text`` in which quoted lines start with one ``>`` per quote level. Only built-in Spark functions
are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from airside.functions.columns import with_pushdown_barrier
from airside.operators.rows import union_all
from airside.operators.windows import last_before, previous, with_window_measures
from airside.sources.scratch import materialize

_QUOTE_PREFIX_PATTERN = r"^[> \t]*>"
# Matches an attribution line before a quote, such as "On Monday, Kim wrote:", in four languages.
_ATTRIBUTION_PATTERN = (
    r"(?md)^.*(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]*$(?=\s*>)"
)
# Split on sentence and paragraph boundaries but not line breaks, since quoting may re-wrap lines.
_PASSAGE_END_PATTERN = r"[.!?]\s|[。！？]|\n[ \t]*\n"


def link_replies(messages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Return each message's ``message_id``, ``role``, quote-stripped ``text`` and ``parent_id``.

    Each quoted passage is matched to the latest earlier message that contains it unquoted, ignoring
    case, punctuation and line breaks. The parent is the source of the most text at the shallowest
    matched quote level, and must account for at least ``min_share`` of that level. If the direct
    parent is missing, a nested quote can therefore still link to an ancestor. Ties go to the later
    source. ``parent_id`` is null if no source qualifies.

    Null text is treated as empty, and null roles are preserved. Rows are deduplicated by id,
    keeping the maximum (text, role). Rows with a null id are dropped, and other columns are ignored.
    """
    content = struct(coalesce("text", lit("")).alias("text"), "role")
    normalised_text = regexp_replace("content.text", r"\r\n?", "\n")
    lines = transform(
        split(regexp_replace(normalised_text, _ATTRIBUTION_PATTERN, ""), "\n"),
        _parse_line,
    )
    parsed_df = materialize(
        messages.filter(col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.max(content).alias("content"))
        .select("message_id", "content.role", lines.alias("lines"))
    )
    unquoted_text = regexp_replace(_text_at_quote_level(lit(0)), r"\n\s*\n", "\n\n")
    stripped_df = parsed_df.select(
        "message_id", "role", btrim(unquoted_text, lit(" \t\n")).alias("text")
    )
    parents_df = materialize(
        _find_parent_messages(materialize(_extract_passages(parsed_df)), min_share)
    )
    return stripped_df.join(parents_df, "message_id", "left")


def with_thread_order(linked_df: DataFrame) -> DataFrame:
    """Add ``thread_id`` (the root message id), ``depth`` and ``position`` to linked messages.

    ``position`` is the zero-based index in a depth-first pre-order traversal of the thread, with
    replies visited oldest first.

    An Euler tour enters and exits each message once. Each step points to its predecessor, and
    pointer jumping computes prefix sums over the tour in a logarithmic number of joins. No two
    steps share a predecessor, so neither long threads nor messages with many replies cause skew.
    """
    steps_df = materialize(
        _build_euler_tour(materialize(linked_df.select("message_id", "parent_id")))
    )
    is_entry = ~col("step.leaves")
    is_unresolved = col("back").isNotNull()
    iteration_dfs = [steps_df]
    while not steps_df.filter(is_entry & is_unresolved).isEmpty():
        steps_df = materialize(_pointer_jump(steps_df))
        iteration_dfs.append(steps_df.filter("has_moved"))
    positions_df = union_all(iteration_dfs).filter(is_entry & ~is_unresolved)
    positions_df = positions_df.select(
        "step.message_id", "thread_id", "depth", "position"
    )
    return linked_df.join(positions_df, "message_id")


def build_chats(messages: DataFrame, max_turns: int = 256) -> DataFrame:
    """Group the output of :func:`link_replies` into rows of ``thread_id``, ``part`` and ``turns``.

    Each turn has ``position``, ``depth``, ``message_id``, ``parent_id``, ``role`` and ``text``.
    Threads longer than ``max_turns`` are split into multiple parts. Empty input produces no rows.
    """
    turn = struct("position", "depth", "message_id", "parent_id", "role", "text")
    return (
        with_thread_order(link_replies(messages))
        .groupBy("thread_id", floor(col("position") / max_turns).alias("part"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )


def _parse_line(line: Column) -> Column:
    prefix = regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
    level = regexp_count(prefix, lit(">"))
    return struct(level.alias("level"), substr(line, length(prefix) + 1).alias("body"))


def _text_at_quote_level(level: Column) -> Column:
    """Return the text at one quote level, replacing lines at other levels with blank lines."""
    bodies = transform("lines", lambda line: when(line["level"] == level, line["body"]))
    return array_join(bodies, "\n", null_replacement="")


def _extract_passages(parsed_df: DataFrame) -> DataFrame:
    """Return one row per distinct passage in each message and quote level.

    Each row has the passage's ``hash`` and length in ``chars``, and the level's ``total`` length.
    """

    def normalise(passage: Column) -> Column:
        # Most removed characters are spaces, which are cheaper to strip without a regex.
        return regexp_replace(replace(passage, lit(" ")), r"[^a-z\p{L}\p{N}]+", "")

    passages = transform(
        split(lower(_text_at_quote_level(col("level"))), _PASSAGE_END_PATTERN),
        normalise,
    )
    distinct_passages = array_remove(array_distinct(passages), "")
    return (
        parsed_df.withColumn("level", explode(array_distinct("lines.level")))
        .withColumn("passages", with_pushdown_barrier(distinct_passages))
        .withColumn("total", length(array_join("passages", "")))
        .withColumn("passage", explode("passages"))
        .select(
            "message_id",
            "level",
            (col("level") == 0).alias("is_own"),
            xxhash64("passage").alias("hash"),
            length("passage").alias("chars"),
            "total",
        )
    )


def _find_parent_messages(passages_df: DataFrame, min_share: float) -> DataFrame:
    """Find each message's parent, using a window per passage hash to avoid a pairwise self-join."""
    source_id = last_before(when(col("is_own"), col("message_id")))
    matched_df = with_window_measures(
        passages_df, ["hash"], ["message_id", "is_own"], {"source": source_id}
    )
    best_match = F.max(struct(-col("level"), "chars", "source"))
    return (
        matched_df.filter(~col("is_own") & col("source").isNotNull())
        .groupBy("message_id", "level", "total", "source")
        .agg(F.sum("chars").alias("chars"))
        .filter(col("chars") >= min_share * col("total"))
        .groupBy("message_id")
        .agg(best_match["source"].alias("parent_id"))
    )


def _build_euler_tour(linked_df: DataFrame) -> DataFrame:
    """Return each tour ``step`` with its predecessor (``back``) and depth and position deltas."""

    def step_key(id_column: str, is_exit: bool) -> Column:
        key = struct(col(id_column).alias("message_id"), lit(is_exit).alias("leaves"))
        return when(col(id_column).isNotNull(), key)

    def build_steps(
        df: DataFrame, is_exit: bool, link: Column, **deltas: int
    ) -> DataFrame:
        delta_columns = {
            name: lit(value).cast("long") for name, value in deltas.items()
        }
        return df.select(
            step_key("message_id", is_exit).alias("step"), link
        ).withColumns(delta_columns)

    roots_df = linked_df.filter(col("parent_id").isNull())
    replies_df = linked_df.filter(col("parent_id").isNotNull()).select(
        "message_id", "parent_id"
    )
    with_prev_sibling_df = with_window_measures(
        replies_df, ["parent_id"], ["message_id"], {"elder": previous("message_id")}
    )
    last_child_df = (
        replies_df.groupBy("parent_id")
        .agg(F.max("message_id"))
        .toDF("message_id", "youngest")
    )
    with_last_child_df = replies_df.join(last_child_df, "message_id", "left")

    entry_predecessor = coalesce(
        step_key("elder", True), step_key("parent_id", False)
    ).alias("back")
    exit_predecessor = coalesce(
        step_key("youngest", True), step_key("message_id", False)
    ).alias("back")
    entries_df = build_steps(
        with_prev_sibling_df, False, entry_predecessor, depth=1, position=1
    )
    exits_df = build_steps(
        with_last_child_df, True, exit_predecessor, depth=-1, position=0
    )
    starts_df = build_steps(
        roots_df, False, col("message_id").alias("thread_id"), depth=0, position=0
    )
    return entries_df.unionByName(exits_df).unionByName(
        starts_df, allowMissingColumns=True
    )


def _pointer_jump(steps_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the distance each unresolved step points back.

    Steps that already reached their thread's root are kept only while another step points to them,
    so short threads drop out early.
    """
    fields = ("step", "back", "thread_id", "depth", "position")
    predecessors_df = steps_df.select(
        col("step").alias("back"), struct(*fields).alias("earlier")
    )
    sums = (
        (col(name) + col(f"earlier.{name}")).alias(name)
        for name in ("depth", "position")
    )
    advanced_step = struct("step", "earlier.back", "earlier.thread_id", *sums)
    resolved_predecessor = when(col("earlier.back").isNull(), col("earlier"))
    output_steps = advanced_step.withField(
        "has_moved", lit(True)
    ), resolved_predecessor.withField("has_moved", lit(False))
    return (
        steps_df.join(predecessors_df, "back")
        .select(inline(array(*output_steps)))
        .filter("step IS NOT NULL")
    )
