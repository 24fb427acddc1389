r"""Format conversations as training windows within a token budget, using only Spark built-ins.

A turn is serialized as ``<turn>role<say>text</turn>`` followed by a newline. If a role or text
contains one of these markers, it is escaped with a backslash after the bracket: ``<\/turn>``.
Markers that already look escaped get another backslash, so escaping is always reversible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varve.llm.columns import (
    let,
    named_struct,
    map_sliding_windows,
    text_or_empty,
    extract_words,
)
from varve.operators.skew import compute_salt_counts
from varve.sources.workspace import materialize

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"
# Per-turn token overhead: the three markers and the role.
TEMPLATE_TOKENS = 4
# Approximates a subword token: up to four letters, or any other non-whitespace character.
APPROX_TOKEN_PATTERN = r"\p{L}{1,4}|\S"
_TURN_ORDER = ("unnumbered", "turn", "role", "text", "tokens")
# Spark collects a sample of keys to choose range partition boundaries, so keep those keys short.
_BOUNDARY_PREFIX_CHARS = 64


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    Attributes:
        max_tokens: Total token budget per window.
        history_turns, history_tokens: Limits on the history repeated as context.
        block_turns: Number of turns per block. Windows always end at block boundaries, so blocks
            are independent and can be formatted by separate tasks.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    block_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.block_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than block_turns"
            )


def escape(text: Column) -> Column:
    """Escape any template markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Every turn is new in exactly one window. Later windows start by repeating the system turn, if
    the conversation opens with one, and as much recent history as fits. The loss mask covers only
    new assistant texts, so each is trained on once. A turn that exceeds the budget gets its own
    window; nothing is truncated.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows count as
    separate turns, a null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation.

    Turns are shuffled once. A skewed conversation that would overload a task is instead split
    across many, with the same result, even if its turn numbers are sparse, tied or null.

    Args:
        tokens: Token count of each row's text, e.g. from ``count_tokens``; null counts as zero.
            Defaults to a character-based estimate.

    Returns:
        ``conv_id``; ``first_turn``, the zero-based position of the first new turn; the formatted
        ``text``; ``loss_spans``, with ``start`` and exclusive ``end`` in code points;
        ``n_repeated``, the number of leading context-only turns; ``n_tokens``; and an
        ``over_budget`` flag.
    """
    tokens = (
        F.size(extract_words(text_or_empty(), APPROX_TOKEN_PATTERN))
        if tokens is None
        else tokens
    )
    normalized_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        (F.zeroifnull(tokens.cast("long")) + TEMPLATE_TOKENS).alias("tokens"),
    )
    windows = let(
        _spans(budget), lambda spans: map_sliding_windows(spans, 2, _format_window)
    )
    windows_df = _build_blocks(normalized_df, budget).select(
        "conv_id", F.inline(windows)
    )
    return windows_df.withColumn("over_budget", F.col("n_tokens") > budget.max_tokens)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's formatted text into unescaped turns and training targets.

    Adds ``new_turns``, the ``role`` and ``text`` of each turn that is not repeated context, and
    ``targets``, the texts covered by the loss mask.
    """

    def parse_turn(serialized: Column) -> Column:
        parts = F.split(F.substr(serialized, F.lit(len(OPEN) + 1)), SAY)
        return let(
            parts,
            lambda pair: named_struct(role=unescape(pair[0]), text=unescape(pair[1])),
        )

    def extract_target(span: Column) -> Column:
        return unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    def is_new(serialized: Column, index: Column) -> Column:
        return (serialized != "") & (index >= F.col("n_repeated"))

    return windows.withColumns(
        {
            "new_turns": F.transform(
                F.filter(F.split("text", CLOSE), is_new), parse_turn
            ),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def _build_blocks(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per block of each conversation."""
    conv_hash = F.xxhash64("conv_id")
    salt_counts = compute_salt_counts(
        df.select(conv_hash.alias("conversation")), "conversation"
    )
    is_skewed = conv_hash.isin(list(salt_counts))
    blocks = _aggregate_blocks(
        _assign_to_blocks(_number_turns(df.filter(~is_skewed)), budget), budget
    )
    if not salt_counts:
        return blocks
    skewed_df = _assign_to_blocks(
        _number_turns_by_range(df.filter(is_skewed), sum(salt_counts.values())), budget
    )
    return blocks.unionByName(
        _aggregate_blocks(skewed_df.repartition("conv_id", "block"), budget)
    )


def _number_turns(df: DataFrame) -> DataFrame:
    """Add each row's ``first`` and ``last`` position, and its conversation's ``system`` turn."""
    window_spec = _cumulative_window("conv_id", *_TURN_ORDER)
    position = F.row_number().over(window_spec) - 1
    system_turn = F.first(_as_system_turn()).over(window_spec)
    return df.withColumns({"first": position, "last": position, "system": system_turn})


def _number_turns_by_range(df: DataFrame, num_partitions: int) -> DataFrame:
    """Number turns like ``_number_turns``, for conversations too large to sort in one task.

    Duplicate rows collapse into one row spanning several positions. The distinct rows are
    range-partitioned into ``num_partitions`` partitions, ranked within each, and joined to
    per-partition offsets to get their positions in the conversation.
    """
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    range_keys = (
        "conv_id",
        "unnumbered",
        "turn",
        "role",
        F.left("text", F.lit(_BOUNDARY_PREFIX_CHARS)),
    )
    slice_key = named_struct(conv_id=F.col("conv_id"), number=F.spark_partition_id())
    # Materialize so that every consumer and retry sees the same partition assignment.
    partitioned_df = materialize(
        distinct_df.repartitionByRange(num_partitions, *range_keys).withColumn(
            "slice", slice_key
        )
    )

    first_turn = F.min(
        F.struct("unnumbered", "turn", "role", _as_system_turn().alias("system"))
    )
    sizes_df = partitioned_df.groupBy("slice").agg(
        F.sum("copies").alias("size"), first_turn.alias("opening")
    )
    window_spec = _cumulative_window("slice.conv_id", "slice.number")
    offsets_df = sizes_df.select(
        "slice",
        (F.sum("size").over(window_spec) - F.col("size")).alias("earlier"),
        F.first("opening.system").over(window_spec).alias("system"),
    )
    ranked_df = partitioned_df.withColumn(
        "rank", F.sum("copies").over(_cumulative_window("slice", *_TURN_ORDER))
    )
    end = F.col("earlier") + F.col("rank")
    positions = {"first": end - F.col("copies"), "last": end - 1}
    return ranked_df.join(offsets_df, "slice").withColumns(positions)


def _assign_to_blocks(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Replicate each row to every ``block`` that needs it as a new turn or as history."""
    block_size = budget.block_turns
    history_turns = budget.history_turns
    block_ids = F.expr(
        f"sequence(first div {block_size}, (last + {history_turns}) div {block_size})"
    )
    start = F.col("block") * block_size
    return df.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "first": F.greatest("first", start - history_turns),
            "last": F.least("last", start + block_size - 1),
            "system": F.when(
                start.between(F.col("first"), F.col("last")), F.col("system")
            ),
        }
    )


def _aggregate_blocks(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect each block's ``turns`` into one row.

    ``borrowed`` counts the leading history turns from the previous block. Each turn carries the
    exclusive (``before``) and inclusive (``through``) prefix sums of the token counts.
    """
    exploded_df = df.withColumn("place", F.explode(F.sequence("first", "last")))
    window_spec = Window.partitionBy("conv_id", "block").orderBy("place")
    cumulative_df = exploded_df.withColumn("through", F.sum("tokens").over(window_spec))
    turn = named_struct(
        place=F.col("place"),
        before=F.col("through") - F.col("tokens"),
        through=F.col("through"),
        said=F.struct("role", "text", "tokens"),
    )
    is_history = F.col("place") < F.col("block") * budget.block_turns
    blocks = cumulative_df.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count_if(is_history).cast("int").alias("borrowed"),
        F.max("system").alias("system"),
    )
    return blocks.filter(F.size("turns") > F.col("borrowed"))


def _cumulative_window(partition_col: str, *order_cols: str) -> WindowSpec:
    window_spec = Window.partitionBy(partition_col).orderBy(*order_cols)
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _as_system_turn() -> Column:
    return F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))


def _spans(budget: WindowBudget) -> Column:
    """Return each window's ``history`` and ``new`` offsets in a block, plus an end sentinel."""
    turns, n_turns = F.col("turns"), F.size("turns")

    def fits_budget(first: Column, last: Column) -> Column:
        system_tokens = F.when(
            _needs_system_turn(turns[first]), F.col("system.tokens")
        ).otherwise(0)
        return (
            system_tokens + turns[last]["through"] - turns[first]["before"]
            <= budget.max_tokens
        )

    def start_window(first_new: Column) -> Column:
        def is_valid_start(first: Column) -> Column:
            history_tokens = turns[first_new]["before"] - turns[first]["before"]
            return (first == first_new) | (
                (history_tokens <= budget.history_tokens)
                & fits_budget(first, first_new)
            )

        candidate_starts = F.sequence(
            F.greatest(first_new - budget.history_turns, F.lit(0)), first_new
        )
        return F.array(
            named_struct(
                history=F.filter(candidate_starts, is_valid_start)[0], new=first_new
            )
        )

    def add_turn(spans: Column, index: Column) -> Column:
        current = F.element_at(spans, -1)
        in_current_window = (index == current["new"]) | fits_budget(
            current["history"], index
        )
        return F.when(in_current_window, spans).otherwise(
            F.concat(spans, start_window(index))
        )

    spans = F.aggregate(
        F.sequence("borrowed", n_turns - 1), start_window(F.col("borrowed")), add_turn
    )
    return F.concat(spans, F.array(named_struct(history=n_turns, new=n_turns)))


def _needs_system_turn(first_turn: Column) -> Column:
    return F.isnotnull("system") & (first_turn["place"] > 0)


def _format_window(span: Column, following: Column) -> Column:
    turns = F.col("turns")
    system_prefix = F.filter(
        F.array("system"), lambda _: _needs_system_turn(turns[span["history"]])
    )
    window_turns = F.slice(
        turns, span["history"] + 1, following["new"] - span["history"]
    )["said"]

    def render(escaped_turns: Column) -> Column:
        n_repeated = F.size(escaped_turns) - (following["new"] - span["new"])
        serialized = F.transform(
            escaped_turns,
            lambda turn: F.concat(turn["head"], turn["body"], F.lit(CLOSE)),
        )
        return named_struct(
            first_turn=turns[span["new"]]["place"],
            text=F.concat_ws("", serialized),
            loss_spans=_loss_spans(escaped_turns, n_repeated),
            n_repeated=n_repeated,
            n_tokens=F.aggregate(
                escaped_turns["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
        )

    return let(F.transform(F.concat(system_prefix, window_turns), _escape_turn), render)


def _escape_turn(turn: Column) -> Column:
    return named_struct(
        head=F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(SAY)),
        body=escape(turn["text"]),
        tokens=turn["tokens"],
        is_target=turn["role"] == "assistant",
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    def add_turn(state: Column, turn: Column) -> Column:
        start = state["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        in_loss_mask = (
            turn["is_target"] & (state["turns"] >= n_repeated) & (turn["body"] != "")
        )
        span = F.filter(
            F.array(named_struct(start=start, end=end)), lambda _: in_loss_mask
        )
        return named_struct(
            turns=state["turns"] + 1,
            length=end + len(CLOSE),
            spans=F.concat(state["spans"], span),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = named_struct(turns=F.lit(0), length=F.lit(0), spans=empty_spans)
    return F.aggregate(turns, initial_state, add_turn)["spans"]
