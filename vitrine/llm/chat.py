"""Format chat conversations as training windows that fit a token budget.

Window boundaries are computed from prefix sums of token counts and always fall between turns.
Each subsequent window starts with the system turn and a short history. The loss mask covers only
the assistant turns that are new in a window, so each one is trained on exactly once.

Only built-in Spark functions are used. Turns are numbered per range bucket and split into
segments, so no task or row holds more than one segment of a conversation, however long it is.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    get,
    inline,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from vitrine.llm.batches import sanitize_text
from vitrine.operators.columns import alias_columns
from vitrine.operators.ordinals import range_bucket_id

# Turn template: <|role|>, newline, text, </s>, newline.
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
TEMPLATE_TOKENS = 4
# (first character, lookahead pattern, replacement) for the control sequences of this template
# and the [INST] template. An ampersand is escaped only where it would be ambiguous.
ESCAPES = (
    ("&", "amp;|lt;|#91;|#124;", "&amp;"),
    ("<", r"\||/?s>|</?SYS>>", "&lt;"),
    ("[", r"/?INST\]", "&#91;"),
    ("|", ">", "&#124;"),
)
MAX_TURN_INDEX = 2**63 - 1


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the window size and on the history repeated from earlier windows.

    A new window also starts every `segment_turns` turns, which bounds the row size.
    If `learn_to_stop` is set, the loss mask includes the `</s>` after each assistant response.
    """

    max_tokens: int = 1_024
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256
    learn_to_stop: bool = False


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Build training windows from `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Returns one row per window: `conv_id`, `first_turn` (zero-based position of its first new
    turn), `n_repeated` (number of leading turns repeated from earlier windows), `n_tokens`, `text`
    and `loss_spans` (an array of `start` and exclusive `end` offsets in code points). `tokens` is
    the token count of a turn's text and defaults to an estimate. Turns are never truncated or
    dropped: an oversized turn gets its own window, with `n_tokens` exceeding the budget.

    Only a conversation's first turn can be its system turn. A null text or role is treated as
    empty, a null `turn` sorts last, and all null IDs form one conversation. Rows with the same
    `turn`, including duplicates, are all kept and ordered by role and text.
    """
    positioned_turns = _assign_turn_positions(
        turns, estimate_tokens("text") if tokens is None else tokens, budget
    )
    segments = _collect_segments(positioned_turns, budget)
    windows = segments.withColumn("openings", _find_window_starts(budget)).select(
        "conversation.conv_id", inline(transform("openings", _window_turns))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        aggregate("turns.tokens", lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "n_tokens"
        ),
        array_join(transform("turns", _render_turn), "").alias("text"),
        _loss_spans(budget).alias("loss_spans"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window back into its new `turns` and the `targets` covered by its loss mask."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_START) + 1)), _quote_regex(ROLE_END), 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["end"] - span["start"]))

    new_turns = F.filter(
        split("text", _quote_regex(TURN_END)),
        lambda turn, index: (index >= col("n_repeated")) & (turn != ""),
    )
    parsed_columns = {
        "turns": transform(new_turns, parse_turn),
        "targets": transform("loss_spans", extract_target),
    }
    return windows.withColumns(parsed_columns)


def estimate_tokens(text: Column | str) -> Column:
    """Estimate the subword token count, at up to five letters, three digits or one symbol each."""
    return regexp_count(sanitize_text(text), lit(r"\p{L}{1,5}|\p{N}{1,3}|\S"))


def escape(text: Column) -> Column:
    """Escape all chat template control sequences. `unescape` is the exact inverse."""
    for char, lookahead, replacement in ESCAPES:
        text = regexp_replace(text, f"{_quote_regex(char)}(?={lookahead})", replacement)
    return text


def unescape(text: Column) -> Column:
    """Restore the original text from the output of `escape`."""
    for char, _, replacement in reversed(ESCAPES):
        text = replace(text, lit(replacement), lit(char))
    return text


def _assign_turn_positions(
    turns: DataFrame, tokens: Column, budget: WindowBudget
) -> DataFrame:
    """Add each turn's `position` and token offset (`before`), and each segment's system turn.

    Prefix sums are computed in two levels: across a conversation's range buckets, then within each.
    """
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"),
        xxhash64("conv_id").alias("id_hash"),
        coalesce(col("turn").cast("bigint"), lit(MAX_TURN_INDEX)).alias("turn"),
        sanitize_text("role").alias("role"),
        left(sanitize_text("text"), lit(32)).alias("opening"),
        sanitize_text("text").alias("text"),
        (zeroifnull(tokens).cast("bigint") + TEMPLATE_TOKENS).alias("tokens"),
    )
    keyed_turns = keyed_turns.withColumn(
        "range", range_bucket_id(keyed_turns, ["id_hash", "turn", "role", "opening"])
    )

    system_turn = when(col("role") == "system", struct("role", "text", "tokens"))
    bucket_totals = keyed_turns.groupBy("conversation", "range").agg(
        count("*").alias("turns"),
        F.sum("tokens").alias("tokens"),
        F.min(struct("turn", "role", system_turn.alias("system"))).alias("first"),
    )
    conversation_window = Window.partitionBy("conversation").orderBy("range")
    bucket_offsets = bucket_totals.select(
        "conversation",
        "range",
        (F.sum("turns").over(conversation_window) - col("turns")).alias("turns_before"),
        (F.sum("tokens").over(conversation_window) - col("tokens")).alias(
            "tokens_before"
        ),
        first("first.system").over(conversation_window).alias("system"),
    )

    bucket_window = Window.partitionBy("conversation", "range").orderBy(
        "turn", "role", "text"
    )
    cumulative_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    prefix_sums = {
        "position": col("turns_before") + row_number().over(bucket_window) - 1,
        "before": col("tokens_before")
        + F.sum("tokens").over(cumulative_window)
        - col("tokens"),
    }
    positioned_turns = keyed_turns.join(
        bucket_offsets, ["conversation", "range"]
    ).withColumns(prefix_sums)
    is_segment_start = col("position") % budget.segment_turns == 0
    return positioned_turns.withColumn("system", when(is_segment_start, col("system")))


def _collect_segments(positioned_turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect ordered `turns` into one row per segment, prefixed with the preceding history."""
    position = col("position")
    own_segment = floor(position / budget.segment_turns)
    last_segment = floor((position + budget.history_turns) / budget.segment_turns)
    content = struct("role", "text", "tokens").alias("content")
    turn = struct(
        "position", "before", (own_segment == col("segment")).alias("is_new"), content
    )
    return (
        positioned_turns.withColumn(
            "segment", explode(sequence(own_segment, last_segment))
        )
        .groupBy("conversation", "segment")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.max("system").alias("system"),
        )
    )


def _find_window_starts(budget: WindowBudget) -> Column:
    """Find window starts greedily: each is the first turn that overflows the previous window.

    Each start records its index in the segment (`place`), its number of history turns (`history`)
    and the maximum token prefix sum that fits in its window (`reach`).
    """

    def build_candidate(turn: Column, index: Column) -> Column:
        system_tokens = when(turn["position"] > 0, col("system.tokens"))
        available_tokens = budget.max_tokens - zeroifnull(system_tokens)
        history_budget = least(
            lit(budget.history_tokens), available_tokens - turn["content"]["tokens"]
        )
        lookback = least(index, lit(budget.history_turns))
        history = F.filter(
            F.slice("turns", index - lookback + 1, lookback),
            lambda prior_turn: (turn["before"] - prior_turn["before"] <= history_budget)
            & ((prior_turn["position"] > 0) | col("system").isNull()),
        )
        fields = {
            "place": index,
            "history": array_size(history),
            "reach": coalesce(get(history, 0)["before"], turn["before"])
            + available_tokens,
            "needs": turn["before"] + turn["content"]["tokens"],
        }
        return when(turn["is_new"], struct(*alias_columns(fields)))

    def start_window_if_full(window_starts: Column, opening: Column) -> Column:
        fits = opening["needs"] <= try_element_at(window_starts, lit(-1))["reach"]
        return when(fits, window_starts).otherwise(array_append(window_starts, opening))

    initial_starts = array().cast(
        "array<struct<place: int, history: int, reach: bigint, needs: bigint>>"
    )
    return aggregate(
        array_compact(transform("turns", build_candidate)),
        initial_starts,
        start_window_if_full,
    )


def _window_turns(opening: Column, number: Column) -> Column:
    """Select the turns from one window start to the next, plus the system turn and history."""
    start = opening["place"] - opening["history"]
    end = coalesce(get("openings", number + 1)["place"], array_size("turns"))
    first_turn = get("turns", opening["place"])["position"]
    system_prefix = array_compact(array(when(first_turn > 0, col("system"))))
    fields = {
        "first_turn": first_turn,
        "n_repeated": array_size(system_prefix) + opening["history"],
        "turns": concat(
            system_prefix, F.slice("turns", start + 1, end - start)["content"]
        ),
    }
    return struct(*alias_columns(fields))


def _render_turn(turn: Column) -> Column:
    return concat(_render_role_header(turn), escape(turn["text"]), lit(TURN_END))


def _render_role_header(turn: Column) -> Column:
    return concat(lit(ROLE_START), escape(turn["role"]), lit(ROLE_END))


def _loss_spans(budget: WindowBudget) -> Column:
    """Compute the character span of each new assistant turn's text in the rendered window."""
    stop_chars = len(TURN_END.rstrip()) if budget.learn_to_stop else 0

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + length(_render_role_header(turn))
        end = start + length(escape(turn["text"]))
        span = struct(start.alias("start"), (end + stop_chars).alias("end"))
        is_target = (acc["turns"] >= col("n_repeated")) & (turn["role"] == "assistant")
        spans = when(is_target, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        fields = {
            "turns": acc["turns"] + 1,
            "chars": end + len(TURN_END),
            "spans": spans,
        }
        return struct(*alias_columns(fields))

    state_schema = (
        "struct<turns: int, chars: int, spans: array<struct<start: int, end: int>>>"
    )
    initial_state = struct(lit(0), lit(0), array()).cast(state_schema)
    return aggregate("turns", initial_state, accumulate_spans)["spans"]


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
