"""Format conversations as token-budgeted training windows using only built-in Spark functions.

Each turn is rendered as a role marker, its text and ``</s>``::

    [SYS]Be brief.</s>[INST]Hello</s>[/INST]Hi</s>[ROLE]tool[/ROLE]42</s>

Control strings inside a text or role are escaped with a backslash after their first character,
even if they already have backslashes there. This prevents marker injection and is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.scratch import materialize
from starcube.operators.ordering import rank_in_groups, repeat_rows

ROLE_MARKERS = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "</s>"

_CONTROL_START_PATTERN = r"(<(?=\\*/s>)|\[(?=\\*(?:SYS|/?INST|/?ROLE)\]))"
_ROLE_MARKER_PATTERN = r"(?s)^\[(?:SYS|/?INST|ROLE\](.*?)\[/ROLE)\]"
_TURN_ORDER = ["unnumbered", "turn", "role", "text", "tokens"]


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to recover the original text."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate a turn's token count as one per four bytes of text, plus two for its markers."""
    return F.ceil(F.octet_length(text) / 4) + 2


def _role_marker(role: Column) -> Column:
    cases = (F.when(role == name, marker) for name, marker in ROLE_MARKERS.items())
    return F.coalesce(
        *cases, F.concat(F.lit(ROLE_START), escape(role), F.lit(ROLE_END))
    )


def _split_into_blocks(
    turns: DataFrame, block_turns: int, history_turns: int
) -> DataFrame:
    """Split each conversation into blocks of ``block_turns`` turns to bound the group size.

    Later blocks also get copies of the system turn and the preceding turns, flagged as ``carried``.
    Only long conversations need their turns ranked, which uses range partitioning.
    """
    long_conv_ids = materialize(
        turns.groupBy(F.struct("conv_id").alias("long"))
        .count()
        .where(f"count > {block_turns}")
    )
    is_long = F.struct("conv_id") == F.col("long")
    short_convs = turns.join(long_conv_ids, is_long, "left_anti")
    turn_counts = (
        turns.join(long_conv_ids, is_long, "left_semi").groupBy(*turns.columns).count()
    )
    ranked = rank_in_groups(turn_counts, ["conv_id"], _TURN_ORDER, weight="count")
    carry_until = (
        f"IF(place = 0 AND role = 'system', group_weight, place + {history_turns})"
    )
    block_ids = (
        f"sequence(home, least({carry_until}, group_weight - 1) div {block_turns})"
    )
    long_convs = (
        repeat_rows(ranked, "count", "copy")
        .withColumn("place", F.expr("running_weight - copy"))
        .withColumn("home", F.expr(f"place div {block_turns}"))
        .withColumn("block", F.explode(F.expr(block_ids)))
        .selectExpr(*turns.columns, "block", "block != home AS carried")
    )
    return short_convs.selectExpr("*", "0L AS block", "false AS carried").union(
        long_convs
    )


def _aggregate_blocks(turns: DataFrame, history_turns: int) -> DataFrame:
    """Collect each block's ``turns`` into one row, with prefix sums of tokens and characters.

    ``system`` is 1 if the block starts with the conversation's system turn, and 0 otherwise.
    """
    marker = _role_marker(F.col("role"))
    rendered = F.concat(marker, escape(F.col("text")), F.lit(TURN_END))
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        *_TURN_ORDER, F.desc("carried")
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn = F.struct(
        (F.row_number().over(block_window) - 1).alias("index"),
        (F.sum("tokens").over(running_window) - F.col("tokens")).alias("before"),
        F.sum("tokens").over(running_window).alias("through"),
        (F.sum("chars").over(running_window) - F.col("chars")).alias("chars_before"),
        "chars",
        "role",
        "rendered",
    )
    starts_with_system = (
        f"IF(block = 0, turns[0].role = 'system', carried > {history_turns})"
    )
    return (
        turns.repartition("conv_id", "block")
        .withColumn("rendered", rendered)
        .withColumn("chars", F.length("rendered"))
        .select("conv_id", "block", "carried", turn.alias("turn"))
        .groupBy("conv_id", "block")
        .agg(
            F.expr("sort_array(collect_list(turn)) AS turns"),
            F.expr("int(count_if(carried)) AS carried"),
        )
        .withColumn("system", F.expr(f"int({starts_with_system})"))
    )


def _compute_window_spans(
    budget: int, history_turns: int, history_tokens: int
) -> Column:
    """Return the indices of the first repeated and first new turn of each window in a block."""
    remaining_budget = f"({budget} - system * turns[0].through)"
    history_start = f"""array_min(filter(
        sequence(greatest(system, turn.index - {history_turns}), turn.index),
        i -> i = turn.index OR turn.before - turns[i].before <= {history_tokens}
            AND turn.through - turns[i].before <= {remaining_budget}))"""
    fits = f"turn.through - turns[element_at(spans, -1).history].before <= {remaining_budget}"
    greedy_spans = f"""aggregate(
        slice(turns, greatest(system, carried) + 1, size(turns)),
        CAST(array() AS array<struct<history:int,fresh:int>>),
        (spans, turn) -> IF(
            size(spans) > 0 AND {fits},
            spans,
            array_append(spans, named_struct('history', {history_start}, 'fresh', turn.index))))"""
    system_only_spans = "array(named_struct('history', 1, 'fresh', 1))"
    return F.expr(f"IF(size(turns) = system, {system_only_spans}, {greedy_spans})")


def _render_windows(block_turns: int, loss_on_end: bool) -> Column:
    """Render a block's windows from its ``spans`` column."""
    marker_len = len(ROLE_MARKERS["assistant"])
    end_trim = 0 if loss_on_end else len(TURN_END)
    is_first = "(block = 0 AND span.fresh = system)"
    body = "slice(turns, span.history + 1, stop - span.history)"
    prev_turn = "get(turns, span.history - 1)"
    offset = f"system * turns[0].chars - nvl({prev_turn}.chars_before + {prev_turn}.chars, 0)"
    targets = "filter(slice(turns, span.fresh + 1, stop - span.fresh), t -> t.role = 'assistant')"
    return F.expr(f"""zip_with(
            spans,
            array_append(slice(spans.fresh, 2, size(spans)), size(turns)),
            (span, stop) -> named_struct(
                'first_turn', IF({is_first}, 0, block * {block_turns} + span.fresh - carried),
                'repeated_turns', IF({is_first}, 0, system + span.fresh - span.history),
                'tokens',
                system * turns[0].through + turns[stop - 1].through - nvl({prev_turn}.through, 0),
                'text', array_join(concat(slice(turns, 1, system), {body}).rendered, ''),
                'loss_spans', transform({targets}, t -> named_struct(
                    'start', t.chars_before + {offset} + {marker_len},
                    'end', t.chars_before + {offset} + t.chars - {end_trim}))))""")


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 512,
    tokens: Column | None = None,
    loss_on_end: bool = False,
    block_turns: int = 256,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted training windows.

    Each window is filled with whole turns up to ``budget`` tokens. It starts with the leading
    system turn, if any, and repeats up to ``history_turns`` earlier turns totalling at most
    ``history_tokens``. ``tokens`` is the per-turn token count and defaults to ``estimate_tokens``.
    A window also ends after every ``block_turns`` turns of a conversation. Returns per window:

    - ``conv_id``, and ``first_turn``: the number of turns covered by earlier windows;
    - ``repeated_turns``: the number of leading turns repeated from earlier windows;
    - ``tokens``, the formatted ``text``, and an ``over_budget`` flag;
    - ``loss_spans``: zero-based, end-exclusive code point ranges of the new assistant texts,
      including ``</s>`` if ``loss_on_end``. Each response is a training target exactly once.

    Turns are never truncated or dropped: an oversized turn gets its own over-budget window. Null
    texts and roles are treated as empty, and null token counts as 0. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Empty input returns an empty result.
    """
    if not 0 <= history_turns < block_turns:
        raise ValueError("history_turns must be at least 0 and below block_turns")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    token_count = (
        estimate_tokens(text) if tokens is None else F.coalesce(tokens, F.lit(0))
    )
    cleaned = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        token_count.cast("long").alias("tokens"),
    )
    return (
        _aggregate_blocks(
            _split_into_blocks(cleaned, block_turns, history_turns), history_turns
        )
        .withColumn(
            "spans", _compute_window_spans(budget, history_turns, history_tokens)
        )
        .select("conv_id", F.inline(_render_windows(block_turns, loss_on_end)))
        .withColumn("over_budget", F.col("tokens") > budget)
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        cases = (
            F.when(turn.startswith(marker), name)
            for name, marker in ROLE_MARKERS.items()
        )
        role = F.coalesce(
            *cases, unescape(F.regexp_extract(turn, _ROLE_MARKER_PATTERN, 1))
        )
        content = unescape(F.regexp_replace(turn, _ROLE_MARKER_PATTERN, ""))
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a formatted window's loss mask."""

    def extract_target(span: Column) -> Column:
        return unescape(text.substr(span["start"] + 1, span["end"] - span["start"]))

    return F.transform(loss_spans, extract_target)
