"""Format conversations as training windows under a token budget, in built-in functions only.

A turn is rendered as ``<|start|>role<|message|>text<|end|>``. Prefix sums of the turns' tokens lay
each conversation along a line, and a fixed grid on that line decides which turns are new in which
window, so no step walks through a conversation. Each window opens with the system turn, repeats as
many turns before its own as fit, and puts only its new assistant texts under the loss mask.

Texts are shuffled once, into chunks of turn numbers, so a very long conversation is spread over
many tasks. Only a conversation of several chunks is shuffled again, by window.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stridelake.llm.corpus import text_or_empty
from stridelake.llm.token_bounds import compute_token_upper_bounds
from stridelake.operators.ordered import ChunkedWindow

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# Control strings of this and other common templates, without their opening bracket.
_CONTROL_PATTERN = r"(?:\|\w+\|>|/?s>|/?SYS>>|/?INST\])"
# About what a subword vocabulary makes one token of, in the name of a role.
_TOKEN_PATTERN = r"[\p{L}\p{M}]{1,4}|\S"
_TURN_ORDER = ChunkedWindow(["conv_id"], ["turn", "role", "text"])


def escape(text: Column | str) -> Column:
    """Break each control string with a backslash. One that is already broken gets one more."""
    return regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_PATTERN})", r"$1\\")


def unescape(text: Column | str) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_PATTERN})", "$1")


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: Column | None = None,
    chunk_turns: int = 256,
    vocabulary: str | Path | None = None,
) -> DataFrame:
    """The windows of conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    A row has ``conv_id``; ``first_turn``, the place from 0 of its first new turn; ``text``;
    ``loss_spans``, each a ``start`` from 0 and a ``length`` in code points; ``n_repeated``, how
    many of its turns are context only; ``n_tokens``; ``over_budget``; and ``is_last``, whether it
    ends its conversation. Up to ``history`` tokens are repeated. ``chunk_turns`` changes only the
    plan.

    A turn costs the bound that :mod:`stridelake.llm.token_bounds` gives for it as rendered, so a
    window that is not marked fits the budget under that ``vocabulary``. For fuller windows or
    another tokenizer, give each text's exact count as ``tokens``; a marker then costs one token.

    No turn is cut: one that does not fit beside the system turn gets a window of its own, marked
    ``over_budget``. The system turn is the first turn, if it has that role. A null role or text is
    empty, a null ``turn`` comes last, and ties go by role and text. Repeated rows are separate
    turns, rows without a ``conv_id`` are left out, and other columns are ignored. No turns give no
    windows.
    """
    placed = _assign_cells(
        _with_turn_offsets(_counted(turns, tokens, chunk_turns, vocabulary)),
        budget,
        history,
    )
    return _render_windows(_build_windows(_collect_cell_turns(placed)), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window back into its new ``turns`` and the ``targets`` under its mask."""

    def parse(turn: Column) -> Column:
        role = substring_index(substring_index(turn, MESSAGE, 1), START, -1)
        text = substring_index(turn, MESSAGE, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = split("text", rf"\Q{END}\E")
    new = F.filter(
        pieces, lambda turn, place: (place >= col("n_repeated")) & (turn != "")
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(substring("text", span.start + 1, span.length)),
    )
    return windows.withColumns({"turns": transform(new, parse), "targets": targets})


def _counted(
    turns: DataFrame,
    tokens: Column | None,
    chunk_turns: int,
    vocabulary: str | Path | None,
) -> DataFrame:
    """Turns without nulls, each with its ``chunk`` and its ``tokens``, markers included."""
    turn = coalesce(col("turn").cast("long"), lit((1 << 63) - 1))
    chunk = floor(turn / chunk_turns).alias("chunk")
    role = text_or_empty("role")
    columns = "conv_id", turn.alias("turn"), chunk, role, text_or_empty()
    turns = turns.where(col("conv_id").isNotNull())
    if tokens is not None:
        framing = regexp_count(role, lit(_TOKEN_PATTERN)) + len((START, MESSAGE, END))
        cost = (greatest(tokens, lit(0)) + framing).cast("long")
        return turns.select(*columns, cost.alias("tokens"))

    keys = ["conv_id", "chunk"]
    turns = turns.select(*columns).withColumn("digest", xxhash64("role", "text"))
    rendered = _format_turn(escape("role"), escape("text"))
    bounds = compute_token_upper_bounds(turns, [*keys, "digest"], rendered, vocabulary)
    # Joined by chunk, the texts are shuffled to just where their windows need them.
    by_digest = map_from_entries(collect_list(struct("digest", "tokens"))).alias(
        "tokens"
    )
    counted = turns.join(bounds.groupBy(keys).agg(by_digest), keys)
    return counted.withColumn("tokens", element_at("tokens", col("digest"))).drop(
        "digest"
    )


def _format_turn(role: Column, text: Column) -> Column:
    return concat(lit(START), role, lit(MESSAGE), text, lit(END))


def _chunk_context(counted: DataFrame) -> DataFrame:
    """What each chunk needs of its conversation: what comes before, its length, its ``system``."""
    system_text = when(col("role") == "system", col("text")).alias("text")
    chunks = (
        counted.withColumn("opening", struct("turn", "role", system_text, "tokens"))
        .groupBy("conv_id", "chunk")
        .agg(
            count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            F.min("opening").alias("opening"),
        )
    )
    earlier = _TURN_ORDER.earlier_chunks()
    whole = earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("opening").over(whole)
    n_turns = F.sum("turns").over(whole)
    return chunks.select(
        "conv_id",
        "chunk",
        zeroifnull(F.sum("turns").over(earlier)).alias("turns_before"),
        zeroifnull(F.sum("tokens").over(earlier)).alias("tokens_before"),
        n_turns.alias("n_turns"),
        (n_turns > col("turns")).alias("is_split"),
        when(first.role == "system", first).alias("system"),
    )


def _with_turn_offsets(counted: DataFrame) -> DataFrame:
    """Add each turn's ``place``, the tokens ``before`` it and its chunk's surroundings."""
    so_far = _TURN_ORDER.within_chunk().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_chunk = counted.withColumns(
        {
            "place": count("*").over(so_far) - 1,
            "before": F.sum("tokens").over(so_far) - col("tokens"),
        }
    )
    return in_chunk.join(_chunk_context(counted), ["conv_id", "chunk"]).withColumns(
        {
            "place": col("turns_before") + col("place"),
            "before": col("tokens_before") + col("before"),
        }
    )


def _assign_cells(numbered: DataFrame, budget: int, history: int) -> DataFrame:
    """Add each turn's ``start`` and ``end`` after the system turn, and its ``home`` cell.

    Cell c may use the ``room`` from c strides on, and owns the turns that end in the part of it
    that no earlier cell reaches. A turn that starts before its cell's room is ``lone``. A short
    turn may be repeated up to the cell ``reach``.
    """
    system = zeroifnull("system.tokens")
    room = greatest(budget - system, lit(1))
    reserve = least(lit(history), floor(room / 2))
    stride = room - reserve
    start = col("before") - system
    end = start + col("tokens")
    # A first turn that is too long stays with the system turn, which would else be left alone.
    home = when(start > 0, greatest(ceil((end - room) / stride), lit(0))).otherwise(0)
    return numbered.withColumns(
        {
            "room": room,
            "reserve": reserve,
            "start": start,
            "end": end,
            "home": home,
            "lone": (start > 0) & (start < home * stride),
            "reach": greatest(
                home, when(col("tokens") <= reserve, ceil(start / stride))
            ),
        }
    )


def _collect_cell_turns(placed: DataFrame) -> DataFrame:
    """The ``turns`` that each cell owns or may repeat, in order. The latter have no ``lone``."""
    lone = when(col("cell") == col("home"), col("lone")).alias("lone")
    offered = placed.withColumn("cell", explode(sequence("home", "reach"))).withColumns(
        {
            "turn": struct("place", "role", "text", "tokens", "start", "end", lone),
            "system": when(col("cell") > 0, col("system")),
        }
    )
    keys = "conv_id", "cell", "room", "reserve", "n_turns"
    held = sort_array(collect_list("turn")).alias("turns"), F.first("system").alias(
        "system"
    )
    # With the chunk among the keys, the rows are already where they belong.
    in_place = (
        offered.where(~col("is_split")).groupBy(*keys, "chunk").agg(*held).drop("chunk")
    )
    return in_place.union(offered.where("is_split").groupBy(*keys).agg(*held))


def _build_windows(cells: DataFrame) -> DataFrame:
    """One window for a cell's lone turn and one for its others, each with its escaped ``turns``."""

    def escaped(turn: Column, place: Column) -> Column:
        texts = (escape(turn[name]).alias(name) for name in ("role", "text"))
        return struct(place.alias("place"), *texts, turn.tokens.alias("tokens"))

    kinds = cells.withColumn(
        "lone", explode(array_distinct(array_compact("turns.lone")))
    )
    owned = kinds.withColumn(
        "new", F.filter("turns", lambda turn: turn.lone == col("lone"))
    )
    first = get("new", 0)
    last = element_at("new", -1)
    fitting = greatest(first.start - col("reserve"), last.end - col("room"))
    spoken = F.filter(
        "turns",
        lambda turn: turn.start.between(least(first.start, fitting), last.start),
    )
    turns = concat(
        transform(array_compact(array("system")), lambda turn: escaped(turn, lit(0))),
        transform(spoken, lambda turn: escaped(turn, turn.place)),
    )
    return owned.select(
        "conv_id",
        first.place.alias("first_turn"),
        turns.alias("turns"),
        (last.place + 1 == col("n_turns")).alias("is_last"),
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def advance(state: Column, turn: Column) -> Column:
        start = state.chars + len(START + MESSAGE) + length(turn.role)
        span = struct(start.alias("start"), length(turn.text).alias("length"))
        is_target = (turn.role == "assistant") & (turn.place >= col("first_turn"))
        spans = when(is_target, array_append(state.spans, span)).otherwise(state.spans)
        return struct(
            (start + span.length + len(END)).alias("chars"), spans.alias("spans")
        )

    def render(turn: Column) -> Column:
        return _format_turn(turn.role, turn.text)

    no_spans = array().cast("array<struct<start: int, length: int>>")
    nothing = struct(lit(0).alias("chars"), no_spans.alias("spans"))
    n_tokens = aggregate(
        "turns.tokens", lit(0).cast("long"), lambda total, more: total + more
    )
    return windows.select(
        "conv_id",
        "first_turn",
        array_join(transform("turns", render), "").alias("text"),
        aggregate("turns", nothing, advance).spans.alias("loss_spans"),
        size(F.filter("turns.place", lambda at: at < col("first_turn"))).alias(
            "n_repeated"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        "is_last",
    )
