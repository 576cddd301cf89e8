r"""Format conversations as training windows under a token budget, with built-in functions only.

A turn is written ``<turn>role<say>text</turn>`` and a line break. Where a role or text holds one of
these three marks, with any number of backslashes after its ``<``, it gains one more: ``</turn>``
becomes ``<\/turn>``. So no text can forge a turn, and taking one backslash away restores it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmere.llm.corpus import text_or_empty
from eventmere.operators.timeline import (
    Timeline,
    count_before,
    first_before,
    group_sum,
    sum_before,
)

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
TOKENS_PER_TURN = 4

_MARKER_SUFFIX_PATTERN = r"(\\*+(?:/?turn|say)>)"
_ROLES = ("system", "user", "assistant")
_SORT_COLUMNS = ("unnumbered", "turn", "role_rank", "tie")
# Windows are assembled in blocks, so that a conversation of any length spreads over tasks.
_WINDOWS_PER_BLOCK = 64


def escape(text: Column) -> Column:
    """``text`` with every mark of the template made harmless."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def estimate_tokens(text: Column) -> Column:
    """A token per run of up to four letters or three digits, and per other visible character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_conversations(
    conversations: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Cut rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Every turn is new in exactly one window. Later windows first repeat the opening system turn,
    and then the last turns of the window before, up to ``history`` tokens. One row per window:

    - ``conv_id``, and ``first_turn``: the position, from 0, of its first new turn
    - ``is_last``: whether the conversation ends in it
    - ``text``, with ``n_repeated`` repeated turns followed by ``n_new`` new ones
    - ``loss_spans``: ``start`` (from 0) and ``length``, in code points, of each new assistant text
    - ``n_tokens``, and ``over_budget``. No turn is cut, so a window exceeds ``budget`` if one turn
      does so together with the system turn, or if the system turn takes over three quarters of it.

    A null role or text is empty, and rows without ``conv_id`` form one conversation. Turns without
    a number come last. Ties go system, user, assistant, other, and then by a hash of the content.
    A repeated row is one more turn. Other columns are ignored, and no rows give no rows.
    """
    if budget < 4 or not 0 <= 2 * history <= budget:
        raise ValueError("The budget must be at least 4 tokens, and twice the history")
    room = F.greatest(budget - F.col("system_tokens"), F.lit(budget // 4))
    overlap = F.least(F.lit(history), F.floor(room / 2))
    turns = _build_turn_timeline(conversations).transform(
        lambda rows: _render_turns(rows, count_tokens)
    )
    windows = (
        _place(turns)
        .transform(lambda rows: _assign_windows(rows, room, stride=room - overlap))
        .per_block(
            "block", lambda rows, group: _aggregate_windows(rows, group, room, overlap)
        )
    )
    return _format_windows(windows).withColumn(
        "over_budget", F.col("n_tokens") > budget
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of their original ``role`` and ``text``."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, SAY, 1), OPEN, -1)
        said = F.substring_index(turn, SAY, -1)
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(F.array_remove(F.split(text, CLOSE), ""), parse)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The original texts that a window's loss mask covers."""
    return F.transform(
        loss_spans,
        lambda span: unescape(text.substr(span["start"] + 1, span["length"])),
    )


def _build_turn_timeline(conversations: DataFrame) -> Timeline:
    """The id is wrapped in a struct, in which null equals null."""
    role = text_or_empty("role")
    text = text_or_empty()
    rank = F.array_position(F.lit(list(_ROLES)), role)
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.when(rank > 0, rank).otherwise(len(_ROLES) + 1).alias("role_rank"),
        F.xxhash64(role, text).alias("tie"),
        role.alias("role"),
        text.alias("text"),
    )
    return Timeline.of(turns, ["conversation"], _SORT_COLUMNS)


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    escaped = turns.withColumns(
        {name: escape(F.col(name)) for name in ("role", "text")}
    )
    return escaped.withColumns(
        {
            "tokens": (count_tokens(F.col("text")) + TOKENS_PER_TURN).cast("bigint"),
            "rendered": F.concat(F.lit(OPEN), "role", F.lit(SAY), "text", F.lit(CLOSE)),
            "is_system": F.col("role") == "system",
            "loss_length": F.when(F.col("role") == "assistant", F.length("text")),
        }
    ).drop("role", "text")


def _place(turns: Timeline) -> Timeline:
    """Add each turn's position and prefix sums. The opening system turn takes up no room."""
    tokens = F.col("tokens")
    placed = turns.annotate(
        position=count_before(),
        tokens_before=sum_before(tokens),
        chars_before=sum_before(F.length("rendered")),
        opening=first_before(F.when(F.col("is_system"), tokens).otherwise(0)),
        total=group_sum(tokens),
    )
    opens = F.col("is_system") & (F.col("position") == 0)
    system_tokens = F.coalesce("opening", F.when(opens, tokens), F.lit(0))
    positions = {
        "opens": opens,
        "system_tokens": system_tokens,
        "start": F.greatest(F.col("tokens_before") - system_tokens, F.lit(0)),
        "stop": F.col("tokens_before") + tokens - system_tokens,
        "end": F.col("total") - system_tokens,
    }
    return placed.transform(lambda rows: rows.withColumns(positions))


def _assign_windows(placed: DataFrame, room: Column, stride: Column) -> DataFrame:
    """Add the ``window`` in which a turn is new, and repeat it for each ``block`` that needs it.

    Frame ``k`` covers ``room`` tokens from ``k * stride`` on. A turn is new in the first frame that
    holds its end (window ``2k``). If it starts before that frame, it gets an odd window of its own.
    A block's last frame also goes to the next block, to supply the history there, and the opening
    system turn goes to all blocks.
    """

    def frame(position: str) -> Column:
        return F.greatest(F.ceil((F.col(position) - room) / stride), F.lit(0))

    fits = F.col("start") >= frame("stop") * stride
    number = F.when(fits, 2 * frame("stop")).otherwise(2 * frame("start") + 1)
    window = F.col("window")
    next_frame = F.when(window % 2 == 0, window + 2).otherwise(window)
    last_use = F.when(F.col("opens"), 2 * frame("end")).otherwise(next_frame)
    blocks = F.sequence(_get_block_index(window), _get_block_index(last_use))
    return placed.withColumn("window", number).withColumn("block", F.explode(blocks))


def _get_block_index(window: Column) -> Column:
    return F.floor(window / _WINDOWS_PER_BLOCK)


def _aggregate_windows(
    turns: DataFrame, block: list[str], room: Column, overlap: Column
) -> DataFrame:
    """One row per window: its new ``turns``, its ``history`` and the opening ``system`` turn.

    The new turns hold at most ``room`` tokens, or are a single turn.
    """
    turn = F.struct(
        "position", "start", "stop", "opens", "chars_before", "loss_length", "rendered"
    )
    first = F.get("turns", 0)
    last = F.element_at("turns", -1)
    in_block = Window.partitionBy(block).orderBy("window")
    neighbours = {
        "before": F.lag("turns").over(in_block),
        "system": F.first(F.when(first["opens"], first["rendered"])).over(in_block),
    }
    earliest = F.greatest(first["start"] - overlap, last["stop"] - room)
    recalled = F.filter(
        "before", lambda turn: (turn["start"] >= earliest) & ~turn["opens"]
    )
    return (
        turns.groupBy(*block, "window", "system_tokens", "end")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumns(neighbours)
        .where(F.col("block") == _get_block_index(F.col("window")))
        .withColumn("history", F.coalesce(recalled, F.array()))
    )


def _format_windows(windows: DataFrame) -> DataFrame:
    first = F.get("turns", 0)
    last = F.element_at("turns", -1)
    system = F.array_compact(F.array(F.when(~first["opens"], F.col("system"))))
    windows = windows.withColumn(
        "repeated", F.concat(system, F.col("history.rendered"))
    )
    shift = F.length(F.array_join("repeated", "")) - first["chars_before"] - len(CLOSE)

    def loss_span(turn: Column) -> Column:
        start = (
            shift
            + turn["chars_before"]
            + F.length(turn["rendered"])
            - turn["loss_length"]
        )
        return F.struct(
            start.cast("int").alias("start"), turn["loss_length"].alias("length")
        )

    targets = F.filter("turns", lambda turn: turn["loss_length"].isNotNull())
    start = F.coalesce(F.get("history", 0)["start"], first["start"])
    return windows.select(
        "conversation.conv_id",
        first["position"].alias("first_turn"),
        (last["stop"] == F.col("end")).alias("is_last"),
        F.array_join(F.concat("repeated", "turns.rendered"), "").alias("text"),
        F.size("repeated").alias("n_repeated"),
        F.size("turns").alias("n_new"),
        F.transform(targets, loss_span).alias("loss_spans"),
        (F.col("system_tokens") + last["stop"] - start).alias("n_tokens"),
    )
