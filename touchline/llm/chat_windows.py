"""Format conversations for supervised training as windows that fit a token budget."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, explode, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.llm.batches import Batches, slice_batches, text_or_empty
from touchline.llm.vocabularies import TokenizerFile
from touchline.operators.joins import join_group_summary, skewed_lookup_join
from touchline.operators.prefix_sums import with_ordinals
from touchline.runtime import materialize_iteration_state, measure

Rows = Iterator[dict[str, Any]]

SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = (
    "first_turn long, new_turns int, repeated_turns int, n_tokens long, over_budget boolean, "
    "text string, loss_spans array<struct<start: long, stop: long>>, is_shared boolean"
)
_WINDOWS_PER_BATCH = 256


class ChatTemplate(NamedTuple):
    """Template that renders a turn as `begin`, the role, a newline, the text and `end`.

    Within roles and text, the first character of a delimiter or other `reserved` special token is escaped
    as a numeric character reference. This is reversible and prevents content from being parsed as a turn.
    """

    begin: str = "<s>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|")

    def escape(self, text: str) -> str:
        """Escape all special tokens in the text."""
        pattern = "|".join(map(re.escape, (self.begin, self.end, *self.reserved, "&#")))
        if not re.search(pattern, text):
            return text
        return re.sub(f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        """Restore text encoded by `escape`."""
        return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def heading(self, role: str) -> str:
        """Return the role header that precedes a turn's text."""
        return self.begin + self.escape(role).replace("\n", "&#10;") + "\n"

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted window into one (role, text) pair per turn."""
        turns = [
            turn.removeprefix(self.begin).split("\n", 1)
            for turn in formatted.split(self.end)[:-1]
        ]
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


class WindowBudget(NamedTuple):
    """Limits on a window's total `tokens`, and on the earlier turns and tokens it may repeat as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


class _Turn(NamedTuple):
    position: int
    role: str
    tokens: int
    heading: str = ""
    body: str = ""


def format_chats(
    conversations: DataFrame,
    tokenizer_path: str,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 256,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into training windows of complete turns.

    Window boundaries come from prefix sums of the token counts, ending on an assistant turn where possible.
    Later windows repeat the initial system turn and some history. `loss_spans` holds code point ranges of
    `text` and excludes repeated turns, so each assistant response is a training target exactly once. A turn's
    token count covers its role and text, plus one token per delimiter.

    Returns `conv_id`, `first_turn` (the position of the first non-repeated turn), `new_turns`, `repeated_turns`,
    `n_tokens`, `over_budget`, `text`, `loss_spans` and `is_shared`. Turns are never split: one that cannot fit
    produces a window flagged `over_budget`. A conversation's windows are contiguous and ordered, unless it has
    more than `segment_turns` turns and is split across tasks (`is_shared`). In that case, boundaries are computed
    from token counts alone and complete windows are distributed across partitions. Window contents do not
    depend on `segment_turns`.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns, and all null ids form one conversation. Empty input returns no
    rows, and extra columns are ignored.
    """
    if budget.history_turns < 0:
        raise ValueError("history_turns must be at least 0")
    tokenizer = TokenizerFile.read(tokenizer_path)
    turns = conversations.select(
        "conv_id", "turn", text_or_empty("role"), text_or_empty()
    )
    sort_keys = [asc_nulls_last("turn"), "role", "text"]
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_WINDOW_SCHEMA)])

    def add_token_counts(batches: Batches) -> Batches:
        count_tokens = tokenizer.counter()
        for batch in slice_batches(batches):
            roles = (
                template.heading(role).removeprefix(template.begin)
                for role in batch["role"].to_pylist()
            )
            texts = [
                role + template.escape(text)
                for role, text in zip(roles, batch["text"].to_pylist())
            ]
            yield batch.append_column(
                "tokens",
                pa.array([tokens + 2 for tokens in count_tokens(texts)], pa.int64()),
            )

    def format_windows(rows: Rows) -> Rows:
        for (conv_id, first_turn), group in groupby(
            rows, itemgetter("conv_id", "first_turn")
        ):
            rendered = [
                _render_turn(row, index, template) for index, row in enumerate(group)
            ]
            for first_new, span in (
                _iter_window_spans(iter(rendered), budget)
                if first_turn is None
                else [(first_turn, rendered)]
            ):
                window = _build_window(span, first_new, budget, template)
                yield {
                    "conv_id": conv_id,
                    "is_shared": first_turn is not None,
                    **window,
                }

    window_mapper = make_arrow_mapper(format_windows, schema)
    long_conv_ids = measure(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > segment_turns)
        .drop("count")
    )
    short_convs = join_group_summary(
        turns, long_conv_ids.for_join(), ["conv_id"], "left_anti"
    ).selectExpr("*", "bigint(NULL) AS first_turn")
    short_convs = short_convs.repartition("conv_id").sortWithinPartitions(
        "conv_id", *sort_keys
    )
    windows = short_convs.mapInArrow(
        lambda batches: window_mapper(add_token_counts(batches)), schema
    )
    if not long_conv_ids.rows:
        return windows
    long_convs = with_ordinals(
        join_group_summary(turns, long_conv_ids.for_join(), ["conv_id"], "left_semi"),
        "number",
        sort_keys,
        ["conv_id"],
    )
    long_convs = long_convs.selectExpr(
        "conv_id", "number - 1 AS position", "role", "text"
    )
    long_convs = materialize_iteration_state(
        long_convs.mapInArrow(
            add_token_counts, long_convs.withColumn("tokens", col("position")).schema
        )
    )
    return windows.union(
        _assign_turns_to_windows(long_convs, budget).mapInArrow(window_mapper, schema)
    )


def _assign_turns_to_windows(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per (window, turn) pair, tagged with the window's `first_turn` and sorted within each window.

    Each boundary depends on the previous one, so a conversation's token counts, but not its text, are streamed
    through a single task.
    """

    def compute_spans(rows: Rows) -> Rows:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            conv_turns = (
                _Turn(row["position"], row["role"], row["tokens"]) for row in group
            )
            for first_new, span in _iter_window_spans(conv_turns, budget):
                yield {
                    "conv_id": conv_id,
                    "first_turn": first_new,
                    "positions": [turn.position for turn in span],
                }

    role = when(col("role").isin(SYSTEM, ASSISTANT), col("role")).alias("role")
    counts = turns.select("conv_id", "position", role, "tokens").repartition("conv_id")
    schema = StructType(
        [
            turns.schema["conv_id"],
            *StructType.fromDDL("first_turn long, positions array<long>"),
        ]
    )
    spans = counts.sortWithinPartitions("conv_id", "position").mapInArrow(
        make_arrow_mapper(compute_spans, schema), schema
    )
    assignments = materialize_iteration_state(spans).select(
        "conv_id", "first_turn", explode("positions").alias("position")
    )
    # The join is skewed because every window includes its conversation's system turn. A struct key makes it null-safe.
    join_key = struct("conv_id", "position").alias("key")
    joined = skewed_lookup_join(
        assignments.select("*", join_key),
        turns.select(join_key, "role", "text", "tokens"),
        ["key"],
    ).drop("key")
    return joined.repartition("conv_id", "first_turn").sortWithinPartitions(
        "conv_id", "first_turn", "position"
    )


def make_arrow_mapper(
    transform: Callable[[Rows], Rows], schema: StructType
) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that streams a partition's rows through `transform`."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        results = transform(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(results, _WINDOWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_partition


def _render_turn(
    row: dict[str, Any], default_position: int, template: ChatTemplate
) -> _Turn:
    parts = template.heading(row["role"]), template.escape(row["text"])
    return _Turn(
        row.get("position", default_position), row["role"], row["tokens"], *parts
    )


def _iter_window_spans(
    turns: Iterator[_Turn], budget: WindowBudget
) -> Iterator[tuple[int, list[_Turn]]]:
    """Yield (first new position, turns) for each window of a conversation, reading only one window ahead."""
    buffer, start, first_new = [next(turns)], 0, 0
    system_turns = [buffer.pop()] if buffer[0].role == SYSTEM else []
    capacity = budget.tokens - sum(turn.tokens for turn in system_turns)
    while True:
        offsets = [0, *accumulate(turn.tokens for turn in buffer)]
        while (
            len(buffer) < start + 2 or offsets[-1] - offsets[start] <= capacity
        ) and (turn := next(turns, None)):
            buffer.append(turn)
            offsets.append(offsets[-1] + turn.tokens)
        if start == len(buffer):
            yield from [] if first_new else [(0, system_turns)]
            return
        history_budget = max(
            0, min(budget.history_tokens, capacity - buffer[start].tokens)
        )
        history_start = max(
            start - budget.history_turns,
            bisect_left(offsets, offsets[start] - history_budget),
        )
        stop = max(
            start + 1, bisect_right(offsets, offsets[history_start] + capacity) - 1
        )
        if stop < len(buffer):
            stop = next(
                (
                    end
                    for end in range(stop, start, -1)
                    if buffer[end - 1].role == ASSISTANT
                ),
                stop,
            )
        yield first_new, system_turns + buffer[history_start:stop]
        first_new, start = buffer[stop - 1].position + 1, min(
            stop, budget.history_turns
        )
        del buffer[: stop - start]


def _build_window(
    turns: Sequence[_Turn], first_new: int, budget: WindowBudget, template: ChatTemplate
) -> dict[str, Any]:
    turn_texts = [turn.heading + turn.body + template.end for turn in turns]
    body_ends = [end - len(template.end) for end in accumulate(map(len, turn_texts))]
    n_repeated = sum(turn.position < first_new for turn in turns)
    n_tokens = sum(turn.tokens for turn in turns)
    return {
        "first_turn": first_new,
        "new_turns": len(turns) - n_repeated,
        "repeated_turns": n_repeated,
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
        "text": "".join(turn_texts),
        "loss_spans": [
            {"start": end - len(turn.body), "stop": end}
            for turn, end in zip(turns, body_ends)
            if turn.role == ASSISTANT and turn.position >= first_new
        ],
    }
