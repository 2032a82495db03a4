"""Digests for verifying that formatted windows preserve every turn and make each response a target exactly once."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.llm.chat_windows import ChatTemplate, Rows, make_arrow_mapper

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)


def compute_chat_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests from the window texts and loss masks, as output by `format_chats`.

    `turns_sha256` hashes the role and text of each turn, each followed by a newline. `loss_sha256` hashes all text
    within the loss spans. SHA-256 is sequential, so conversations split across tasks are first repartitioned and
    sorted, then streamed through the hash.
    """
    schema = StructType.fromDDL(DIGEST_SCHEMA).add("window", windows.schema)

    def compute_digest(conv_id: int | None, group: Rows) -> dict[str, Any]:
        turns_hash, loss_hash = sha256(), sha256()
        totals = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0
        )
        for window in group:
            for role, text in template.parse(window["text"])[
                window["repeated_turns"] :
            ]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            for span in window["loss_spans"]:
                target = template.unescape(window["text"][span["start"] : span["stop"]])
                loss_hash.update(target.encode())
                totals["loss_chars"] += len(target)
            totals["formatted_chars"] += len(window["text"])
            totals["n_windows"] += 1
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }

    def digest_unshared(rows: Rows) -> Rows:
        for (conv_id, is_shared), group in groupby(
            rows, itemgetter("conv_id", "is_shared")
        ):
            if not is_shared:
                yield compute_digest(conv_id, group)
            else:
                yield from ({"conv_id": conv_id, "window": window} for window in group)

    def digest_shared(rows: Rows) -> Rows:
        for (conv_id, has_digest), group in groupby(
            rows, lambda row: (row["conv_id"], row["window"] is None)
        ):
            yield from (
                group
                if has_digest
                else [compute_digest(conv_id, (row["window"] for row in group))]
            )

    partial_results = windows.mapInArrow(
        make_arrow_mapper(digest_unshared, schema), schema
    )
    sorted_results = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return sorted_results.mapInArrow(
        make_arrow_mapper(digest_shared, schema), schema
    ).drop("window")
