"""Exact token counts that run the tokenizer once per distinct pre-token instead of once per occurrence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, zeroifnull

from touchline.llm.batches import Batches, get_bytes_and_offsets, slice_batches
from touchline.llm.lexicon import MAX_FREQUENT_UNITS, count_units, sum_over_units
from touchline.llm.vocabularies import TokenizerFile
from touchline.runtime import materialize_iteration_state

_OTHER, _SPACE, _LETTER, _STOP, _MAYBE_SPACE_OF_2, _MAYBE_SPACE_OF_3 = range(6)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_KINDS[[value for value in range(128) if chr(value).isalpha()]] = _LETTER
_BYTE_KINDS[list(b".,;:!?")] = _STOP
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_BYTE_KINDS[0xC2] = _MAYBE_SPACE_OF_2
_BYTE_KINDS[0xE1:0xE4] = _MAYBE_SPACE_OF_3

_PROBE_TEXTS = [
    "It's  a test,\n\nisn't it? Oui:\té  1234 x.y ",
    "line\r\nnext;\nend\n",
    "a\tb\nc.d,e",
]


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span, and return the pre-tokens with their source row indices.

    Splits occur at the start of a whitespace run and between a letter and trailing punctuation. Whitespace
    stays attached to the next word, as byte-level vocabularies require. The pre-tokens are a zero-copy view.
    """
    data, offsets = get_bytes_and_offsets(texts)
    byte_kinds = np.frombuffer(
        bytes(3) + data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8
    )
    current = byte_kinds[3:]
    lag1 = byte_kinds[2:-1]
    lag2 = byte_kinds[1:-2]
    lag3 = byte_kinds[:-3]
    after_space = (
        (lag1 == _SPACE) | (lag2 == _MAYBE_SPACE_OF_2) | (lag3 == _MAYBE_SPACE_OF_3)
    )
    is_boundary = np.append(
        (current == _SPACE) & ~after_space | (current == _STOP) & (lag1 == _LETTER),
        True,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pretokens = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pretokens, np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_broadcast_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Compute the exact token count of each document's full text, excluding BOS and EOS tokens.

    Tokens are counted once per distinct pre-token, joined to each document's pre-token frequencies, and summed, so
    documents are never encoded to token ids. The `max_broadcast_units` most frequent pre-tokens use a broadcast join
    and the rest use a shuffle join. Raises ValueError if the tokenizer's counts are not additive over pre-tokens.

    Returns `doc_id`, `n_bytes` and `n_tokens` for every input row, including duplicate rows and null ids.
    Null text is treated as empty, an empty input returns no rows, and other columns are ignored.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    counter = tokenizer.counter()
    if any(
        counter([text])
        != [sum(counter(split_pretokens(pa.array([text]))[0].to_pylist()))]
        for text in _PROBE_TEXTS
    ):
        raise ValueError(
            f"The token counts of {tokenizer_path} do not add up over pre-tokens"
        )

    def add_token_counts(batches: Batches) -> Batches:
        task_counter = tokenizer.counter()
        for batch in slice_batches(batches, "unit"):
            yield batch.append_column(
                "n_tokens",
                pa.array(task_counter(batch["unit"].to_pylist()), pa.int64()),
            )

    pretokens = count_units(documents, split_pretokens).select("unit", "occurrences")
    lexicon = materialize_iteration_state(
        pretokens.mapInArrow(
            add_token_counts, "unit string, occurrences long, n_tokens long"
        )
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return sum_over_units(
        documents,
        ["doc_id", n_bytes],
        split_pretokens,
        lexicon,
        ["n_tokens"],
        max_broadcast_units,
    )
