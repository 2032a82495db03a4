import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_documents, read_sample_rows
from touchline.llm.jobs import PIECE_TOKENIZER, WORD_TOKENIZER, token_counts
from touchline.llm.token_counts import count_tokens, split_pretokens

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    " ",
    "\x1c",
    "a",
    "Σ",
    "é",
    "́",
    "'s",
    ".",
    "?",
    "1",
    "<|endoftext|>",
]


def make_reference_counter(filename):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def count(request):
    return make_reference_counter(request.param)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_token_counts_are_additive_over_pretokens(count, texts):
    pretokens, row_indices = split_pretokens(pa.array(["skipped", *texts])[1:])
    for i, text in enumerate(texts):
        row_pretokens = pretokens.filter(row_indices == i).to_pylist()
        assert "".join(row_pretokens) == text and sum(
            map(count, row_pretokens)
        ) == count(text)


def test_sample_corpus_counts_match_reference_tokenizer(spark, small_dir):
    count = make_reference_counter(WORD_TOKENIZER)
    expected = [
        (row["doc_id"], len(row["text"].encode()), count(row["text"]))
        for row in read_sample_rows(small_dir)
    ]
    assert sorted(map(tuple, token_counts(spark, small_dir).collect())) == [
        (*row, row[2] > 2048) for row in expected
    ]


@pytest.mark.parametrize("frequent", [0, 3000])
def test_edge_case_counts_match_with_broadcast_and_shuffle(
    spark, as_if_large, frequent
):
    df = make_edge_case_documents(spark)
    count = make_reference_counter(WORD_TOKENIZER)
    expected = Counter(
        (row.doc_id, len((row.text or "").encode()), count(row.text))
        for row in df.collect()
    )
    assert (
        Counter(map(tuple, count_tokens(df, WORD_TOKENIZER, frequent).collect()))
        == expected
    )


def test_handles_empty_input_and_rejects_non_additive_tokenizer(spark):
    assert count_tokens(documents(spark, []), WORD_TOKENIZER).collect() == []
    with pytest.raises(ValueError, match="do not add up"):
        count_tokens(documents(spark, []), PIECE_TOKENIZER)
