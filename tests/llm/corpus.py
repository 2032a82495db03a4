"""Small test corpora. All text is synthetic."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size unit row score digest copy cut weight target n_tokens component_id kept node root block prediction "
    "held_out rejected start own directory segment rank shard a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "1234 ?!",
    "word",
    "  Two  WORDS\n",
    "İSTANBUL ΟΔΟΣ Straße é ́x 日本語のテキスト 😀 a   b  c\x1c d\x00e",
    "It's <|endoftext|>done<|startoftext|> ,isn't it?! </s> x.y 3.14",
    "x" * 5_000,
    " ".join(f"w{number * number % 9973}" for number in range(200_000)),
]


def generate_text(
    rng: Random,
    n_words: int,
    syllables: str = "ta ko mi ra su ne lo pi du ve ga zo fe ba",
) -> str:
    """Generate text from random syllables, so that short words are frequent and long words are rare."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, probability: float) -> str:
    """Replace each word with a random word with the given probability."""
    return " ".join(
        generate_text(rng, 1) if rng.random() < probability else word
        for word in text.split()
    )


def documents(spark, texts, ids=None, lang="en", source="web"):
    """Build a documents DataFrame. `lang` and `source` each accept a scalar or a list of per-row values."""
    n_rows = len(texts)
    columns = [
        list(range(n_rows)) if ids is None else ids,
        texts,
        *[
            value if isinstance(value, list) else [value] * n_rows
            for value in (lang, source)
        ],
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(pa.table(columns, schema=DOCUMENTS_SCHEMA))


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def make_edge_case_documents(spark):
    """Build documents from EDGE_CASE_TEXTS (ids from 0), a duplicate of id 4 and a row with null id, lang and source."""
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], "no id here"]
    n_ids = len(texts) - 1
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    return with_conflicting_columns(
        documents(spark, texts, ids, ["en"] * n_ids + [None], ["web"] * n_ids + [None])
    )


def read_sample_rows(folder, table_name="documents"):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def reference_split_words(text):
    """Lowercase A-Z and split on ASCII whitespace, as a pure-Python reference implementation."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
