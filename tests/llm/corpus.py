"""Small test corpora. All texts, addresses and hosts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Two  words\n",
    "a\0b \0",
    "non\u00a0breaking\u2003spaces\u0085 and\x1cmore \u00a0  here",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ J\u030c ß <\u0338",
    "日本語の文には空白がない。🎁🎁 👩‍👩‍👧",
    "it's they'RE 'll ''s 12345 3.14 a.b,c!?",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "marker ▁ inside▁a ▁▁ text",
    "x" * 5000,
    "gap" + " " * 47 + "gap" + " " * 15,
]


def split_words(text):
    return WORD.findall(text or "")


def lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_zipf_text(rng, num_words, vocabulary=3000, prefix="w"):
    """Generate text whose word frequencies approximate a Zipf distribution."""
    return " ".join(
        f"{prefix}{int(vocabulary ** rng.random())}" for _ in range(num_words)
    )


def edited(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(50)}"
        ] * rng.randrange(1, 3)
    return " ".join(words)


def generate_fuzz_texts(count, seed=0):
    """Generate texts by concatenating random snippets of the edge-case texts."""
    rng = Random(seed)
    source = " ".join(text[:80] for text in EDGE_CASE_TEXTS if text)

    def sample_snippet():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([1, 1, 2, 5, 20])]

    return [
        "".join(sample_snippet() for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def table(spark, **columns):
    """Build a multi-partition DataFrame in which ``*_id`` columns are integers and the rest are strings."""
    arrays = {
        name: pa.array(values, "int64" if name.endswith("_id") else "string")
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def documents(spark, texts, ids=None, **columns):
    return table(
        spark, doc_id=range(len(texts)) if ids is None else ids, text=texts, **columns
    )


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("clash") for name in (*names, "row", "key", "count", "odd name.x")}
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
