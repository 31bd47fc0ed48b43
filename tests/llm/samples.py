"""Small test corpora and helpers. All texts are synthetic, and some are intentionally malformed."""

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.frames import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    address anchor component component_id copies count cut digest fingerprint host id n_removed n_tokens n_words norm
    original path places point position row rule score spans start statistics target term token token_ids word words
""".split()

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\t\r\n\x0b\x0c",
        "a",
        "  two  spaces \n",
        "\x00\x1f\x7f",
        "İstanbul ΟΔΟΣ ǅ ẞ K",
        "é é ḍ̇",
    ),
    *(
        "a b c\u0085d\u001ce​f",
        "🛴👩‍👩‍👧 漢字 한국어 ٣½Ⅷ",
        "\U0001fae9\U000e0001\U0010ffff",
        "▁ a▁▁b",
    ),
    *(
        "it's we'll they'RE o'clock 'r 'l 'v' ''s !'s 'llama 'rest",
        "<|endoftext|>x<|startoftext|><|ENDOFTEXT|>",
    ),
    *(
        "<s></s><unk> </w> a</w>",
        " " * 53 + "x" + " " * 17,
        "a" * 3000,
        "!?" * 500,
        "1234567890.5",
    ),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition documents DataFrame, with extra columns to expose name collisions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        create_small_df(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(3)
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text that is unlikely to share a phrase with text from any other seed."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def generate_fuzz_texts(count: int) -> list[str]:
    rng = Random(1)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[:15]),
        *"''''    stmdrvle",
        "the",
        "ing",
        "tion",
        "ción",
        "Über",
        "  ",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]
