"""Small test corpora. All text is synthetic, including the junk and corrupted samples."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "sk ør en ett vik hus gård bl å".split(),
    "south": "la ri o mente zio ne gli a ve".split(),
    "east": "ко ва ли ст ров ый на по".split(),
}
# Output and intermediate column names used by the operators, plus names that need escaping.
CLASHING_NAMES = (
    """score Lang_Pred shard slot fingerprint copies row rows id label draw size
    digest text_hash token_ids n_tokens rank_no a.b `c` _fields _piece _number _identity _change
    _copy _salt _lane _prediction _metadata""".split()
)


def generate_text(seed, num_words=120, lang="north"):
    """Generate deterministic sentences of synthetic words, a few per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None, "north", "web"),
    (2, "", None, None),
    (3, " \t\n", "north", "web"),
    (4, "12345 !!!", "south", "blank"),
    (5, LONG_TEXT, "north", "books"),
    (6, "a" * 3000, None, "web"),
    (7, generate_text(7), "north", "web"),
    (7, generate_text(7), "north", "web"),
    (7, generate_text("same id", lang="south"), "south", "web"),
    (8, generate_text(7), "north", None),
    (9, generate_text(9, lang="east"), "east", None),
    (9, generate_text(9, lang="east"), "east", None),
    (None, generate_text(7), "north", "web"),
    (None, generate_text("no id", lang="south"), "south", "books"),
    (None, None, None, None),
    (-(2**63), "Ünï 中文 \U0001f600\0 <|endoftext|>", None, "é"),
    (2**63 - 1, generate_text(10, lang="east"), "east", "web"),
]


def make_documents_table(rows):
    """Build an Arrow table from tuples holding the leading columns of ``DOCUMENTS``."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )


def documents(spark, rows):
    """Build a documents DataFrame with three partitions from tuples."""
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def make_documents_with_extra_columns(spark, rows=EDGE_CASE_ROWS):
    """Build a documents DataFrame with extra columns to test name collisions and escaping."""
    table = make_documents_table(rows)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(2)


def read_stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*[column.to_pylist() for column in table.columns]))
