"""Test documents and helpers. All prose and corrupted text in this module is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = [
    "ka",
    "to",
    "ri",
    "men",
    "sul",
    "é",
    "ober",
    "ñu",
    "th",
    "ing",
    "po",
    "lav",
    "zu",
    "qui",
]

# Column names that the operators use internally, included to catch name collisions.
CLASHING_COLUMNS = """
    row document key size shard slot slice origin ids kept line hashes fingerprint found tree copy spans licenses
    n_lines n_dropped item shingle task documents _salt
""".split()


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate lines of synthetic words. Texts from different seeds share no lines and almost no bigrams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, num_words, per_line)
    )


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (None, "A document without an id."),
    (None, None),
    (4, generate_text(4, 40)),
    (4, generate_text(4, 40)),
    (4, generate_text(5, 30)),
    (-7, "ÉCOLE École İstanbul ΟΔΟΣ straße é J̌ 😀😀 \x00 a b c\x1cd 漢字かな"),
    (
        8,
        "It's <|endoftext|>x<|ENDOFTEXT|> <|startoftext|>!! we'll ''s 3.14 wait... what?!",
    ),
    (2**40, generate_text(6, 30_000)),
    (9, "a" * 70_000),
]


def write_documents(data_dir: Path, documents: Rows, files: int = 3) -> str:
    """Write a multi-file ``documents`` table that includes ``CLASHING_COLUMNS`` and return the data directory."""
    path = data_dir / "documents.parquet"
    path.mkdir(parents=True)
    for file_index in range(files):
        file_rows = documents[file_index::files]
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in file_rows], pa.int64()),
            "text": pa.array([text for _, text in file_rows], pa.string()),
            "source": pa.nulls(len(file_rows), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in file_rows],
                pa.int64(),
            ),
        }
        extra_columns = {
            name: pa.array([name] * len(file_rows), pa.string())
            for name in CLASHING_COLUMNS
        }
        pq.write_table(
            pa.table(columns | extra_columns), path / f"{file_index}.parquet"
        )
    return str(data_dir)


def write_benchmark(data_dir: str, items: Rows) -> None:
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(table, Path(data_dir) / "benchmark.parquet")


def read_rows(data_dir: str, table: str = "documents") -> Rows:
    """Read the first two columns of a table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )
