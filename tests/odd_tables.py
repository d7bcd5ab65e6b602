"""Small input tables that cover edge cases.

All data is synthetic, including the names and the deliberately malformed lines.
The data is skewed: one user and one song each account for a third of the plays.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from encore.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
BACKSLASH = chr(0x5C)

# The last two values sort differently by code point than by UTF-16 code unit.
USERS = [
    "hot",
    "Hot",
    "u10",
    "u2",
    "a+b/c=",
    *(f"user{i}" for i in range(20)),
    chr(0xFF5E),
    chr(0x1F3B5),
]
SONGS = ["hit", "HIT", *(f"song{i}" for i in range(34))]
SOURCES = [
    "radio",
    "radio",
    "album",
    "album",
    "RADIO",
    "radio ",
    "",
    "nan",
    "unknown",
    "it's",
    None,
    *"abcd",
]
GENDERS = ["female", "male", "Male", "female ", "", "Unknown", "unknown", None]
AGES = [0, -3, 1, 10, 11, 25, 34, 74, 75, 79, 80, 81, 1051, None]
DATES = [
    20170101,
    20150230,
    0,
    201611,
    20160229,
    19691231,
    99999999,
    None,
    20120615,
    -20170101,
    201701011,
]
LENGTHS = [
    200000.0,
    30000.0,
    30001.0,
    899999.0,
    900000.0,
    0.0,
    -5.0,
    NAN,
    None,
    465000.0,
    12173854.0,
]
GENRES = ["465", "465|958|1259|7", "", "9|", "misc|10", None, "3|3", "|12", "10"]
LANGUAGES = [3.0, 10.0, -1.0, NAN, None, 52.0, 104.0]
CREDITS = [
    "Brandy feat. A & B, C",
    "A / B;C|D",
    "/B",
    None,
    "",
    "nan",
    "unknown",
    "Unknown",
    f"{chr(0x3000)}Ann{chr(0xA0)}\t| Bo",
    f"Ann{BACKSLASH}Cy",
    'The "Quoted", Band',
    "Zo" + chr(0xE9),
    "Zoe" + chr(0x301),
    "山田 花子",
    "|".join(f"name{i}" for i in range(300)),
    "two\nlines",
    "NA",
]
ISRCS = [
    "TWA451700001",
    "USB121800002",
    "GBC99XX00003",
    None,
    "",
    "T",
    "twa450000001",
    "TW-A45-17-0",
    "TWA45-1",
]

DELIVERIES = {
    "a.csv": [
        "song_id,song_length,genre_ids,artist_name,composer,lyricist,language",
        'hit,1000,1|2,"Last, First","say ""hi""", padded ,3.0',
        f'new1,.5,,"",N/A,"null",{BACKSLASH}',
        f"new2,1e3,NA,back{BACKSLASH},None,nan,-1",
        "",
        'new3,1,2,"unclosed,4,5,6',
        'new4,1,2,in"side,4,5,6',
        'new5,1,2,"after"wards,4,5,6',
        "new6,1,2,3,4,5,6,surplus",
        "new7,1,2",
        "NULL,1,2,3,4,5,6",
        "new8,3:20,2,3,4,5,6",
        "new9, 12,2,3,4,5,inf",
        'song1,7,2,"' + 'x"",' * 5000 + '",4,5,6',
        "hit,2000,,,,,",
    ],
    "b.csv": [
        '"language",imprint,"song_id",artist_name',
        "5,x,hit,Later",
        "7,y,new2,",
        ",,,",
    ],
    "headless.csv": [None, "lost,1,2,3,4,5,6"],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def write_table(
    output_dir: Path, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows to a Parquet file using the input table's declared schema."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, output_dir / f"{file_name or table_name}.parquet")


def _generate_holdout_scores(
    train_rows: list[tuple], rng: random.Random
) -> list[tuple]:
    score_samplers = {
        ("tied", False): lambda: rng.choice([0.0, -0.0, 0.5, 1.0, 1.5, NAN, None]),
        ("logits", True): lambda: rng.choice(
            [800.0, -800.0, INFINITY, -INFINITY, *[rng.gauss(0, 2)] * 8]
        ),
        ("void", False): lambda: NAN,
    }
    scores = [
        (row[0], *model, sample_score())
        for model, sample_score in score_samplers.items()
        for row in train_rows[:300]
    ]
    single_class_scores = [
        (row[0], "one class", False, 0.7) for row in train_rows[:20] if row[-1] == 1
    ]
    return [*scores, *scores[:50], *single_class_scores, (-1, "no plays", False, 0.5)]


def _generate_metric_log_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = [
        "",
        "warning: retrying",
        "3\tnan\t0.99",
        "4\t0.1",
        "5",
        "6\t1d\t1e999",
        "1234567890\t0.5\t0.5",
        "007\t.5\t5e-1\tmore",
    ]
    lines = [(3, 0, "val", i + 1, f"{i}\t0.5\t{-i / 10}") for i in range(5)]
    for run, segment, num_iterations in [(1, 0, 130), (1, 1, 0), (1, 3, 20), (2, 0, 9)]:
        for split, stride in (("train", 1), ("val", run)):
            metric_lines = [
                f"{i}\t{rng.random():.3f}\t{min(i, 12) / 20 + rng.random() / 9:.1f}"
                for i in range(0, num_iterations, stride)
            ]
            texts = [
                "iter\tlogloss\tauc",
                *metric_lines,
                *(edge_case_lines if run == 2 else []),
            ]
            lines += [
                (run, segment, split, line_number, text)
                for line_number, text in enumerate(texts, 1)
            ]
    return [*lines, *lines[::7]]
