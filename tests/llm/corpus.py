"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ko lu ssi ti nen ja mä ry hel".split(),
    "south": "ro ma ne zio ve del pa gli co bra".split(),
    "east": "да ни ко ст ва ре по жи".split(),
    "far": "xu qw fy wz dx uq yf zb".split(),
}


def generate_text(seed: int, n_words: int, language: str = "south") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_corpus(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, list(rows), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def collect_spans_by_id(df: DataFrame, column: str) -> list[list[tuple]]:
    return [list(map(tuple, spans)) for spans in collect_by_id(df, column)]


BENCHMARK_ITEM = generate_text(900, 40)
PASSAGE = generate_text(901, 60)
FOOTER = "All the usual small print"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "two WORDS",
    "12 34 !!",
    "Ünï cödé 😀 İß \x85\x1c \x00 # <b> ÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ",
    "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀\n",
    "😀😀😀😀😀😀😀😀😀",
    "again " * 300,
    f"{generate_text(1, 70)}\n{FOOTER}\n{FOOTER}",
    f"{generate_text(1, 70)}\n{FOOTER}\n{FOOTER}",
    f"\t{FOOTER.upper()} \r\n{generate_text(2, 17)}  {PASSAGE}\t{generate_text(3, 30)}\n{FOOTER}\n",
    f"{generate_text(4, 5)} {PASSAGE.replace(' ', chr(11))}",
    f"{generate_text(5, 80)} {BENCHMARK_ITEM.upper()} {generate_text(6, 9)}",
    f"{generate_text(7, 60_000)} {PASSAGE}\n{BENCHMARK_ITEM}",
    "x" * 300_000,
]
