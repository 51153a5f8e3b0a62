"""Small test corpora. All texts are synthetic, including the low-quality and toxic samples."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es or".split(),
    "de": "sch ein ung keit ber ge lich ach zu ä ö pf".split(),
    "ru": "ко на ст ро ли ва пе ще жи ду мы ть".split(),
}
INSULTS = ["numbskull", "nincompoop", "blockhead"]
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "Score predicted lang_pred row count origin digest position held matches passages words"
    " token_ids shard slot component_id host rule verdict fingerprint code _salt a.b"
).split()


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"notes": F.create_map(F.lit("seen"), F.lit(1))}
    )


def assert_columns_preserved(result: DataFrame, *added_columns: str) -> None:
    """Assert that each conflicting column keeps its value unless an added column replaces it."""
    assert result.columns[-len(added_columns) :] == list(added_columns)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    first_row = result.first().asDict()
    assert all(
        first_row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in added_columns
    )


def words(draw: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3)))
        for _ in range(count)
    ]


def prose(draw: random.Random, count: int, lang: str = "en") -> str:
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        word + draw.choice(separators) for word in words(draw, count, lang)
    ).strip()


def junk(draw: random.Random, count: int) -> str:
    base_words = words(draw, count)
    variants = [
        [f"{word}###" for word in base_words],
        [f"{word.upper()}!!" for word in base_words],
    ]
    return " ".join(draw.choice([*variants, base_words[:2] * (count // 2)]))


def add_insults(draw: random.Random, text: str) -> str:
    tokens = text.split(" ")
    start = draw.randrange(len(tokens))
    for insult in INSULTS:
        tokens.insert(start + draw.randrange(15), insult)
    return " ".join(tokens)


def apply_random_edits(draw: random.Random, original: list, num_edits: int) -> list:
    """Return a copy of the word list with random substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = draw.randrange(len(edited))
        new_word = f"x{draw.randrange(3)}"
        edited[pos : pos + 1] = draw.choice([[new_word], [], [new_word, edited[pos]]])
    return edited


LONG_TEXT = prose(random.Random(99), 40_000)
SHORT_TEXT = prose(random.Random(98), 60)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "12 + 34 = 46!"),
    (9005, LONG_TEXT),
    (9006, "z" * 5000),
    (9007, SHORT_TEXT),
    (9007, SHORT_TEXT),
    (9007, "Ünï\x00code 😀 漢字 ▁ İ"),
    (None, SHORT_TEXT),
    (None, None),
]
