"""Small test corpora. All texts and labels are synthetic."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket cell class_id columns copy digest fold identity label order origin others rank row score shard "
    "size slice statistics target token uses"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo zu",
) -> str:
    """Generate a text of random words with two to four syllables each, ending in a period."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return (
        " ".join(
            "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "a"),
    (3, " \t\n\x0b\x0c\r", "aa", None),
    (4, "one", None, "b"),
    (5, generate_text(5, 80), "aa", "a"),
    (5, generate_text(5, 80), "aa", "a"),
    (5, generate_text(6, 30), "aa", "b"),
    (None, generate_text(5, 80), "aa", "a"),
    (None, None, None, None),
    (-7, "Ünï cödé \x00 日本語 😀 <|endoftext|>   it's \x1c 12,5%\n\n" * 9, "bb", "É"),
    (2**63 - 1, generate_text(8, 60_000), "aa", "b"),
    (9, "x" * 30_000, "bb", "a"),
    (10, "12 34 !!", "bb", "a"),
]


def documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(partitions).cache()


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "dotted.name"))
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
