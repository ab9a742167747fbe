"""Small synthetic corpora that cover edge cases, and shared test helpers."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "block bucket count fingerprint component_id node start end length ids shard term position word spans "
    "language host row key value score offset digest payload given cut emptied a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str) -> str:
    return text.translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tas ul vo ni shé"
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        rng.choice(["the", "of", word, word, word.title(), f"{word},"])
        for word in words
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with exact and near duplicates, shared passages, null, blank and long texts, and duplicate and null IDs."""
    passage, story = prose(1, 60), prose(2, 400)
    texts = [
        story,
        story,
        story.replace(" ", " \t\n", 5).upper(),
        f"{story} one more",
        f"{prose(3, 30)} {passage}\n{prose(4, 30)}",
        f"{passage} {prose(5, 20)}  {passage}",
        f"{prose(6, 9)}\r\n{' '.join(passage.split()[20:33])}",
        " ".join(passage.split()[:12]),
        None,
        "",
        " \t\x0b\x0c\r\n",
        "one",
        "Two words",
        "tie of four words",
        "again " * 40,
        "again " * 15,
        "ÉCOLE İstanbul ΟΔΟΣ é ́x no break     日本語 🙂",
        "nul\x00byte \x1cit's <|endoftext|>x <|ENDOFTEXT|> 1,50",
        "x" * 3000 + " " + "x" * 3001,
        f"{prose(7, 30_000)} {passage}",
        *(prose(seed, 5 * seed) for seed in range(10, 30)),
    ]
    rows = [(3 * index - 7, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[4],
        (2**40, "first of one id"),
        (2**40, story),
        (2**40, None),
        (None, story),
    ]


def expected_texts_by_id(rows) -> dict[int, str]:
    """Return the text that the operators should process for each non-null ID, in ascending ID order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def _with_conflicting_columns(spark, columns: dict[str, pa.Array]) -> DataFrame:
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows) -> DataFrame:
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    nulls = pa.nulls(len(rows), pa.string())
    lengths = pa.array(
        [None if text is None else len(text) for text in texts], pa.int64()
    )
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return _with_conflicting_columns(
        spark, columns | {"lang": nulls, "source": nulls, "n_chars": lengths}
    )


def make_pages_df(spark, rows) -> DataFrame:
    dtypes = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(dtypes.items())
    }
    return _with_conflicting_columns(spark, columns)


def collect_by_key(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
