"""Small test corpora and pure-Python reference implementations of the operators. All text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.storage.tables import create_local_relation

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = "row id key group draw position block score size kept length shard secrets n_words verdict weight".split()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "1234 -- !!",
    "Ünï çödé\u00a0no\u2003break 日本語 😀 \x00nul\x1c",
    "tail space  \n\n",
    "x" * 5000,
    generate_text(99, 30_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = [
        (ids[i] if ids else i, text, None, None, text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    return create_local_relation(spark, rows, DOCUMENTS_DDL)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in [*COLLIDING_COLUMNS, "odd.name"]}
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def classes(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Return each row's connected component ID and degree by checking all pairs of row indices."""
    pairs = [
        pair
        for pair in combinations(range(len(ids)), 2)
        if None not in (ids[pair[0]], ids[pair[1]])
    ]
    pairs = [pair for pair in pairs if is_linked(*pair)]
    component_ids, degrees = list(ids), [0] * len(ids)
    for i, j in pairs:
        degrees[i] += 1
        degrees[j] += 1
    while any(component_ids[i] != component_ids[j] for i, j in pairs):
        for i, j in pairs:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return list(zip(component_ids, degrees))
