"""Small synthetic corpora for tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po vu de".split(),
    "bb": "sch ür ung ei tz ach öl keit pf em".split(),
    "cc": "да ни ко ра ту ме зо лы бе ся".split(),
}
# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size words label rank count node cell digest weight block part start source_key "
    "item partition copies target score lang_pred secrets shard slot kept threshold component_id"
).split()


class TextGenerator:
    """Generates random text in a synthetic language."""

    def __init__(self, seed: int = 0, language: str = "aa"):
        self.random = Random(seed)
        self._syllables = SYLLABLES[language]

    def words(self, count: int) -> list[str]:
        rng = self.random
        return [
            "".join(rng.choices(self._syllables, k=rng.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra columns and the conflicting columns."""
    return with_conflicting_columns(
        table(spark, f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    roots = {node: node for node in ids}
    for src, dst in edges:
        edge_roots = roots[src], roots[dst]
        roots = {
            node: min(edge_roots) if root in edge_roots else root
            for node, root in roots.items()
        }
    return roots


def assert_native(plans: Iterable[str]) -> None:
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
