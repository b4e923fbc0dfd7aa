"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from tests.rows import table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Été\u00a0à \U0001f686\x00 \x1c",
    "x" * 70_000,
)

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "block bucket copies count digest group key member others part rank removed root row score "
    "shard signature size target tile token_ids verdict version weight a.b `q`"
).split()


def documents(spark, texts):
    """Create a DataFrame from an id-to-text dict, or from pairs to allow duplicate or null ids."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return table(spark, "doc_id bigint, text string", list(pairs))


def with_conflicting_columns(df):
    quoted = ("`" + name.replace("`", "``") + "`" for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in quoted))


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghié", k=rng.randint(2, 7))) for _ in range(count)
    ]


def random_sentence(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def apply_random_edits(rng: random.Random, items, count: int, choices) -> list:
    """Return a copy of ``items`` with ``count`` random insertions, deletions or substitutions."""
    edited = list(items)
    for _ in range(count):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(edited)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[pos : pos + n_deleted] = rng.choices(choices, k=n_inserted)
    return edited


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
