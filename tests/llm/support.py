"""Helpers for small test corpora. All test texts, names, numbers and credentials are synthetic."""

import random
from collections import Counter
from functools import cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import physical_plan
from tickframe.llm.corpus import DOCUMENTS_SCHEMA
from tickframe.session import create_local_df

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "doc spans score result token_ids n_tokens words at count size draw rejected anchors start "
    "quality group decoded advantage item_id"
).split()


def random_text(num_words, seed=0):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeginorstu", k=5)) for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "Twice the very same row."),
    (4, "Twice the very same row."),
    (5, "One id, first text"),
    (5, "One id, another text 🙂 汉字"),
    (None, "A row without an id"),
    (None, None),
    (-(2**63), "x" * 30_000),
    (2**63 - 1, random_text(40_000)),
]


def documents(spark, rows):
    """Build a documents DataFrame from (id, text, ...) tuples, adding colliding extra columns."""
    padded_rows = [(*row, *[None] * (len(DOCUMENTS_SCHEMA) - len(row))) for row in rows]
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).withColumns(
        extra_columns
    )


def collect_multiset(df, *columns):
    """Collect the given columns as a multiset of tuples, converting lists to tuples."""
    return Counter(map(frozen, df.select(*columns).collect()))


def frozen(value):
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


@cache
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.definition)


def reference_token_ids(tokenizer, text):
    return library(tokenizer).encode(text or "", add_special_tokens=False).ids


def assert_no_python_udfs(df):
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
