"""Small test corpora. All texts, names, numbers and addresses are synthetic."""

import random
from collections import Counter

from tacit.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tu sha or en ble ti an éo ün ça".split()


def make_random_text(seed, num_words):
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Apply ``num_edits`` random word replacements, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{edit_index}"], [words[pos], f"more{seed}x{edit_index}"], []]
        )
    return " ".join(words)


def make_edge_case_rows(text):
    """Return (id, text) rows covering nulls, blank text, a duplicate row, a duplicate id and multiple null ids."""
    blank_rows = [(9001, None), (9002, ""), (9003, " \n\t"), (None, "")]
    return [*blank_rows, (9004, text), (9004, text), (9004, "other"), (None, text)]


def make_documents_df(spark, rows, num_partitions=3):
    """Create a ``documents`` DataFrame from (id, text) or (id, text, source) rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": source[0] if source else "site",
            "n_chars": None,
        }
        for doc_id, text, *source in rows
    ]
    return create_local_df(spark, records, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_dummy_columns(df, *column_names):
    """Add the given columns, each containing its own name as a string literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))


def to_row_multiset(df, *columns):
    """Collect the selected columns as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
